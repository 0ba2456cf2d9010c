"""Helpers for building SQL expression strings.

Projections over hundreds of columns are built as strings and parsed once, because building them
from ``Column`` objects costs several JVM calls per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def literal(value: int | str) -> str:
    """Build a bigint or string literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )


def array_of(elements: Iterable[str], element_type: str) -> str:
    """Build an array from expressions of ``element_type``, preserving the type when the array is empty."""
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def sum_of(terms: Iterable[str]) -> str:
    """Build an expression that sums the terms, or 0 if there are none."""
    term_list = list(terms)
    if len(term_list) <= 1:
        return term_list[0] if term_list else "0"
    # Sum pairwise to keep the expression tree shallow even with many terms.
    middle = len(term_list) // 2
    return f"({sum_of(term_list[:middle])} + {sum_of(term_list[middle:])})"


def without_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen skips any projection containing a lambda. A wide expression then compiles into several
    small methods instead of one that is too large for the JVM, while downstream operators stay fused.
    """
    return f"IF(exists(array(true), always -> always), {expression}, NULL)"


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up the element of ``names`` at the zero-based position given by the integer column ``index``."""
    return get(expr(array_of(map(literal, names), "string")), index)


def finite_or_zero(name: str) -> str:
    """Cast a numeric column to double, replacing null, NaN and infinities with 0."""
    return f"IF(abs(double({quoted(name)})) < double('Infinity'), double({quoted(name)}), 0D)"
