"""One-hot encoding of loans as dense columns, sparse slot indices or packed bits.

In all three formats, null and unseen values set no indicator, missing attributes are treated as
null, and columns outside the vocabulary are not encoded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

from loanloom.functions.sql import array_of, literal, quoted
from loanloom.operators.codes import code_sql
from loanloom.operators.columns import columns_except, numeric_columns
from loanloom.operators.vocabulary import Term, Vocabulary

# This word size leaves the sign bit unused and is divisible by 2 and 4.
WORD_BITS = 60
_INTEGER_PATTERN = re.compile("0|-?[1-9][0-9]{0,17}")


def one_hot_encode(
    loans: DataFrame, vocabulary: Vocabulary, keep_attributes: bool = False
) -> DataFrame:
    """Add a 0/1 indicator column per term, dropping the source attributes unless ``keep_attributes`` is set."""
    indicator_exprs = []
    for term in vocabulary.terms:
        condition = f"{_attribute_code_sql(loans, vocabulary, term.attribute)} <=> {literal(term.code)}"
        indicator_exprs.append(f"tinyint({condition}) AS {quoted(term.indicator)}")
    passthrough_cols = (
        loans.columns
        if keep_attributes
        else columns_except(loans, vocabulary.attributes)
    )
    return loans.selectExpr(*map(quoted, passthrough_cols), *indicator_exprs)


def one_hot_encode_sparse(loans: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``id``, ``rn`` and ``slots``, an array with each attribute's active indicator index or null."""
    lookups = (
        _map_lookup_sql(expr, slots)
        for expr, slots in _iter_term_positions(loans, vocabulary, vocabulary.terms)
    )
    return loans.selectExpr(
        "id", "rn", f"{array_of((f'int({slot})' for slot in lookups), 'int')} AS slots"
    )


def packed_indicators_sql(loans: DataFrame, vocabulary: Vocabulary) -> str:
    """Build SQL that packs a loan's indicators, in slot order, into a non-empty array of ``WORD_BITS``-bit words."""
    words = []
    for start in range(0, len(vocabulary), WORD_BITS):
        terms = vocabulary.terms[start : start + WORD_BITS]
        positions = _iter_term_positions(loans, vocabulary, terms)
        masks = (
            _map_lookup_sql(expr, {code: 1 << bit for code, bit in bits.items()})
            for expr, bits in positions
        )
        words.append(" | ".join(f"coalesce({mask}, 0L)" for mask in masks))
    return array_of(words or ["0L"], "bigint")


def _iter_term_positions(
    loans: DataFrame, vocabulary: Vocabulary, terms: Iterable[Term]
) -> Iterator[tuple[str, dict]]:
    """Yield each attribute's SQL code expression and a mapping from code to position in ``terms``.

    Integer codes are compared numerically, even if the vocabulary stores them as strings.
    """
    positions_by_attribute = defaultdict(dict)
    numeric_cols = set(numeric_columns(loans))
    for position, term in enumerate(terms):
        positions_by_attribute[term.attribute][term.code] = position
    for name, positions in positions_by_attribute.items():
        if name in numeric_cols and all(
            _INTEGER_PATTERN.fullmatch(str(code)) for code in positions
        ):
            yield code_sql(loans.schema[name], "bigint"), {
                int(code): position for code, position in positions.items()
            }
        else:
            yield _attribute_code_sql(loans, vocabulary, name), positions


def _map_lookup_sql(key_sql: str, mapping: Mapping[int | str, int]) -> str:
    return f"map({', '.join(literal(item) for pair in mapping.items() for item in pair)})[{key_sql}]"


def _attribute_code_sql(
    loans: DataFrame, vocabulary: Vocabulary, attribute: str
) -> str:
    if attribute not in loans.columns:
        return f"{vocabulary.code_type}(NULL)"
    return code_sql(loans.schema[attribute], vocabulary.code_type)
