"""Unpivot categorical attribute values (codes) to long format and count them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, FractionalType, StructField

from loanloom.functions.sql import array_of, name_at, quoted
from loanloom.operators.columns import (
    FLOATING_TYPES,
    posexplode_array,
    integer_columns,
    union_by_name,
)

# Keeps the whole-stage codegen method that scans, explodes and counts the columns small enough for the JVM.
COLUMNS_PER_SCAN = 8


def common_code_type(df: DataFrame, attributes: Sequence[str]) -> str:
    """Return the common type for the attributes' codes: bigint if all are integer columns, otherwise string."""
    return "bigint" if set(attributes) <= set(integer_columns(df)) else "string"


def code_sql(field: StructField, code_type: str) -> str:
    """Return SQL that casts an attribute value to ``code_type``, or to null if that type cannot represent it.

    Whole numbers map to the same code regardless of source type: 1, 1.0 and the string ``"1"`` are equivalent.
    """
    column = quoted(field.name)
    if not isinstance(field.dataType, FractionalType):
        return f"try_cast({column} AS {code_type})"
    is_integral = (
        f"{column} % 1 = 0"
        if isinstance(field.dataType, DecimalType)
        else f"{column} = rint({column})"
    )
    bigint_expr = f"IF({is_integral}, try_cast({column} AS bigint), NULL)"
    return (
        bigint_expr
        if code_type == "bigint"
        else f"coalesce(string({bigint_expr}), string({column}))"
    )


def explode_codes(
    df: DataFrame,
    attributes: Sequence[str],
    keep: Sequence[str] = (),
    code_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and attribute, with the ``keep`` columns, ``position`` and nullable ``code``."""
    code_type = code_type or common_code_type(df, attributes)
    codes_expr = array_of(
        (code_sql(df.schema[name], code_type) for name in attributes), code_type
    )
    return posexplode_array(df, keep, codes_expr, "code")


def count_codes(
    df: DataFrame, attributes: Sequence[str], code_type: str | None = None
) -> DataFrame:
    """Count rows (``loan_rows``) per ``attribute`` and ``code``, reading each column once.

    Null counts as a separate code. Numeric values are aggregated first, so only distinct values are cast to string.
    File sources are scanned in column batches; other sources may not support column pruning and are scanned once.
    """
    code_type = code_type or common_code_type(df, attributes)
    numeric_types = {
        name: dtype for name, dtype in df.dtypes if dtype in FLOATING_TYPES
    }
    numeric_types |= dict.fromkeys(integer_columns(df), "bigint")
    cols_by_type = defaultdict(list)
    for name in attributes:
        cols_by_type[
            numeric_types.get(name, code_type) if code_type == "string" else code_type
        ].append(name)
    batch_size = COLUMNS_PER_SCAN if df.inputFiles() else len(attributes)
    scans = [
        (dtype, batch)
        for dtype, names in cols_by_type.items()
        for batch in batched(names, batch_size)
    ] or [(code_type, ())]
    return union_by_name(
        [_count_codes_as_type(df, names, dtype, code_type) for dtype, names in scans]
    )


def _count_codes_as_type(
    df: DataFrame, attributes: Sequence[str], dtype: str, code_type: str
) -> DataFrame:
    if dtype == code_type:
        codes_expr = array_of(
            (code_sql(df.schema[name], dtype) for name in attributes), dtype
        )
    else:
        codes_expr = array_of(
            (f"{dtype}({quoted(name)})" for name in attributes), dtype
        )
    if len(attributes) <= COLUMNS_PER_SCAN:
        exploded_df = df.selectExpr(f"posexplode({codes_expr}) AS (position, code)")
    else:
        exploded_df = posexplode_array(df, (), codes_expr, "code")
    counts_df = exploded_df.groupBy("position", "code").count()
    code = expr(code_sql(counts_df.schema["code"], code_type)).alias("code")
    return counts_df.select(
        name_at(attributes, "position").alias("attribute"),
        code,
        col("count").alias("loan_rows"),
    )
