"""Row-wise statistics across columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import array_of, quoted, sum_of, without_codegen
from loanloom.operators.columns import nan_to_null


def with_row_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``row_values``, ``row_mean``, ``row_median`` and ``row_std`` computed across ``columns``.

    Null and NaN values are skipped, and ``row_values`` counts the rest. The median is exact. The
    sample standard deviation is null for fewer than two values, and exactly 0 if all values are equal.

    The sums are unrolled because Spark compiles plain expressions but interprets higher-order
    functions. Missing values are replaced with infinity and sort last, so the sort runs on primitives.
    If fused with the scan, these sums would generate a method too large for the JVM to compile.
    """
    padded_sql = array_of(
        (f"coalesce(double({quoted(name)}), double('Infinity'))" for name in columns),
        "double",
    )
    count_sql = sum_of(f"int({quoted(name)} IS NOT NULL)" for name in columns)
    sum_sql = sum_of(
        f"IF(row_values > {i}, _sorted[{i}], 0D)" for i in range(len(columns))
    )
    sum_squares_sql = sum_of(
        f"IF(row_values > {i}, pow(_sorted[{i}] - row_mean, 2), 0D)"
        for i in range(len(columns))
    )
    middle_sum_sql = "get(_sorted, shiftright(row_values - 1, 1)) + get(_sorted, shiftright(row_values, 1))"
    stddev_sql = f"""CASE WHEN row_values < 2 THEN NULL
                         WHEN get(_sorted, 0) = get(_sorted, row_values - 1) THEN 0D
                         ELSE sqrt({sum_squares_sql} / (row_values - 1)) END"""
    return (
        nan_to_null(df)
        .selectExpr(
            "*",
            f"{count_sql} AS row_values",
            f"sort_array({without_codegen(padded_sql)}) AS _sorted",
        )
        .selectExpr(
            "*", f"try_divide({without_codegen(sum_sql)}, row_values) AS row_mean"
        )
        .selectExpr(
            "* EXCEPT (_sorted)",
            f"({middle_sum_sql}) / 2 AS row_median",
            f"{without_codegen(stddev_sql)} AS row_std",
        )
    )
