"""Data quality checks run on history shards before features are built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from loanloom.functions.sql import column
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.columns import require_columns, get_unique_column_name
from loanloom.operators.skew import aggregate_by_key

# Few enough buckets for one task to count, but enough that only a heavily duplicated row makes a bucket hot.
HASH_BUCKETS = 500_000


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))


def _build_validation_checks(layout: HistoryLayout) -> dict[str, Column]:
    """Map each failure reason to a predicate that matches invalid rows. The predicates never evaluate to null."""
    sequence_col = column(layout.sequence)
    return {
        "null_id": column(layout.key).isNull(),
        "bad_rn": sequence_col.isNull() | (sequence_col < 1),
        "bad_flag": _any_of(
            [
                column(flag).isNotNull() & ~column(flag).isin(0, 1)
                for flag in layout.flags
            ]
        ),
    }


def split_valid_invalid(
    history: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged, and the invalid rows with a comma-separated ``reasons`` column."""
    layout.check(history)
    checks = _build_validation_checks(layout)
    is_invalid = _any_of(list(checks.values()))
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in checks.items())
    )
    return history.filter(~is_invalid), history.filter(is_invalid).withColumn(
        "reasons", reasons
    )


def _deduplicate_rows(history: DataFrame) -> DataFrame:
    """Drop duplicate rows, repartitioning by row hash first so that no task holds all the rows it reads in memory."""
    bucket_col = get_unique_column_name("digest", history)
    bucketed_df = history.withColumn(
        bucket_col, pmod(xxhash64(*map(column, history.columns)), lit(HASH_BUCKETS))
    )
    return aggregate_by_key(bucketed_df, bucket_col, lambda df: df.distinct()).drop(
        bucket_col
    )


def build_shard_report(
    history: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Count the rows, validation failures, duplicates, clients and cross-shard clients in each ``shard``."""
    layout.check(history)
    require_columns(history, ["shard"], "the loan history")
    checks = _build_validation_checks(layout)
    row_counts = history.groupBy("shard").agg(
        count("*").alias("loan_rows"),
        *(
            count_if(condition).alias(f"{reason}_rows")
            for reason, condition in checks.items()
        ),
        count_if(_any_of(list(checks.values()))).alias("quarantined_rows"),
    )
    distinct_counts = (
        _deduplicate_rows(history)
        .groupBy("shard")
        .agg(count("*").alias("distinct_rows"))
    )
    client_id = column(layout.key)
    client_counts = (
        history.filter(client_id.isNotNull())
        .select(client_id, "shard")
        .distinct()
        .withColumn("shards", count("*").over(Window.partitionBy(client_id)))
        .groupBy("shard")
        .agg(
            count("*").alias("clients"),
            count_if(col("shards") > 1).alias("split_clients"),
        )
    )
    report = (
        row_counts.join(distinct_counts, "shard")
        .join(client_counts, "shard", "left")
        .fillna(0)
    )
    duplicate_count = (col("loan_rows") - col("distinct_rows")).alias("surplus_copies")
    return report.select(
        *row_counts.columns, duplicate_count, "clients", "split_clients"
    )
