"""Running totals, maxima and ranks within groups of any size.

A window function sorts each group in a single task. To handle skew, hot groups are split into range
buckets on the ordering column. The window runs within each bucket, and its result is then combined
with the aggregate of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanloom.functions.sql import column
from loanloom.operators.skew import (
    KeyDistribution,
    get_hot_key_threshold,
    profile_key_distribution,
)
from loanloom.sources.scratch import materialize

MAX_RANGE_BUCKETS = 10_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the running total ``<col>_so_far`` and the group total ``<col>_overall`` for each of ``value_cols``.

    ``order_col`` must be numeric, non-null and unique within each group of ``keys``.
    The value columns must be non-null.
    """
    return _with_running_aggregate(
        df,
        keys,
        order_col,
        descending,
        value_cols,
        F.sum,
        lambda total, offset: total + zeroifnull(offset),
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the running maximum ``<col>_so_far`` and the group maximum ``<col>_overall``. See ``with_running_totals``."""
    return _with_running_aggregate(
        df, keys, order_col, False, [value_col], F.max, greatest
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_expr: Column, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank within each group. ``order_expr`` must be numeric and unique within the group."""
    ranked_df = with_running_totals(
        df.withColumns({"_order": order_expr, "_row": lit(1)}), keys, "_order", ["_row"]
    )
    return ranked_df.withColumnRenamed("_row_so_far", output_col).drop(
        "_order", "_row", "_row_overall"
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    descending: bool,
    value_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sort_order = desc if descending else asc
    group_key = struct(*keys) if keys else lit(0)
    keyed_df = materialize(df).withColumns(
        {"_group": group_key, "_group_hash": xxhash64(group_key)}
    )
    distribution = profile_key_distribution(keyed_df, "_group_hash")

    def running_aggregate(name: str, window: WindowSpec) -> Column:
        return aggregate(name).over(
            window.orderBy(sort_order(order_col)).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )

    if not distribution.hot_keys:
        group_window = Window.partitionBy(*(keys or ["_group"]))
        return keyed_df.select(
            *map(column, df.columns),
            *(
                running_aggregate(name, group_window).alias(f"{name}_so_far")
                for name in value_cols
            ),
            *(
                aggregate(name).over(group_window).alias(f"{name}_overall")
                for name in value_cols
            ),
        )

    keyed_df = _with_range_buckets(keyed_df, order_col, distribution)
    all_buckets_window = Window.partitionBy("_group")
    preceding_buckets_window = all_buckets_window.orderBy(
        sort_order("_slice")
    ).rowsBetween(Window.unboundedPreceding, -1)
    bucket_aggregates = (
        keyed_df.filter(distribution.is_hot)
        .groupBy("_group", "_slice")
        .agg(*(aggregate(name).alias(name) for name in value_cols))
        .select(
            "_group",
            "_slice",
            *(
                aggregate(name).over(preceding_buckets_window).alias(f"_earlier_{name}")
                for name in value_cols
            ),
            *(
                aggregate(name).over(all_buckets_window).alias(f"_all_{name}")
                for name in value_cols
            ),
        )
    )
    bucket_window = Window.partitionBy("_group", "_slice")
    return keyed_df.join(bucket_aggregates, ["_group", "_slice"], "left").select(
        *map(column, df.columns),
        *(
            combine(
                running_aggregate(name, bucket_window), col(f"_earlier_{name}")
            ).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(
            coalesce(f"_all_{name}", aggregate(name).over(bucket_window)).alias(
                f"{name}_overall"
            )
            for name in value_cols
        ),
    )


def _with_range_buckets(
    df: DataFrame, order_col: str, distribution: KeyDistribution
) -> DataFrame:
    """Add ``_slice``: the quantile bucket of ``order_col`` for hot groups, and 0 for all other groups."""
    target_buckets = math.ceil(
        sum(distribution.hot_keys.values()) / get_hot_key_threshold(df.sparkSession)
    )
    num_buckets = min(MAX_RANGE_BUCKETS, max(2, target_buckets))
    discretizer = QuantileDiscretizer(
        inputCol=order_col,
        outputCol="_slice",
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
    )
    bucketed_df = discretizer.fit(df.filter(distribution.is_hot)).transform(df)
    return bucketed_df.withColumn(
        "_slice", when(distribution.is_hot, col("_slice").cast("int")).otherwise(0)
    )
