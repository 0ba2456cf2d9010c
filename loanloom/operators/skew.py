"""Skew-aware joins and per-key aggregations.

A count over the key column identifies the hot keys. Non-hot rows are shuffled by key as usual.
Hot-key rows are never shuffled into one partition: they use a broadcast join and are aggregated
map-side. Both paths are exact, so the split affects only the query plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanloom.functions.sql import column
from loanloom.operators.columns import get_unique_column_name
from loanloom.session import (
    get_shuffle_partitions,
    estimate_size_bytes,
    choose_task_count,
)

HOT_KEY_SETTING = "spark.loanloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Any hot key beyond this limit holds less than 1/10,000 of the rows, which is small enough for
# a regular shuffle.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000
# (min, max) rows per task: enough to justify a task, but not too many to aggregate in one.
ROWS_PER_TASK = (5_000, 200_000)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class KeyDistribution:
    """A table's total row count and the row count of each hot value of ``key``."""

    key: str
    rows: int
    hot_keys: dict[object, int]

    @property
    def is_complete(self) -> bool:
        """Whether ``hot_keys`` is guaranteed to contain every hot key."""
        return len(self.hot_keys) < MAX_HOT_KEYS

    @cached_property
    def is_hot(self) -> Column:
        """Predicate matching hot-key rows. Null keys are included because joins never need them colocated."""
        values = [value for value in self.hot_keys if value is not None]
        return column(self.key).isin(values) | column(self.key).isNull()


def profile_key_distribution(
    table: DataFrame, key: str, extra_hot_condition: str = "false"
) -> KeyDistribution:
    """Count the total rows and the rows per hot key, reading only the key column.

    ``extra_hot_condition`` is a SQL predicate on aggregates that marks additional keys as hot. Its columns are also read.
    """
    is_hot = (count("*") >= get_hot_key_threshold(table.sparkSession)) | expr(
        extra_hot_condition
    )
    key_counts = table.groupBy(column(key).alias("key")).agg(
        count("*").alias("count"), is_hot.alias("is_hot")
    )
    hot_key = when(col("is_hot"), struct("key")).alias("hot")
    rollup_df = (
        key_counts.select(hot_key, "count")
        .rollup("hot")
        .agg(F.sum("count").alias("rows"), grouping_id().alias("total"))
    )
    sorted_df = rollup_df.filter("total = 1 OR hot IS NOT NULL").orderBy(
        desc("total"), desc("rows")
    )
    top_rows = sorted_df.limit(MAX_HOT_KEYS + 1).collect()
    return KeyDistribution(
        key,
        top_rows[0].rows if top_rows else 0,
        {row.hot.key: row.rows for row in top_rows[1:]},
    )


@dataclass(frozen=True)
class HotKeySplit:
    """A table split into non-hot rows (``ordinary``) and hot-key rows (``hot``, or None without hot keys)."""

    census: KeyDistribution
    ordinary: DataFrame
    hot: DataFrame | None

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key, with a partition count based on the size of the full table.

        Never uses fewer partitions than a default shuffle, because a join reshuffles the side with fewer partitions.
        """
        spark = df.sparkSession
        key = column(self.census.key)
        num_tasks = choose_task_count(spark, self.census.rows, *ROWS_PER_TASK)
        if num_tasks < spark.sparkContext.defaultParallelism:
            return df.repartition(key)
        return df.repartition(max(num_tasks, get_shuffle_partitions(spark)), key)

    def colocate(self) -> HotKeySplit:
        """Repartition the non-hot rows by key once, so later joins and aggregations can reuse the partitioning."""
        return replace(self, ordinary=self.shuffled(self.ordinary))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> HotKeySplit:
        """Join a lookup table with one row per key, broadcasting at most ``MAX_HOT_KEYS`` rows."""
        key = self.census.key
        if self.hot is None:
            return replace(self, ordinary=self.ordinary.join(lookup_df, key, how))
        is_hot = self.census.is_hot
        non_hot_df = self.ordinary.join(lookup_df.filter(~is_hot), key, how)
        return replace(
            self,
            ordinary=non_hot_df,
            hot=self.hot.join(broadcast(lookup_df.filter(is_hot)), key, how),
        )

    def aggregate(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-key aggregation to both parts. Its first grouping must support map-side partial aggregation."""
        aggregated_df = aggregate_fn(self.ordinary)
        return (
            aggregated_df
            if self.hot is None
            else aggregated_df.unionByName(aggregate_fn(self.hot))
        )

    def rows(self) -> DataFrame:
        """Return the union of the non-hot and hot-key rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_keys(
    table: DataFrame, key: str, extra_hot_condition: str = "false"
) -> HotKeySplit:
    """Split a table into hot-key rows and non-hot rows."""
    distribution = profile_key_distribution(table, key, extra_hot_condition)
    if not distribution.hot_keys:
        return HotKeySplit(distribution, table, None)
    return HotKeySplit(
        distribution,
        table.filter(~distribution.is_hot),
        table.filter(distribution.is_hot),
    )


def aggregate_by_key(
    table: DataFrame, key: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce each key to one row with a multi-step aggregation, using one shuffle that later joins can reuse.

    The first grouping in ``aggregate_fn`` must support map-side partial aggregation.
    """
    split = split_hot_keys(table, key).colocate()
    aggregated_df = aggregate_fn(split.ordinary)
    return (
        aggregated_df
        if split.hot is None
        else aggregated_df.unionByName(split.shuffled(aggregate_fn(split.hot)))
    )


def join_lookup(
    table: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed table to ``lookup_df``, which must have one row per key."""
    return split_hot_keys(table, key).join(lookup_df, how).rows()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may be skewed on the join keys.

    ``lookup_df`` should be a stored table of known size. It is broadcast if it fits the session's
    broadcast threshold. Otherwise the keys are counted, using ``key_source`` if given as a cheaper
    alternative to scanning ``df``. Hot keys are then salted by source partition id, and their lookup
    rows are replicated for each salt. All strategies produce the same result.
    """
    keys, spark = list(keys), df.sparkSession
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    # Equal values of different numeric types hash differently, so cast both sides to their common types first.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = xxhash64(
        *(column(field.name).cast(field.dataType) for field in key_schema)
    )
    keys_df = df if key_source is None else key_source
    hot_keys = profile_key_distribution(
        keys_df.select(key_hash.alias("digest")), "digest"
    ).hot_keys
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    max_salts = get_shuffle_partitions(spark)
    rows_per_salt = get_hot_key_threshold(spark)
    map_entries = ", ".join(
        f"{key}L, {min(max_salts, math.ceil(row_count / rows_per_salt))}"
        for key, row_count in hot_keys.items()
    )
    num_salts = when(
        key_hash.isin(list(hot_keys)), expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)
    salt_col = get_unique_column_name("salt", df, lookup_df)
    salted_df = df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
