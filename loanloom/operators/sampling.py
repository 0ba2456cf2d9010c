"""Stratified samples, holdout sets and folds with exact sizes.

Each class is ordered by a seeded hash of ``id``, so results depend only on the seed and the data,
not on row order, partitioning or task retries. Holdout sets and folds are intended for tables with
one row per id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from loanloom.functions.sql import column
from loanloom.operators.labels import lookup_by_class, collect_class_counts
from loanloom.operators.running import with_running_totals, with_rank

DEFAULT_SEED = 42
# The number of rows in a validation sample.
VALIDATION_ROWS = 30_000
MAX_HASH = 2**63 - 1

ClassCounts = Mapping[int, int]
HashCutoffs = dict[int, tuple[int, int | None]]


def seeded_id_hash(seed: int) -> Column:
    """Return a seeded hash of ``id`` for use as a deterministic pseudorandom sort key."""
    return xxhash64(lit(seed), "id")


def compute_proportional_quotas(
    counts: ClassCounts, sample_size: int
) -> dict[int, int]:
    """Allocate ``sample_size`` rows proportionally by class, using floor division and capping at the class size."""
    total = sum(counts.values())
    return {
        flag: min(count, sample_size * count // total) for flag, count in counts.items()
    }


def validation_quotas(counts: ClassCounts) -> dict[int, int]:
    """Return class quotas for ``VALIDATION_ROWS`` rows or 20% of all rows, whichever is smaller."""
    return compute_proportional_quotas(
        counts, min(VALIDATION_ROWS, sum(counts.values()) // 5)
    )


def build_sample_filter(
    df: DataFrame,
    quota_fn: Callable[[ClassCounts], ClassCounts],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Build a predicate on ``id`` and ``flag`` that selects exactly each class's quota of rows.

    Only one hash cutoff per class is needed, so applying the filter requires no join. Rows that
    share an id are selected together, or all excluded if they would exceed the quota.
    """
    return _hash_cutoff_filter(_find_hash_cutoffs(df, quota_fn, seed), seed)


def _hash_cutoff_filter(cutoffs: HashCutoffs, seed: int) -> Column:
    max_hashes = {
        flag: cutoff if row_limit is None else cutoff - 1
        for flag, (cutoff, row_limit) in cutoffs.items()
    }
    return coalesce(seeded_id_hash(seed) <= lookup_by_class(max_hashes), lit(False))


def _find_hash_cutoffs(
    df: DataFrame, quota_fn: Callable[[ClassCounts], ClassCounts], seed: int
) -> HashCutoffs:
    """Return each sampled class's cutoff hash and the number of rows to take at that hash (None for all)."""
    counts = collect_class_counts(df)
    quotas = quota_fn(counts)
    cutoffs = {
        flag: (MAX_HASH, None)
        for flag, quota in quotas.items()
        if quota >= counts[flag]
    }
    partial_quotas = {
        flag: quota for flag, quota in quotas.items() if 0 < quota < counts[flag]
    }
    id_hash = seeded_id_hash(seed)
    remaining_quota = lookup_by_class(partial_quotas) - (
        col("count_so_far") - col("count")
    )
    # The bound assumes distinct ids. If it leaves a class short of its quota, fall back to ranking the whole class.
    for bound_fn in (_hash_upper_bound, lambda quota, count: MAX_HASH):
        bounds = {
            flag: bound_fn(quota, counts[flag])
            for flag, quota in partial_quotas.items()
            if flag not in cutoffs
        }
        if bounds:
            hash_counts = (
                df.filter(id_hash <= lookup_by_class(bounds))
                .groupBy("flag", id_hash.alias("order"))
                .count()
            )
            cutoff_df = with_running_totals(
                hash_counts, ["flag"], "order", ["count"]
            ).filter(remaining_quota.between(1, col("count")))
            cutoff_rows = cutoff_df.select(
                "flag", "order", when(remaining_quota < col("count"), remaining_quota)
            ).collect()
            cutoffs.update(
                {flag: (cutoff, row_limit) for flag, cutoff, row_limit in cutoff_rows}
            )
    return cutoffs


def _hash_upper_bound(quota: int, count: int) -> int:
    """Return a hash bound expected to cover at least ``quota`` of ``count`` rows, to avoid ranking the rest.

    By the Chernoff bound, the probability of covering too few rows is below 1e-21.
    """
    expected_rows = quota + 10 * math.sqrt(quota) + 100
    return min(MAX_HASH, math.ceil(expected_rows / count * 2**64) - 2**63)


def stratified_sample(
    df: DataFrame, sample_size: int = VALIDATION_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``sample_size`` rows, preserving class proportions. Rows with a null flag are excluded.

    Duplicate ids are allowed: the last id sampled in a class contributes only enough rows to fill the quota.
    """
    cutoffs = _find_hash_cutoffs(
        df, lambda counts: compute_proportional_quotas(counts, sample_size), seed
    )
    sample_df = df.filter(_hash_cutoff_filter(cutoffs, seed))
    for flag, (cutoff, row_limit) in cutoffs.items():
        if row_limit is not None:
            boundary_df = df.filter(
                (col("flag") == flag) & (seeded_id_hash(seed) == cutoff)
            )
            sample_df = sample_df.union(
                boundary_df.orderBy(
                    xxhash64(lit(seed), *map(column, df.columns))
                ).limit(row_limit)
            )
    return sample_df


def with_holdout(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a boolean ``held_out`` column marking a stratified validation set sized by ``validation_quotas``."""
    return df.withColumn("held_out", build_sample_filter(df, validation_quotas, seed))


def split_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and holdout sets using its ``held_out`` column."""
    return df.filter(~col("held_out")), df.filter("held_out")


def with_folds(df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each class, fold sizes differ by at most 1."""
    ranked_df = with_rank(df, ["flag"], seeded_id_hash(seed), "fold")
    return ranked_df.withColumn(
        "fold", pmod(col("fold") - 1, lit(num_folds)).cast("int")
    )
