"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints within a given radius share a variant that is within half that radius of both. Each
fingerprint therefore emits its half-radius Hamming ball, equal variants are grouped, and the
fingerprints that collide on a variant are verified.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. Variants are therefore partitioned
by a routing key made of their low bits. All variants of a fingerprint with the same key are shuffled as one
row, holding the fingerprint and the low bits to flip, and the receiving task enumerates the remaining flips.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    get,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)

from loanloom.llm.components import contract_local_edges
from loanloom.operators.skew import skew_aware_join
from loanloom.session import choose_task_count
from loanloom.sources.library import ship_library
from loanloom.sources.scratch import materialize

BITS = 64
# Number of low bits in the routing key. The first width is the default; the rest successively split hot keys.
ROUTE_BITS = (12, 20, 28, 36, 44, 52, BITS)
VARIANTS_PER_ROUTE = 1_000_000
GROUPS_PER_FULL_ROUTE = 4
# Each fingerprint explodes into hundreds of rows, so tasks get far fewer than the input file size would suggest.
FINGERPRINTS_PER_TASK = (5_000, 200_000)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, route_limit: int = VARIANTS_PER_ROUTE
) -> DataFrame:
    """Return ``left``-``right`` edges with the same connected components as all pairs within Hamming ``radius``.

    ``fingerprints`` must be a materialized table with distinct values in the ``fingerprint`` column. The
    edges only span the verified pairs, so their count grows linearly even in dense clusters. Routing keys
    with more than ``route_limit`` variants are split on additional bits to bound task memory.
    """
    ship_library(fingerprints.sparkSession)
    reach = math.ceil(radius / 2)
    num_fingerprints = fingerprints.count()
    num_groups = (
        1
        + num_fingerprints
        * _hamming_ball_size(BITS, reach)
        * GROUPS_PER_FULL_ROUTE
        // route_limit
    )
    num_tasks = choose_task_count(
        fingerprints.sparkSession, num_fingerprints, *FINGERPRINTS_PER_TASK
    )
    routed = _route_variants(fingerprints.repartition(num_tasks), reach, route_limit)
    grouped = routed.select(
        "fingerprint",
        "flips",
        "depth",
        pmod(xxhash64("route"), lit(num_groups)).alias("group"),
    )
    return grouped.groupBy("group").applyInArrow(
        lambda rows: _link_colliding_variants(rows, reach, radius),
        "left long, right long",
    )


def _hamming_ball_size(num_bits: int, reach: int) -> int:
    return sum(math.comb(num_bits, num_flips) for num_flips in range(reach + 1))


@cache
def _build_flip_masks(start: int, end: int, reach: int) -> np.ndarray:
    """Build all bitmasks that flip at most ``reach`` bits in the range ``[start, end)``."""
    bit_combinations = (
        bits
        for num_flips in range(reach + 1)
        for bits in combinations(range(start, end), num_flips)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _route_variants(fingerprints: DataFrame, reach: int, route_limit: int) -> DataFrame:
    """Return one row per fingerprint and ``route`` key, with the ``flips`` in the low ``depth`` bits that produce it."""
    finalized = []
    rows = fingerprints.select("fingerprint", lit(0).cast("long").alias("flips"))
    for start, depth in pairwise((0, *ROUTE_BITS)):
        masks = explode(lit(_build_flip_masks(start, depth, reach).view(np.int64)))
        flips = col("flips").bitwiseOR(col("mask"))
        routing_key = shiftleft(col("fingerprint").bitwiseXOR(flips), BITS - depth)
        rows = (
            rows.withColumn("mask", masks)
            .filter(bit_count(flips) <= reach)
            .select(
                "fingerprint",
                flips.alias("flips"),
                lit(depth).alias("depth"),
                routing_key.alias("route"),
            )
        )
        ball_sizes = lit(
            np.array(
                [
                    _hamming_ball_size(BITS - depth, reach - num_flips)
                    for num_flips in range(reach + 1)
                ]
            )
        )
        variant_counts = rows.groupBy("route").agg(
            F.sum(get(ball_sizes, bit_count("flips"))).alias("variants")
        )
        hot_keys = materialize(
            variant_counts.filter(col("variants") > route_limit).select("route")
        )
        if hot_keys.isEmpty():
            break
        finalized.append(skew_aware_join(rows, hot_keys, ["route"], "left_anti"))
        rows = skew_aware_join(rows, hot_keys, ["route"], "left_semi")
    return reduce(DataFrame.unionByName, finalized, rows)


def _link_colliding_variants(rows: pa.Table, reach: int, radius: int) -> pa.Table:
    """Expand the variants for a group of routing keys and link fingerprints that share a variant.

    Each variant's source fingerprints are compared with the one nearest to the variant, not pairwise. If the
    distances from any two to the variant sum to at most the radius, both are within the radius of the nearest.
    """
    variants, sources = _expand_variants(rows, reach)
    order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_indices = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    variants = variants[collision_indices]
    sources = sources[collision_indices]

    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    is_match = (nearest != sources) & (np.bitwise_count(nearest ^ sources) <= radius)
    left, right = contract_local_edges(
        nearest[is_match].view(np.int64), sources[is_match].view(np.int64)
    )
    return pa.table({"left": left, "right": right})


def _expand_variants(rows: pa.Table, reach: int) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, flips = (
        rows[name].to_numpy().view(np.uint64) for name in ("fingerprint", "flips")
    )
    depths = rows["depth"].to_numpy()
    flip_counts = np.bitwise_count(flips)
    variants, sources = [], []
    for depth in np.unique(depths).tolist():
        for num_flips in range(reach + 1):
            in_group = (depths == depth) & (flip_counts == num_flips)
            masks = _build_flip_masks(depth, BITS, reach - num_flips)
            variants.append(
                np.bitwise_xor.outer(
                    fingerprints[in_group] ^ flips[in_group], masks
                ).ravel()
            )
            sources.append(np.repeat(fingerprints[in_group], len(masks)))
    return np.concatenate(variants), np.concatenate(sources)
