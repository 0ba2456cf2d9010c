"""Candidate split thresholds for trees, matching those MLlib computes for the same examples and seed."""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, posexplode_outer

MAX_BINS = 32
BINNING_SAMPLE_SIZE = 10_000


def find_bin_thresholds(
    examples: DataFrame, keys_df: DataFrame, num_features: int, seed: int
) -> list[np.ndarray]:
    """Return ascending thresholds that split each feature into bins of roughly equal ``class_weight``.

    ``keys_df`` holds the ``key`` and total ``class_weight`` of each distinct example, partitioned and
    sorted as MLlib's input would be. Only the keys are shuffled, not the feature vectors.
    """
    distinct_count, total_weight = keys_df.agg(
        count("*"), F.sum("class_weight")
    ).first()
    fraction = min(1.0, BINNING_SAMPLE_SIZE / distinct_count)
    sample_df = examples.join(
        broadcast(_sample_like_mllib(keys_df, fraction, seed).select("key")),
        "key",
        "left_semi",
    )
    exploded_df = sample_df.select(
        "class_weight", posexplode_outer(vector_to_array(col("features")))
    )
    value_weights = (
        exploded_df.filter(col("col") != 0)
        .groupBy("pos", "col")
        .sum("class_weight")
        .toArrow()
    )
    positions, values, weights = (
        column.to_numpy() for column in value_weights.sort_by("pos").columns
    )
    offsets = np.searchsorted(positions, np.arange(num_features + 1))
    return [
        _compute_thresholds(
            values[start:end], weights[start:end], fraction * total_weight
        )
        for start, end in pairwise(offsets)
    ]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. Uses the JVM sampler because the Python samplers use a different RNG."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float
) -> np.ndarray:
    """Select midpoints between the distinct non-zero ``values`` and 0, which gets the remainder of ``total_weight``."""
    if (
        zero_weight := total_weight - weights.sum()
    ) > 100 * BINNING_SAMPLE_SIZE * sys.float_info.epsilon:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    order = np.argsort(values)
    midpoints = (values[order[:-1]] + values[order[1:]]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    split_indices = []
    target_weight = total_weight / MAX_BINS
    for i, (cum_weight, next_cum_weight) in enumerate(
        pairwise(np.cumsum(weights[order]).tolist())
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            split_indices.append(i)
            target_weight += total_weight / MAX_BINS
    return midpoints[split_indices]
