"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The tree is stored as a table of additive contributions per n-gram occurrence: a ``gain`` in log10
probability relative to the root, and a ``depth``. A retained context contributes its log backoff weight
(the ratio to its suffix's probability for unlisted tokens) and its length beyond its longest retained
suffix. An n-gram that extends the context contributes its own log ratio minus that weight. Summing the
contributions over a text is therefore equivalent to predicting from the longest retained contexts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log, log10, when

from loanloom.operators.skew import skew_aware_join
from loanloom.sources.scratch import (
    materialize,
    release_materialized,
    create_small_dataframe,
)


def build_suffix_tree(
    unigrams: DataFrame,
    levels: Sequence[DataFrame],
    smoothing: float,
    min_divergence: float,
) -> DataFrame:
    """Return ``key``, ``count``, ``gain`` and ``depth`` for the retained contexts and the n-grams that extend them.

    ``unigrams`` has each token's ``key``, ``count`` and root ``probability``. ``levels`` holds the
    ``count_ngrams`` tables for bigrams and higher orders, which list the tokens that follow each context.

    Counts are smoothed with ``smoothing`` pseudo-counts from the suffix's distribution. The remaining
    probability mass goes to unlisted tokens in proportion to that distribution. A context is retained if
    its count times its Kullback-Leibler divergence exceeds ``min_divergence`` nats per listed token.
    """
    tree = create_small_dataframe(
        unigrams.sparkSession, [], "key long, count long, gain double, depth long"
    )
    intermediates = []
    lower_order = unigrams.withColumn("depth", lit(0))
    for depth, level in enumerate(levels, start=1):
        suffixes = lower_order.selectExpr(
            "key AS suffix", "probability AS inherited", "depth AS inherited_depth"
        )
        joined = materialize(skew_aware_join(level, suffixes, ["suffix"]))
        ngrams = joined.withColumn(
            "smoothed", col("count") + smoothing * col("inherited")
        )
        contexts = materialize(
            _select_retained_contexts(ngrams, lower_order, smoothing, min_divergence)
        )

        probability = col("smoothed") / (col("seen") + smoothing)
        is_retained = col("seen").isNotNull()
        estimates = skew_aware_join(ngrams, contexts, ["prefix"], "left").select(
            "key",
            "count",
            coalesce(probability, "inherited").alias("probability"),
            when(is_retained, depth).otherwise(col("inherited_depth")).alias("depth"),
            (log10(probability / col("inherited")) - col("others")).alias("gain"),
        )
        lower_order = materialize(estimates)
        tree = tree.union(
            contexts.select("prefix", "seen", "others", depth - col("suffix_depth"))
        )
        tree = tree.union(
            lower_order.filter(col("gain").isNotNull()).select(
                "key", "count", "gain", lit(0)
            )
        )
        release_materialized(joined)
        intermediates += [contexts, lower_order]

    tree = materialize(
        tree.groupBy("key", "count").agg(
            *(F.sum(name).alias(name) for name in ("gain", "depth"))
        )
    )
    for table in intermediates:
        release_materialized(table)
    return tree


def _select_retained_contexts(
    ngrams: DataFrame, lower_order: DataFrame, smoothing: float, min_divergence: float
) -> DataFrame:
    """Return each retained ``prefix``, its count (``seen``), log10 backoff weight (``others``) and ``suffix_depth``."""
    sums = ngrams.groupBy("prefix").agg(
        *(F.sum(name).alias(name) for name in ("count", "smoothed", "inherited")),
        F.sum(col("smoothed") * log(col("smoothed") / col("inherited"))).alias(
            "information"
        ),
        count("*").alias("listed"),
        F.max("inherited_depth").alias("suffix_depth"),
    )
    contexts = sums.join(
        lower_order.selectExpr("key AS prefix", "count AS seen"), "prefix"
    )

    context_count = col("seen")
    total = col("seen") + smoothing
    suffix_unlisted_mass = greatest(1 - col("inherited"), lit(1e-15))
    unlisted_mass = (
        context_count - col("count") + smoothing * suffix_unlisted_mass
    ) / total
    backoff_weight = unlisted_mass / suffix_unlisted_mass
    divergence = (
        col("information") - col("smoothed") * log(total)
    ) / total + unlisted_mass * log(backoff_weight)
    retained = contexts.filter(
        context_count * divergence > min_divergence * col("listed")
    )
    return retained.select(
        "prefix", "seen", log10(backoff_weight).alias("others"), "suffix_depth"
    )
