"""Univariate and pairwise screening of history features before model training."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.columns import union_by_name
from loanloom.operators.features import (
    COUNT_SUFFIX,
    SHARE_SUFFIX,
    share_array_expr,
    get_share_names,
    summary_feature_exprs,
)
from loanloom.operators.labels import collect_class_counts, deduplicate_labels
from loanloom.operators.metrics import compute_auc_from_counts
from loanloom.operators.profiling import value_range
from loanloom.operators.shares import compute_category_shares
from loanloom.operators.totals import compute_client_totals
from loanloom.operators.vocabulary import Vocabulary, fit_vocabulary
from loanloom.sources.scratch import checkpointed, materialize, create_small_dataframe

TERM_KEY = ["attribute", "code"]
# A matrix of doubles with this many rows and columns takes 128 MB.
MATRIX_SIZE_LIMIT = 4_096
DEFAULT_CORRELATION_THRESHOLD = 0.7
PAIR_SCHEMA = "feature_a string, feature_b string, correlation double"


def _compute_labelled_shares(
    history: DataFrame, labels: DataFrame, layout: HistoryLayout
) -> tuple[DataFrame, int, int]:
    """Return the category shares, default count and repaid count for labelled clients with history."""
    loans = layout.loans(history)
    deduplicated_labels = deduplicate_labels(labels)
    counts = collect_class_counts(
        deduplicated_labels.join(layout.clients(history), "id")
    )
    return (
        compute_category_shares(loans, layout.attributes(history), deduplicated_labels),
        counts.get(1, 0),
        counts.get(0, 0),
    )


def compute_default_rates(
    history: DataFrame, labels: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute the client ``default_rate`` for each category value, and its ``lift`` over the overall rate."""
    shares, num_defaults, num_repaid = _compute_labelled_shares(history, labels, layout)
    term_counts = shares.groupBy(*TERM_KEY).agg(
        count("*").alias("clients"), count_if(col("flag") == 1).alias("defaults")
    )
    default_rate = col("defaults") / col("clients")
    overall_rate = try_divide(lit(num_defaults), lit(num_defaults + num_repaid))
    return term_counts.withColumns(
        {"default_rate": default_rate, "lift": try_divide(default_rate, overall_rate)}
    )


def compute_feature_aucs(
    history: DataFrame, labels: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute ``share_auc`` and ``count_auc``, the exact univariate AUCs of each category value's two features.

    Shares are sparse: clients without a value have no row for it. They all score 0 and are added as one aggregate row.
    """
    shares, num_defaults, num_repaid = _compute_labelled_shares(history, labels, layout)
    flag = col("flag")
    present_counts = materialize(
        shares.groupBy(
            *TERM_KEY,
            col("share").alias("share_auc"),
            col("loan_rows").cast("double").alias("count_auc"),
        ).agg(
            count_if(flag == 1).alias("defaults"), count_if(flag == 0).alias("repaid")
        )
    )
    absent_counts = present_counts.groupBy(*TERM_KEY).agg(
        (num_defaults - F.sum("defaults")).alias("defaults"),
        (num_repaid - F.sum("repaid")).alias("repaid"),
    )
    measures = ["share_auc", "count_auc"]
    score_counts = (
        present_counts.unionByName(
            absent_counts.withColumns(dict.fromkeys(measures, lit(0.0)))
        )
        .unpivot([*TERM_KEY, "defaults", "repaid"], measures, "measure", "score")
        .groupBy(*TERM_KEY, "measure", "score")
        .agg(F.sum("defaults").alias("defaults"), F.sum("repaid").alias("repaid"))
    )
    return (
        compute_auc_from_counts(score_counts, [*TERM_KEY, "measure"])
        .groupBy(*TERM_KEY)
        .pivot("measure", measures)
        .max("auc")
    )


def profile_features(
    history: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute ``nonzero_clients``, the value range and ``has_fraction`` for each history ``feature`` over all clients.

    Uses the long format, so no vocabulary is needed. Clients without a value only contribute a 0
    to the range.
    """
    loans = layout.loans(history)
    payments_vocabulary = Vocabulary(tuple(layout.payments(loans)), (), "bigint", ())
    summary_exprs = summary_feature_exprs(layout)
    summary_df = materialize(
        compute_client_totals(history, payments_vocabulary, layout)
        .withColumns(summary_exprs)
        .select(*summary_exprs)
    )
    term_exprs = {
        SHARE_SUFFIX: col("share"),
        COUNT_SUFFIX: col("loan_rows").cast("double"),
    }
    terms_df = compute_category_shares(loans, layout.attributes(history)).withColumns(
        term_exprs
    )
    long_df = union_by_name(
        [
            terms_df.unpivot(TERM_KEY, list(term_exprs), "name", "value"),
            summary_df.unpivot([], list(summary_exprs), "name", "value"),
        ]
    )
    value = col("value")
    profile = long_df.groupBy(*TERM_KEY, "name").agg(
        count("*").alias("holders"),
        count_if(value != 0).alias("nonzero_clients"),
        *value_range(value),
    )
    implicit_zero = when(col("holders") < summary_df.count(), 0.0)
    return profile.select(
        concat(concat_ws("_", *TERM_KEY), "name").alias("feature"),
        "nonzero_clients",
        least("min_value", implicit_zero).alias("min_value"),
        greatest("max_value", implicit_zero).alias("max_value"),
        "has_fraction",
    )


def find_correlated_shares(
    history: DataFrame,
    threshold: float = DEFAULT_CORRELATION_THRESHOLD,
    layout: HistoryLayout = STANDARD_LAYOUT,
    size_limit: int = MATRIX_SIZE_LIMIT,
) -> DataFrame:
    """Find pairs of share features whose absolute Pearson correlation over all clients is at least ``threshold``.

    Each task accumulates a Gram matrix with one row and column per category value, up to
    ``size_limit`` values. Constant features are excluded from the result.
    """
    spark = history.sparkSession
    vocabulary = fit_vocabulary(layout.loans(history), size_limit)
    shares = checkpointed(
        compute_client_totals(history, vocabulary, layout).select(
            share_array_expr().alias("shares")
        )
    )
    if len(vocabulary) < 2 or shares.count() < 2:
        return create_small_dataframe(spark, [], PAIR_SCHEMA)

    # MLlib treats a variance below 1e-12 as zero. A value that occurs only in a pooled account falls
    # below that, so scale every feature to the same range first.
    vectors_df = shares.select(array_to_vector(col("shares")).alias("shares"))
    scaled_df = (
        MinMaxScaler(inputCol="shares", outputCol="stretched")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    corr_matrix = (
        Correlation.corr(scaled_df, "stretched").first()[0].toArray().clip(-1, 1)
    )

    names = get_share_names(vocabulary)
    correlated_pairs = np.argwhere(np.triu(np.abs(corr_matrix) >= threshold, k=1))
    return create_small_dataframe(
        spark,
        [
            (*sorted((names[i], names[j])), float(corr_matrix[i, j]))
            for i, j in correlated_pairs
        ],
        PAIR_SCHEMA,
    )
