"""Discrimination and calibration metrics for loan default predictions.

The input is a table of predictions, each with a ``score`` and a ``flag`` of 0 or 1, grouped by
``keys``. Rank-based metrics first aggregate to one row per distinct score and then apply
``with_running_totals``, so that a large group is never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from loanloom.functions.scores import row_log_loss, is_probability, clipped_neg_log
from loanloom.operators.labels import deduplicate_labels
from loanloom.operators.running import with_running_totals
from loanloom.operators.skew import join_lookup

Z_SCORE_95 = 1.96
# Each class's quantile sketch has a rank error of at most 1 / (2 * points) + 1 / accuracy. Summing
# over both classes bounds the AUC error at 0.003.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def join_scores_with_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join logged scores to each client's ``flag``, dropping invalid probabilities and unlabelled clients."""
    valid_df = scores.filter(is_probability(col("score")) & col("id").isNotNull())
    return join_lookup(valid_df, deduplicate_labels(labels), "id")


def count_by_score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``defaults`` and ``repaid`` rows per group and distinct ``score``."""
    flag = col("flag")
    return predictions.groupBy(*keys, "score").agg(
        count_if(flag == 1).alias("defaults"), count_if(flag == 0).alias("repaid")
    )


def _count_below_score(count_col: str) -> Column:
    """Count a class's rows below the current score, with ties counting as half."""
    return col(f"{count_col}_so_far") - col(count_col) / 2


def _auc_expr() -> Column:
    pair_count = F.sum("defaults").cast("double") * F.sum("repaid")
    return try_divide(
        F.sum(col("defaults") * _count_below_score("repaid")), pair_count
    ).alias("auc")


def _case_count_exprs() -> list[Column]:
    return [
        F.sum(col("defaults") + col("repaid")).alias("cases"),
        F.sum("defaults").alias("defaults"),
    ]


def _balanced_loss_expr(default_loss: Column, repaid_loss: Column) -> Column:
    """Macro-average the loss over the classes present, which is equivalent to weighting them equally."""
    return coalesce((default_loss + repaid_loss) / 2, default_loss, repaid_loss).alias(
        "balanced_log_loss"
    )


def compute_auc_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same result as ``compute_roc_auc`` from counts in the ``count_by_score`` format."""
    return (
        with_running_totals(counts_df, keys, "score", ["repaid"])
        .groupBy(*keys)
        .agg(*_case_count_exprs(), _auc_expr())
    )


def compute_roc_auc(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``cases``, ``defaults`` and the exact ``auc``. Ties count as half; AUC is null with only one class."""
    return compute_auc_from_counts(count_by_score(predictions, keys), keys)


def compute_log_loss(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``cases``, the mean ``log_loss`` and ``balanced_log_loss``, which weights both classes equally."""
    flag = col("flag")
    loss = row_log_loss(flag, col("score"))
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        avg(loss).alias("log_loss"),
        _balanced_loss_expr(avg(when(flag == 1, loss)), avg(when(flag == 0, loss))),
    )


def compute_auc_and_loss(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc`` and ``balanced_log_loss`` in a single pass over the predictions."""

    def mean_loss(count_col: str, probability: Column) -> Column:
        return try_divide(
            F.sum(col(count_col) * clipped_neg_log(probability)), F.sum(count_col)
        )

    score = col("score")
    ranked_df = with_running_totals(
        count_by_score(predictions, keys), keys, "score", ["repaid"]
    )
    return ranked_df.groupBy(*keys).agg(
        _auc_expr(),
        _balanced_loss_expr(
            mean_loss("defaults", score), mean_loss("repaid", 1 - score)
        ),
    )


def _score_quantiles_expr() -> Column:
    percentiles = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    return expr(
        f"percentile_approx(score, array({percentiles}), {SKETCH_ACCURACY})"
    ).alias("points")


def estimate_auc_and_loss(
    predictions: DataFrame, key: str
) -> list[dict[str, float | None]]:
    """Collect ``balanced_log_loss`` and an approximate ``auc`` (as in ``estimate_roc_auc``) per low-cardinality ``key``.

    Runs a single aggregation of sums and mergeable sketches. Every group must contain both classes.
    """
    loss = avg(row_log_loss(col("flag"), col("score"))).alias("loss")
    class_stats = sorted(
        predictions.groupBy(key, "flag").agg(loss, _score_quantiles_expr()).collect()
    )
    return [
        {
            key: repaid[key],
            "auc": float(
                1 + np.sign(np.subtract.outer(defaults.points, repaid.points)).mean()
            )
            / 2,
            "balanced_log_loss": (repaid.loss + defaults.loss) / 2,
        }
        for repaid, defaults in batched(class_stats, 2)
    ]


def estimate_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``cases``, ``defaults`` and an ``auc_estimate`` accurate to 0.003, without shuffling the input rows.

    Each class is summarised by evenly spaced score quantiles. The bound is based on rank error, so
    it also holds when scores are tied or concentrated in a narrow range.
    """
    quantiles_df = predictions.groupBy(*keys, "flag").agg(
        F.count("*").alias("size"), _score_quantiles_expr()
    )
    flag, class_size = col("flag"), col("size")
    counts_df = (
        quantiles_df.withColumn("score", explode("points"))
        .groupBy(*keys, "score")
        .agg(
            F.sum(flag * class_size).alias("defaults"),
            F.sum((1 - flag) * class_size).alias("repaid"),
        )
    )
    # Each quantile was weighted by its full class size, so divide to recover the row counts.
    count_exprs = [
        expr(f"{name} DIV {SKETCH_POINTS}").alias(name)
        for name in ("cases", "defaults")
    ]
    return compute_auc_from_counts(counts_df, keys).select(
        *keys, *count_exprs, col("auc").alias("auc_estimate")
    )


def compute_auc_interval(
    predictions: DataFrame, keys: Sequence[str], min_class_cases: int = 30
) -> DataFrame:
    """Compute ``auc``, its ``std_error`` and a 95% confidence interval for groups with enough rows in both classes.

    The variance follows DeLong et al. (Biometrics, 1988). It is derived from each row's placement
    value relative to the other class, so no resampling is needed.
    """

    def variance_of_mean(count_col: str, other_count_col: str) -> Column:
        placement = _count_below_score(other_count_col) / col(
            f"{other_count_col}_overall"
        )
        count = F.sum(count_col)
        total = F.sum(col(count_col) * placement)
        sum_squared_deviations = (
            F.sum(col(count_col) * placement * placement) - total * total / count
        )
        return try_divide(greatest(sum_squared_deviations, lit(0.0)), count - 1) / count

    ranked_df = with_running_totals(
        count_by_score(predictions, keys), keys, "score", ["defaults", "repaid"]
    )
    std_error = sqrt(
        variance_of_mean("defaults", "repaid") + variance_of_mean("repaid", "defaults")
    )
    auc = col("auc")
    margin = Z_SCORE_95 * col("std_error")
    return (
        ranked_df.filter(
            least("defaults_overall", "repaid_overall") >= max(1, min_class_cases)
        )
        .groupBy(*keys)
        .agg(_auc_expr(), std_error.alias("std_error"))
        .withColumns(
            {
                "ci_low": greatest(auc - margin, lit(0.0)),
                "ci_high": least(auc + margin, lit(1.0)),
            }
        )
    )


def compute_roc_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, with one point per ``cutoff``.

    ``is_best`` marks the highest cutoff that maximises Youden's J (``true_rate - false_rate``).
    """

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18, 0)")

    ranked_df = with_running_totals(
        count_by_score(predictions, keys),
        keys,
        "score",
        ["defaults", "repaid"],
        descending=True,
    )
    # Scale Youden's J by the rates' common denominator so that ties compare exactly.
    scaled_j = to_decimal("defaults_so_far") * to_decimal(
        "repaid_overall"
    ) - to_decimal("repaid_so_far") * to_decimal("defaults_overall")
    best_cutoffs_df = (
        ranked_df.filter(least("defaults_overall", "repaid_overall") > 0)
        .groupBy(*keys)
        .agg(max_by("score", struct(scaled_j, "score")).alias("score"))
        .withColumn("is_best", lit(True))
    )
    return ranked_df.join(best_cutoffs_df, [*keys, "score"], "left").select(
        *keys,
        col("score").alias("cutoff"),
        col("defaults_so_far").alias("true_positives"),
        col("repaid_so_far").alias("false_positives"),
        try_divide("defaults_so_far", "defaults_overall").alias("true_rate"),
        try_divide("repaid_so_far", "repaid_overall").alias("false_rate"),
        col("is_best").isNotNull().alias("is_best"),
    )


def compute_decile_gains(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute predicted and observed default rates by score ``decile``, riskiest first. Tied scores share a decile.

    ``captured`` is the cumulative share of the group's defaults through each decile.
    """
    counts_df = count_by_score(predictions, keys).withColumn(
        "cases", col("defaults") + col("repaid")
    )
    decile = expr("int(1 + (10 * (cases_so_far - cases)) DIV cases_overall)")
    deciles_df = (
        with_running_totals(counts_df, keys, "score", ["cases"], descending=True)
        .groupBy(*keys, decile.alias("decile"))
        .agg(
            *_case_count_exprs(),
            (F.sum(col("score") * col("cases")) / F.sum("cases")).alias("mean_score"),
        )
    )
    window = Window.partitionBy(*keys)
    capture_rate = try_divide(
        F.sum("defaults").over(window.orderBy("decile")), F.sum("defaults").over(window)
    )
    return deciles_df.withColumns(
        {"default_rate": col("defaults") / col("cases"), "captured": capture_rate}
    )
