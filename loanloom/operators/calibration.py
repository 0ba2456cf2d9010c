"""Platt scaling: a logistic mapping from model scores to calibrated default probabilities.

All groups are fitted together with Newton's method. Each iteration runs one aggregation over the
distinct scores of the unconverged groups, and the state is materialized between iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from loanloom.errors import TrainingError
from loanloom.functions.numbers import sigmoid, softplus
from loanloom.operators.metrics import count_by_score
from loanloom.operators.skew import broadcast_if_small
from loanloom.sources.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999
EPSILON = 1e-6
# Newton's method converges quadratically, so the error after a step this small is negligible.
NEWTON_STEP_TOLERANCE = 1e-6
LOSS_TOLERANCE = 1e-12
MAX_NEWTON_STEPS = 100


def fit_calibration(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``cases`` count and the ``intercept`` and ``slope`` on score log-odds that minimise log loss.

    Both coefficients and ``calibrated_log_loss`` are null when the classes do not overlap, because
    there is no unique finite minimum.
    """
    clipped_score = least(greatest("score", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    counts_df = materialize(
        count_by_score(
            cases.withColumn("score", log(clipped_score / (1 - clipped_score))), keys
        )
    )
    fits_df = materialize(_initialize_fits(counts_df, keys))
    for _ in range(MAX_NEWTON_STEPS):
        unconverged_df = fits_df.filter("moving")
        if unconverged_df.isEmpty():
            return _format_results(fits_df, keys)
        fits_df = materialize(
            _take_newton_step(
                counts_df, broadcast_if_small(unconverged_df), keys
            ).unionByName(fits_df.filter("NOT moving"))
        )
    raise TrainingError(f"calibration did not converge in {MAX_NEWTON_STEPS} steps")


def _initialize_fits(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Initialize each group with an intercept-only model that matches its default rate.

    The linear predictor is ``a + b * (score - centre) / spread``, which stays well conditioned for tightly clustered
    scores. ``a`` and ``b`` are the candidate coefficients; ``best_a`` and ``best_b`` achieved ``best_loss``.
    """
    score = col("score")
    weight = col("defaults") + col("repaid")
    defaulted_score, repaid_score = (
        when(col(outcome) > 0, score) for outcome in ("defaults", "repaid")
    )
    has_overlap = coalesce(
        (F.max(defaulted_score) > F.min(repaid_score))
        & (F.max(repaid_score) > F.min(defaulted_score)),
        lit(False),
    )
    fits_df = counts_df.groupBy(*keys).agg(
        F.sum(weight).alias("cases"),
        (F.sum(weight * score) / F.sum(weight)).alias("centre"),
        when(has_overlap, F.max(score) - F.min(score)).alias("spread"),
        log(try_divide(F.sum("defaults"), F.sum("repaid"))).alias("a"),
        has_overlap.alias("moving"),
    )
    null_double = lit(None).cast("double")
    return fits_df.withColumns(
        {
            "b": lit(0.0),
            "best_a": null_double,
            "best_b": null_double,
            "best_loss": null_double,
        }
    )


def _take_newton_step(
    counts_df: DataFrame, fits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Take one Newton step per group, or backtrack by half if the previous step increased the loss."""
    a = col("a")
    b = col("b")
    defaults = col("defaults")
    repaid = col("repaid")
    x = (col("score") - col("centre")) / col("spread")
    log_odds = a + b * x
    residual = defaults * sigmoid(-log_odds) - repaid * sigmoid(log_odds)
    curvature = (defaults + repaid) * sigmoid(log_odds) * sigmoid(-log_odds)
    terms = {
        "loss": (defaults * softplus(-log_odds) + repaid * softplus(log_odds))
        / col("cases"),
        "g_a": residual,
        "g_b": residual * x,
        "h_aa": curvature,
        "h_ab": curvature * x,
        "h_bb": curvature * x * x,
    }
    sums_df = (
        counts_df.join(fits_df, list(keys))
        .groupBy(*fits_df.columns)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )

    loss, g_a, g_b, h_aa, h_ab, h_bb = map(col, terms)
    determinant = h_aa * h_bb - h_ab * h_ab
    step_a = try_divide(h_bb * g_a - h_ab * g_b, determinant)
    step_b = try_divide(h_aa * g_b - h_ab * g_a, determinant)
    should_backtrack = col("best_loss").isNotNull() & (
        (loss > col("best_loss") + LOSS_TOLERANCE) | (determinant <= 0)
    )
    converged = F.abs(step_a) + F.abs(step_b) <= NEWTON_STEP_TOLERANCE * (
        1 + F.abs(a) + F.abs(b)
    )
    update_rules = {
        "a": ((a + col("best_a")) / 2, a + step_a),
        "b": ((b + col("best_b")) / 2, b + step_b),
        "best_a": (col("best_a"), a),
        "best_b": (col("best_b"), b),
        "best_loss": (col("best_loss"), loss),
        "moving": (lit(True), ~converged),
    }
    updated_cols = {
        name: when(should_backtrack, backtrack_expr).otherwise(step_expr)
        for name, (backtrack_expr, step_expr) in update_rules.items()
    }
    return sums_df.withColumns(updated_cols).select(*fits_df.columns)


def _format_results(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def zero_if_negligible(value: Column) -> Column:
        return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)

    slope = col("b") / col("spread")
    return fits_df.select(
        *keys,
        "cases",
        zero_if_negligible(col("a") - slope * col("centre")).alias("intercept"),
        zero_if_negligible(slope).alias("slope"),
        col("best_loss").alias("calibrated_log_loss"),
    )
