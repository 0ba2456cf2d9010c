"""Input and score drift, measured with the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    first,
    floor,
    least,
    lit,
    when,
    zip_with,
)

from loanloom.functions.scores import is_probability, period_start, stability_term
from loanloom.operators.codes import common_code_type, count_codes
from loanloom.operators.columns import columns_except
from loanloom.sources.scratch import create_small_dataframe

SCORE_BINS = 10


def compute_code_drift(training_loans: DataFrame, recent_loans: DataFrame) -> DataFrame:
    """Compute the PSI (``stability_index``) of each attribute present in both loan tables.

    Null is treated as a separate category. ``unseen_codes`` counts the non-null values found only
    in ``recent_loans``, and ``unseen_rows`` counts the loans with those values.
    """
    common_cols = [
        name
        for name in columns_except(training_loans, ["id", "rn"])
        if name in recent_loans.columns
    ]
    code_types = {
        common_code_type(loans, common_cols) for loans in (training_loans, recent_loans)
    }
    code_type = "bigint" if code_types == {"bigint"} else "string"
    training_count = col("before")
    recent_count = col("after")
    code_counts_df = (
        count_codes(training_loans, common_cols, code_type)
        .select(
            "attribute", "code", col("loan_rows").alias("before"), lit(0).alias("after")
        )
        .union(
            count_codes(recent_loans, common_cols, code_type).select(
                "attribute", "code", lit(0), "loan_rows"
            )
        )
        .groupBy("attribute", "code")
        .agg(F.sum(training_count).alias("before"), F.sum(recent_count).alias("after"))
    )
    training_total = training_loans.count()
    recent_total = recent_loans.count()
    has_rows = training_total > 0 and recent_total > 0
    psi = (
        F.sum(
            stability_term(training_count / training_total, recent_count / recent_total)
        )
        if has_rows
        else lit(None)
    )
    is_unseen = col("code").isNotNull() & (training_count == 0)
    drift_df = code_counts_df.groupBy("attribute").agg(
        psi.cast("double").alias("stability_index"),
        count_if(is_unseen).alias("unseen_codes"),
        F.sum(when(is_unseen, recent_count).otherwise(0)).alias("unseen_rows"),
    )
    attributes_df = create_small_dataframe(
        training_loans.sparkSession, zip(common_cols), "attribute string"
    )
    return attributes_df.join(drift_df, "attribute", "left").fillna(
        {"unseen_codes": 0, "unseen_rows": 0}
    )


def compute_score_stability(scores: DataFrame) -> DataFrame:
    """Compute the monthly PSI (``stability_index``) of each model's valid scores against its first month."""
    score_bin = least(floor(SCORE_BINS * col("score")), lit(SCORE_BINS - 1))
    bin_shares = array(
        *(
            count_if(col("bin") == bin_index) / count("*")
            for bin_index in range(SCORE_BINS)
        )
    )
    monthly_df = (
        scores.filter(is_probability(col("score")))
        .withColumn("bin", score_bin)
        .groupBy(
            "model_id", period_start(col("scored_at"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("scorings"),
            avg("score").alias("mean_score"),
            bin_shares.alias("shares"),
        )
    )
    baseline_shares = first("shares").over(
        Window.partitionBy("model_id").orderBy("month_start")
    )
    psi_terms = zip_with("first_shares", "shares", stability_term)
    return (
        monthly_df.withColumn("first_shares", baseline_shares)
        .withColumn(
            "stability_index",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term),
        )
        .drop("shares", "first_shares")
    )
