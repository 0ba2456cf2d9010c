"""Queries that evaluate models by comparing their logged scores with observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.functions.scores import period_start
from loanloom.operators import calibration, drift, metrics, model_reports
from loanloom.queries.tables import TableReader

MODEL_KEY = ["model_id"]


def _load_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return metrics.join_scores_with_labels(
        tables.read("score_log"), tables.read("default_labels")
    )


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.compute_roc_auc(_load_scored_cases(spark, data_dir), MODEL_KEY)


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's unweighted and class-balanced log loss."""
    return metrics.compute_log_loss(_load_scored_cases(spark, data_dir), MODEL_KEY)


def roc_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve and flag the optimal cutoff."""
    return metrics.compute_roc_curve(_load_scored_cases(spark, data_dir), MODEL_KEY)


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's predicted and observed default rates by score decile."""
    return metrics.compute_decile_gains(_load_scored_cases(spark, data_dir), MODEL_KEY)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% AUC confidence interval for each model with at least 30 cases per class."""
    return metrics.compute_auc_interval(_load_scored_cases(spark, data_dir), MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly AUC from sketches."""
    cases = _load_scored_cases(spark, data_dir).withColumn(
        "month_start", period_start(col("scored_at"), "month")
    )
    return metrics.estimate_roc_auc(cases, [*MODEL_KEY, "month_start"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration that maps each model's scores to default probabilities."""
    return calibration.fit_calibration(_load_scored_cases(spark, data_dir), MODEL_KEY)


def auc_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC, segmented by client history length."""
    tables = TableReader(spark, data_dir)
    return model_reports.compute_auc_by_history_length(
        *map(tables.read, ["score_log", "default_labels", "loan_history"])
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model with its previous version on the clients scored by both."""
    tables = TableReader(spark, data_dir)
    return model_reports.compare_versions(
        *map(tables.read, ["saved_models", "score_log", "default_labels"])
    )


def score_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each model's scores against its first month."""
    return drift.compute_score_stability(TableReader(spark, data_dir).read("score_log"))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping round for each logged training run."""
    return model_reports.find_early_stopping_rounds(
        TableReader(spark, data_dir).read("training_log")
    )
