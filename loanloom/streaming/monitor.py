"""Streaming aggregation of weekly volume and quality metrics per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.scores import row_log_loss, is_probability, period_start
from loanloom.operators.labels import deduplicate_labels
from loanloom.operators.skew import join_lookup
from loanloom.sources.files import Record
from loanloom.sources.scratch import new_scratch_path
from loanloom.sources.stored import StoredTable
from loanloom.streaming.runner import merge_into, start_commit_stream

WEEK_KEY = ["model_id", "week_start"]
SUM_COLUMNS = [
    "scorings",
    "invalid_scores",
    "score_sum",
    "cases",
    "defaults",
    "loss_sum",
]


def monitor_models(
    scores: DataFrame, output: str, labels: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain weekly counts, ``mean_score`` and ``log_loss`` per model, including late-arriving scores.

    The stored sums are the only state. Each micro-batch reads the labels from its clients' buckets.
    Labels are joined per batch because a join in the streaming plan could not isolate skewed client keys.
    """
    labels_table = StoredTable(
        scores.sparkSession, new_scratch_path(scores.sparkSession, "labels"), ["id"]
    )
    labels_table.replace(deduplicate_labels(labels))
    metrics_table = StoredTable(scores.sparkSession, output, WEEK_KEY)

    def process_batch(batch_df: DataFrame, metadata: Record) -> None:
        labels_df = labels_table.read(batch_df.select("id").distinct())
        merge_into(
            metrics_table,
            _compute_row_metrics(join_lookup(batch_df, labels_df, "id", "left")),
            _sum_by_week,
            metadata,
        )

    return start_commit_stream(scores, metrics_table, process_batch, interval)


def _compute_row_metrics(scores: DataFrame) -> DataFrame:
    """Compute each score's contribution to the weekly ``SUM_COLUMNS``."""
    score, flag = col("score"), col("flag")
    is_valid = is_probability(score)
    is_case = is_valid & flag.isNotNull()
    return scores.select(
        "model_id",
        period_start(col("scored_at"), "week").alias("week_start"),
        lit(1).alias("scorings"),
        (~is_valid).cast("int").alias("invalid_scores"),
        when(is_valid, score).otherwise(0.0).alias("score_sum"),
        is_case.cast("int").alias("cases"),
        (is_case & (flag == 1)).cast("int").alias("defaults"),
        when(is_case, row_log_loss(flag, score)).otherwise(0.0).alias("loss_sum"),
    )


def _sum_by_week(tallies: DataFrame) -> DataFrame:
    mean_columns = {
        "mean_score": try_divide("score_sum", col("scorings") - col("invalid_scores")),
        "log_loss": try_divide("loss_sum", "cases"),
    }
    return (
        tallies.groupBy(*WEEK_KEY)
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
        .withColumns(mean_columns)
    )
