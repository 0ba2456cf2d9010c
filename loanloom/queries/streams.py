"""Queries that backfill the streaming jobs and return their output tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from loanloom.layout import STANDARD_LAYOUT
from loanloom.models.bundle import Bundle
from loanloom.operators.vocabulary import count_observed_codes
from loanloom.queries.tables import TableReader
from loanloom.queries.training import train_and_save_bundle
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.saved_models import load_model
from loanloom.sources.scratch import new_scratch_path
from loanloom.sources.stored import read_table
from loanloom.streaming import clients, feed, monitor
from loanloom.streaming.runner import write_backfill_batches, read_file_stream

BACKFILL_BATCHES = 3


def _run_backfill(
    table: DataFrame,
    start: Callable[[DataFrame, str], StreamingQuery],
    batch_key: Column | None = None,
) -> str:
    """Replay a table through a streaming job and return the output directory.

    Rows are assigned to batches by ``batch_key``, or round-robin if it is omitted. The job stops after
    each batch and resumes from its checkpoint for the next one, as it would under a scheduler.
    """
    spark = table.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    output_dir = new_scratch_path(spark, "stream")
    batch_index = pmod(
        monotonically_increasing_id() if batch_key is None else batch_key,
        lit(BACKFILL_BATCHES),
    )
    for _ in write_backfill_batches(table, input_dir, batch_index):
        start(
            read_file_stream(spark, input_dir, table.schema), output_dir
        ).awaitTermination()
    return output_dir


def stream_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loan history a few shards at a time and return each client's non-zero features."""
    store_path = _run_backfill(
        TableReader(spark, data_dir).read("loan_history"),
        clients.maintain_features,
        col("shard"),
    )
    return FeatureStore(spark, store_path).nonzero_features()


def stream_rescore_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest streaming ``score`` and the ``batch_score`` computed from its full history."""
    tables = TableReader(spark, data_dir)
    saved = load_model(spark, train_and_save_bundle(spark, tables))
    history = tables.read("applicant_history")
    stream_scores = read_table(
        spark, _run_backfill(history, partial(clients.maintain_scores, saved=saved))
    )
    batch_scores = (
        Bundle.from_model(saved.model)
        .score(history)
        .select("id", col("score").alias("batch_score"))
    )
    return stream_scores.select("id", "loan_rows", "score").join(
        batch_scores, "id", "full"
    )


def stream_current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every loan in the feed."""
    loans = read_table(
        spark,
        _run_backfill(
            TableReader(spark, data_dir).read("loan_feed"), feed.maintain_current_loans
        ),
    )
    return loans.select(
        "id",
        "rn",
        "update_id",
        "reported_at",
        "withdrawn",
        "loan_status",
        "enc_paym_0",
        "updates",
    )


def stream_feed_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the feed's updates by report date."""
    return read_table(
        spark,
        _run_backfill(
            TableReader(spark, data_dir).read("loan_feed"), feed.maintain_daily_quality
        ),
    )


def stream_unseen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values in the feed that do not appear in the training history."""
    tables = TableReader(spark, data_dir)
    loans = tables.loans()
    start_query = partial(
        feed.watch_unseen_codes,
        known=count_observed_codes(loans),
        attributes=STANDARD_LAYOUT.attributes(loans),
    )
    return read_table(spark, _run_backfill(tables.read("loan_feed"), start_query))


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's weekly scoring volume, invalid score count and log loss."""
    tables = TableReader(spark, data_dir)
    start_query = partial(monitor.monitor_models, labels=tables.read("default_labels"))
    weekly_metrics = read_table(
        spark, _run_backfill(tables.read("score_log"), start_query)
    )
    return weekly_metrics.select(
        *monitor.WEEK_KEY,
        "scorings",
        "invalid_scores",
        "mean_score",
        "cases",
        "defaults",
        "log_loss",
    )
