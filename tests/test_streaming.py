"""Tests that streams process each row exactly once when a micro-batch fails partway through."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id

from loanloom.operators.columns import nonzero_features
from loanloom.queries import streams_sql
from loanloom.queries.tables import TableReader
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.files import CommitLog
from loanloom.sources.stored import StoredTable, read_table
from loanloom.streaming import clients, feed, monitor
from loanloom.streaming.runner import write_backfill_batches, read_file_stream
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(params=["before the commit", "after the commit"])
def run_with_crash(request, spark, folder, monkeypatch):
    """Stream a table in two micro-batches, failing the second once before or after its commit."""
    original_append = CommitLog.append

    def failing_append(commit_log, record):
        is_output = commit_log._folder == f"{folder('output')}/_commits"
        if request.param == "after the commit" or not is_output:
            original_append(commit_log, record)
        if is_output:
            raise InterruptedError

    def run(df, start_query):
        def process_available_files():
            start_query(
                read_file_stream(spark, folder("inbox"), df.schema), folder("output")
            ).awaitTermination()

        batches = write_backfill_batches(
            df, folder("inbox"), monotonically_increasing_id() % 2
        )
        next(batches)
        process_available_files()
        next(batches)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "append", failing_append)
            process_available_files()
        process_available_files()
        return folder("output")

    return run


def test_sums_in_output_table_recover_after_crash(spark, odd_dir, run_with_crash):
    tables = TableReader(spark, odd_dir)
    start_monitor = partial(
        monitor.monitor_models, labels=tables.read("default_labels")
    )
    output = run_with_crash(tables.read("score_log"), start_monitor)
    expected = run_duckdb_sql(odd_dir, streams_sql.WEEKLY_MODEL_QUALITY)
    assert_same_rows(read_table(spark, output).select(*expected.column_names), expected)


def test_counts_in_state_store_recover_after_crash(spark, odd_dir, run_with_crash):
    output = run_with_crash(
        TableReader(spark, odd_dir).read("loan_feed"), feed.maintain_daily_quality
    )
    assert_same_rows(
        read_table(spark, output),
        run_duckdb_sql(odd_dir, streams_sql.FEED_DAILY_QUALITY),
    )


def test_deduplication_stores_only_message_ids(spark, odd_dir, run_with_crash):
    output = run_with_crash(
        TableReader(spark, odd_dir).read("loan_feed"), feed.maintain_current_loans
    )
    expected = run_duckdb_sql(odd_dir, streams_sql.CURRENT_LOANS)
    assert_same_rows(read_table(spark, output).select(*expected.column_names), expected)
    assert read_table(spark, f"{output}/_seen").columns == ["update_id", "batch"]
    assert not Path(output, "_stream", "state").exists()


def test_feature_store_recovers_after_crash(spark, odd_dir, run_with_crash):
    output = run_with_crash(
        TableReader(spark, odd_dir).read("loan_history"), clients.maintain_features
    )
    features = nonzero_features(FeatureStore(spark, output).features())
    assert_same_rows(features, run_duckdb_sql(odd_dir, streams_sql.CLIENT_FEATURES))


def run_daily_quality_stream(updates, folder):
    stream_df = read_file_stream(updates.sparkSession, folder("inbox"), updates.schema)
    feed.maintain_daily_quality(stream_df, folder("out")).awaitTermination()


def test_file_with_old_modification_time_is_processed(spark, odd_dir, folder):
    updates = TableReader(spark, odd_dir).read("loan_feed")
    batches = write_backfill_batches(updates, folder("inbox"), col("update_id") % 2)
    for batch_index, batch_dir in enumerate(batches):
        for file in Path(batch_dir).iterdir() if batch_index else ():
            os.utime(file, (0, 86_400))
        run_daily_quality_stream(updates, folder)
    assert_same_rows(
        read_table(spark, folder("out")),
        run_duckdb_sql(odd_dir, streams_sql.FEED_DAILY_QUALITY),
    )


def test_output_table_without_checkpoint_is_rejected(spark, odd_dir, folder):
    updates = TableReader(spark, odd_dir).read("loan_feed")
    updates.write.parquet(folder("inbox"))
    StoredTable(spark, folder("out"), ["id"]).replace(spark.range(1), {"batch": 5})
    with pytest.raises(StreamingQueryException, match="is at batch 5"):
        run_daily_quality_stream(updates, folder)
