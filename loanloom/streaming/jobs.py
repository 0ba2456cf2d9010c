"""Path-based entry points for the streaming jobs. Each job resumes where it left off after a restart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.features import load_vocabulary
from loanloom.sources.label_files import read_labels
from loanloom.sources.saved_models import load_model
from loanloom.streaming import clients, feed, monitor
from loanloom.streaming.runner import read_file_stream


@dataclass(frozen=True)
class StreamSourceConfig:
    """Configuration for a streaming Parquet file source.

    Attributes:
        inbox: the input directory to monitor.
        schema: the input schema, as a DDL string.
        interval: the trigger interval. If unset, the job processes all available data and stops.
        max_bytes: the maximum input size per micro-batch.
    """

    inbox: str
    schema: str
    interval: str | None = None
    max_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return read_file_stream(spark, self.inbox, self.schema, self.max_bytes)


def stream_features(
    spark: SparkSession, arrivals: StreamSourceConfig, store: str
) -> StreamingQuery:
    """Update a feature store as history shards arrive."""
    return clients.maintain_features(arrivals.read(spark), store, arrivals.interval)


def stream_scores(
    spark: SparkSession, arrivals: StreamSourceConfig, model: str, output: str
) -> StreamingQuery:
    """Rescore clients with a saved model bundle as their new loans arrive."""
    return clients.maintain_scores(
        arrivals.read(spark), output, load_model(spark, model), arrivals.interval
    )


def stream_loans(
    spark: SparkSession, arrivals: StreamSourceConfig, output: str
) -> StreamingQuery:
    """Maintain the latest state of every loan in the loan feed."""
    return feed.maintain_current_loans(arrivals.read(spark), output, arrivals.interval)


def stream_feed_quality(
    spark: SparkSession, arrivals: StreamSourceConfig, output: str
) -> StreamingQuery:
    """Maintain data quality counts for the loan feed by report date."""
    return feed.maintain_daily_quality(arrivals.read(spark), output, arrivals.interval)


def stream_unseen_codes(
    spark: SparkSession, arrivals: StreamSourceConfig, vocabulary: str, output: str
) -> StreamingQuery:
    """Monitor the loan feed for values missing from a saved vocabulary."""
    saved_vocabulary = load_vocabulary(spark, vocabulary)
    return feed.watch_unseen_codes(
        arrivals.read(spark),
        output,
        saved_vocabulary.to_table(spark),
        saved_vocabulary.attributes,
        arrivals.interval,
    )


def stream_model_quality(
    spark: SparkSession, arrivals: StreamSourceConfig, labels: str, output: str
) -> StreamingQuery:
    """Track each model's weekly scoring volume and log loss against a label CSV as its scores arrive."""
    return monitor.monitor_models(
        arrivals.read(spark), output, read_labels(spark, labels), arrivals.interval
    )
