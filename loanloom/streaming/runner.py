"""Stream Parquet files from a directory and commit each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanloom.errors import StorageError
from loanloom.functions.sql import column
from loanloom.operators.columns import columns_except
from loanloom.sources.deliveries import write_shards
from loanloom.sources.files import Record, move
from loanloom.sources.scratch import checkpointed, new_scratch_path
from loanloom.sources.stored import StoredTable

CombineFn = Callable[[DataFrame], DataFrame]

# By default, Spark ignores files whose modification time is over a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, reading at most ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(input_dir)


def start_commit_stream(
    stream_df: DataFrame,
    table: StoredTable,
    commit_fn: Callable[[DataFrame, Record], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``commit_fn`` with each micro-batch and the metadata it must store with its write to ``table``.

    The metadata holds the batch ID, so a batch that Spark replays after a restart is not applied
    twice. The stream's checkpoint is stored in the table's directory, and the two must stay in
    sync. Without a trigger ``interval`` (e.g. ``"5 minutes"``), the query stops once it has caught up.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes.get("batch", -1)
        if batch_id == last_batch_id + 1:
            commit_fn(batch_df, {"batch": batch_id})
        elif batch_id == last_batch_id:
            # Evaluate the replayed batch anyway, or Spark's state store will not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise StorageError(
                f"{table.folder} is at batch {last_batch_id}, but its stream is at batch {batch_id}"
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.folder}/_stream"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(commit_once).start()


def merge_into(
    table: StoredTable, source_df: DataFrame, combine_fn: CombineFn, metadata: Record
) -> None:
    """Combine new rows with the stored rows that share their keys and upsert the result.

    ``combine_fn`` reduces rows to one per key, and must accept its own output as input.
    """
    updates_df = checkpointed(combine_fn(source_df))
    if table.exists:
        updates_df = combine_fn(
            updates_df.unionByName(table.read(updates_df.select(*table.keys)))
        )
    table.upsert(updates_df, notes=metadata)


def start_merge_stream(
    stream_df: DataFrame,
    table: StoredTable,
    combine_fn: CombineFn,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``merge_into`` to each micro-batch, exactly once."""
    return start_commit_stream(
        stream_df,
        table,
        lambda batch_df, metadata: merge_into(table, batch_df, combine_fn, metadata),
        interval,
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row once, in the micro-batch where it first appears. Rows with equal ``keys`` must be identical.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new as long as it has been seen at only one batch timestamp.
    """
    batch_time = col("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            *(
                first(column(name)).alias(name)
                for name in columns_except(stream_df, keys)
            ),
            (F.min(batch_time) == F.max(batch_time)).alias("_is_new"),
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_batch(
    state_table: StoredTable, batch_df: DataFrame, metadata: Record
) -> DataFrame:
    """Deduplicate like ``deduplicate_stream``, but store only keys, since wide rows would fill the state store.

    ``state_table`` records the first batch ID for each key, so a replayed batch returns the same rows.
    """
    deduped_df = checkpointed(batch_df.dropDuplicates(state_table.keys))
    if state_table.exists:
        seen_keys_df = state_table.read(deduped_df.select(*state_table.keys)).filter(
            col("batch") < metadata["batch"]
        )
        deduped_df = checkpointed(
            deduped_df.join(seen_keys_df, state_table.keys, "left_anti")
        )
    state_table.upsert(
        deduped_df.select(
            *state_table.keys, lit(metadata["batch"]).cast("bigint").alias("batch")
        )
    )
    return deduped_df


def write_backfill_batches(
    df: DataFrame, input_dir: str, batch_col: Column
) -> Iterator[str]:
    """Backfill a stream from ``df``, moving the rows of one ``batch_col`` value into ``input_dir`` per iteration."""
    staging_dirs = write_shards(
        df.withColumn("batch", batch_col),
        new_scratch_path(df.sparkSession, "backfill"),
        by="batch",
    )
    for index, staging_dir in enumerate(staging_dirs):
        move(df.sparkSession, staging_dir, f"{input_dir}/delivery-{index}")
        yield f"{input_dir}/delivery-{index}"
