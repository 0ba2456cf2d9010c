"""Store intermediate DataFrames in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.errors import StorageError
from loanloom.session import WIDE_TABLE_SETTINGS, lent_settings
from loanloom.sources.files import (
    make_temporary_folder,
    delete_folder,
    generate_unique_name,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_temp_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``. It is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = make_temporary_folder(spark, f"file://{tempfile.gettempdir()}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. Its contents are deleted when the application exits."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _temp_folders:
        _temp_folders[checkpoint_dir] = make_temporary_folder(spark, checkpoint_dir)
    return f"{_temp_folders[checkpoint_dir]}/{generate_unique_name(prefix)}"


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation.

    It is written as Parquet, so it survives executor loss, supports column pruning and gives the
    optimiser accurate size statistics.
    """
    path = new_scratch_path(table.sparkSession, "table")
    table.write.parquet(path)
    materialized_df = table.sparkSession.read.schema(table.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(table: DataFrame) -> None:
    """Delete the files of a ``materialize`` result, which must no longer be in use. No-op for other DataFrames."""
    if path := _materialized_paths.pop(table, None):
        delete_folder(table.sparkSession, path)


def checkpointed(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Row-based storage is much faster than ``materialize`` for rows with long arrays."""
    get_checkpoint_folder(table.sparkSession)
    with lent_settings(table.sparkSession, WIDE_TABLE_SETTINGS):
        return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions on lost executors are recomputed."""
    try:
        table.persist().count()
        yield table
    finally:
        table.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
