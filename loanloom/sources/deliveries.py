"""Read and write loan history deliveries: Parquet shards whose schemas may differ."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from loanloom.errors import StorageError
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.columns import union_by_name
from loanloom.session import run_concurrently
from loanloom.sources.files import (
    canonicalise_path,
    list_data_files,
    list_names,
    parquet_columns,
)
from loanloom.sources.partitioned import write_partitioned
from loanloom.sources.stored import PANDAS_INDEX_COLUMN, open_table, read_table

# Table metadata key listing the columns that a job has added to a history table.
BOOKKEEPING_KEY = "bookkeeping"


def read_shards(
    spark: SparkSession, paths: Sequence[str], layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read Parquet files, directories or loanloom tables into one history DataFrame, validating every file's schema.

    Files with the same schema share one scan, so the plan grows with the number of schemas rather than
    shards. Columns are matched by name and differing numeric types are widened. Columns that a loanloom
    job recorded as ``bookkeeping`` in the table metadata are dropped because they are not attributes.
    """
    if not paths:
        raise StorageError("no history shards were given")
    paths_by_scan: dict[_ScanSpec, list[str]] = defaultdict(list)
    for shards in run_concurrently(spark, partial(_find_shards, spark), paths):
        for scan, shard_path in shards:
            paths_by_scan[scan].append(shard_path)
    dfs = [scan.read(spark, shard_paths) for scan, shard_paths in paths_by_scan.items()]
    for df, shard_paths in zip(dfs, paths_by_scan.values(), strict=True):
        layout.check(df, shard_paths[0])
    return union_by_name(dfs)


class _ScanSpec(NamedTuple):
    """Grouping key for shards that can be read in a single scan.

    ``columns`` is the Parquet footer schema, or None for a loanloom table. ``base`` is that table's
    path, or the base path for partition discovery.
    """

    columns: str | None
    base: str | None
    bookkeeping: tuple[str, ...]

    def read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        reader = spark.read.option("basePath", self.base) if self.base else spark.read
        df = reader.parquet(*paths) if self.columns else read_table(spark, self.base)
        return df.drop(PANDAS_INDEX_COLUMN, *self.bookkeeping)


def _find_shards(spark: SparkSession, path: str) -> list[tuple[_ScanSpec, str]]:
    """Return a (scan spec, path) pair for the loanloom table at ``path``, or else for each data file under it."""
    directory = canonicalise_path(spark, path)
    parent, _, name = directory.rpartition("/")
    table = open_table(spark, directory)
    root_table = (
        open_table(spark, parent) if "=" in name and not table.exists else table
    )
    bookkeeping = tuple(root_table.notes.get(BOOKKEEPING_KEY, ()))
    if table.exists:
        return [(_ScanSpec(None, directory, bookkeeping), path)]

    def get_base_path(file: str) -> str | None:
        relative_path = file.partition(f"{urlsplit(directory).path}/")[2]
        return directory if "=" in relative_path.rpartition("/")[0] else None

    files = list_data_files(spark, path)
    if not files:
        raise StorageError(f"{path} holds no Parquet file")
    schemas = run_concurrently(spark, partial(parquet_columns, spark), files)
    return [
        (_ScanSpec(schema, get_base_path(file), bookkeeping), file)
        for file, schema in zip(files, schemas, strict=True)
    ]


def write_shards(df: DataFrame, output_dir: str, by: str = "shard") -> list[str]:
    """Write Parquet partitioned by the integer column ``by`` and return the partition paths sorted by its value.

    There is no shuffle, so a large shard consists of several files written by several tasks. An empty
    DataFrame produces one empty shard.
    """
    write_partitioned(df, output_dir, [by])
    prefix = f"{by}="
    shard_ids = sorted(
        int(name.removeprefix(prefix))
        for name in list_names(df.sparkSession, output_dir)
        if "=" in name
    )
    if not shard_ids:
        df.drop(by).write.parquet(f"{output_dir}/{prefix}0")
    return [f"{output_dir}/{prefix}{shard_id}" for shard_id in shard_ids or [0]]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the names, sizes and modification times of all data files under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.sum(
        xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    )
    file_count, checksum = files.agg(count("*"), digest).first()
    return f"{file_count}:{checksum}"
