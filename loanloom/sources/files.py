"""Helpers for small JSON records and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from loanloom.errors import StorageError

Record = dict[str, Any]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Return a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def canonicalise_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in ``folder`` recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise StorageError(f"{target} was written by another job in the meantime")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` recursively. Use only for directories created by the current process."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of the files visible to Spark readers at or under ``path``."""
    file_uris = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .inputFiles()
    )
    return sorted(map(unquote, file_uris))


def parquet_columns(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string, without running a Spark job."""
    hadoop = getattr(spark._jvm, "org.apache.parquet.hadoop")
    input_file = hadoop.util.HadoopInputFile.fromPath(
        _get_fs_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(hadoop.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().toString()


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a text file, stripping any byte order mark. Supports compressed files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    io = spark._jvm.java.io
    with closing(fs.open(hadoop_path)) as stream:
        reader = io.BufferedReader(
            io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
        )
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), ""
        ).removeprefix("\ufeff")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{generate_unique_name('loanloom')}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_record(spark: SparkSession, path: str) -> Record:
    """Read a single JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically, using a temporary file and a rename."""
    temp_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_record(spark: SparkSession, path: str, record: Record) -> None:
    """Write a new JSON file atomically."""
    write_bytes(spark, path, json.dumps(record).encode())


class CommitLog:
    """A directory of sequentially numbered commits. The latest is the current state, and appends are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        versions = [
            int(name.removesuffix(".json"))
            for name in list_names(spark, folder)
            if name.endswith(".json")
        ]
        self._number = max(versions, default=0)
        self.latest: Record | None = (
            read_record(spark, self._path(self._number)) if versions else None
        )

    def append(self, record: Record) -> None:
        """Append the next commit record. Fails if another writer has committed since the log was opened."""
        write_record(self._spark, self._path(self._number + 1), record)
        self._number += 1
        self.latest = record

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
