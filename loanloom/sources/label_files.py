"""Read and write label files: CSV with a header listing ``id``, ``flag`` and any extra columns, in any order."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    shiftrightunsigned,
    timestamp_add,
    trim,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from loanloom.errors import StorageError
from loanloom.functions.sql import column
from loanloom.operators.columns import columns_except, require_columns, union_by_name
from loanloom.operators.skew import broadcast_if_small
from loanloom.session import run_concurrently
from loanloom.sources.files import list_data_files, first_line
from loanloom.sources.scratch import materialize

LABEL_TYPES = {"id": "bigint", "flag": "tinyint"}
# Strings that CSV exports use for missing values, including the empty field.
NULL_STRINGS = ("", "NA", "N/A", "<NA>", "NaN", "nan", "NULL", "null", "None")
UTC_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed label files, matching columns by each file's header. Unnamed columns are dropped.

    ``id`` and ``flag`` are parsed as integers, accepting values such as ``1.0``. Extra columns are
    inferred as bigint or double if all values can be cast, and as string otherwise. A file missing
    ``id`` or ``flag`` raises immediately with its name; a malformed line fails the job that reads it.
    """
    file_paths = list_data_files(spark, path)
    files_by_header = defaultdict(list)
    for file_path, header in zip(
        file_paths,
        run_concurrently(spark, partial(first_line, spark), file_paths),
        strict=True,
    ):
        if header:
            files_by_header[header].append(file_path)
    if not files_by_header:
        raise StorageError(f"{path} holds no label file")
    return _with_inferred_types(
        union_by_name(
            [
                _read_files_with_header(spark, *group)
                for group in files_by_header.items()
            ]
        )
    )


def _read_files_with_header(
    spark: SparkSession, header: str, file_paths: list[str]
) -> DataFrame:
    """Read files that share a header, with ``id`` and ``flag`` as integers and other columns as strings."""
    column_names = [name.strip() for name in next(csv.reader([header]))]
    schema = StructType(
        [
            StructField(name or f"_unnamed_{i}", StringType())
            for i, name in enumerate(column_names)
        ]
    )
    raw_df = spark.read.csv(
        file_paths, schema=schema, header=True, escape='"', mode="FAILFAST"
    )
    require_columns(raw_df, LABEL_TYPES, file_paths[0])

    def parse_column(name: str) -> Column:
        text = when(~trim(column(name)).isin(*NULL_STRINGS), column(name))
        if name not in LABEL_TYPES:
            return text.alias(name)
        error_message = concat(
            "_metadata.file_path", lit(f" has the unusable {name} "), text
        )
        parsed_value = coalesce(
            _parse_integer(text, LABEL_TYPES[name]), raise_error(error_message)
        )
        return when(text.isNotNull(), parsed_value).alias(name)

    return raw_df.select(
        *map(parse_column, dict.fromkeys([*LABEL_TYPES, *filter(None, column_names)]))
    )


def _parse_integer(text: Column, dtype: str) -> Column:
    return regexp_replace(text, r"\.0*\s*$", "").try_cast(dtype)


def _with_inferred_types(labels: DataFrame) -> DataFrame:
    extra_cols = columns_except(labels, LABEL_TYPES)
    if not extra_cols:
        return labels

    def infer_type(name: str) -> Column:
        non_null_count = count(column(name))
        candidates = (
            when(count(column(name).try_cast(dtype)) == non_null_count, dtype)
            for dtype in ("bigint", "double")
        )
        return coalesce(*candidates, lit("string"))

    dtypes = labels.agg(*map(infer_type, extra_cols)).first()
    return labels.select(
        *LABEL_TYPES,
        *(
            column(name).cast(dtype)
            for name, dtype in zip(extra_cols, dtypes, strict=True)
        ),
    )


def write_labels(labels: DataFrame, path: str) -> str:
    """Write all columns to new CSV files compatible with ``read_labels``, and return the path."""
    labels.write.csv(path, header=True, escape='"')
    return path


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read possibly malformed label files as raw lines for ``parse_label_lines``.

    Returns ``line_id``, ``file_name``, ``delivered_at`` (the file's modification time in UTC),
    ``line_no`` and ``line_text``. ``line_id`` is the file path's hash plus the line number, so it
    increases monotonically within a file and is deterministic across reads. Large files are read in
    parallel.
    """
    modified_at = col("_metadata.file_modification_time")
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            timestamp_add(
                "MICROSECOND", unix_micros(modified_at), expr(UTC_EPOCH)
            ).alias("delivered_at"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    # Each block is read by a single task, so its read_order values are consecutive and differ from
    # the line numbers by a constant offset.
    block_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            *block_keys,
            (F.sum("lines").over(cumulative_window) - col("last_read")).alias("shift"),
        )
    )
    line_no = col("read_order") + col("shift")
    return lines_df.join(broadcast_if_small(offsets_df), block_keys).select(
        (shiftrightunsigned(xxhash64("file_path"), 2) + line_no).alias("line_id"),
        "file_name",
        "delivered_at",
        line_no.alias("line_no"),
        "line_text",
    )
