"""Write partitioned Parquet tables without sorting by the partition columns first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.session import WIDE_TABLE_SETTINGS, lent_settings

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32
# Float columns have high cardinality. Above this many, their Parquet dictionaries no longer fit in the CPU cache.
MAX_FLOAT_DICTIONARIES = 64


def write_partitioned(rows: DataFrame, folder: str, by: Sequence[str]) -> None:
    """Write ``rows`` as Parquet, partitioned by the columns in ``by``, if any.

    By default, each Spark task buffers and sorts all its rows, which are many times larger in memory than on disk.
    Concurrent writers avoid this: a task only sorts the rows remaining after it opens ``MAX_OPEN_FILES`` partitions.
    """
    settings = WIDE_TABLE_SETTINGS | (
        {MAX_OPEN_FILES_SETTING: str(MAX_OPEN_FILES)} if by else {}
    )
    with lent_settings(rows.sparkSession, settings):
        rows.write.options(**_get_encoding_options(rows)).parquet(
            folder, partitionBy=list(by) or None
        )


def _get_encoding_options(rows: DataFrame) -> dict[str, str]:
    float_cols = [name for name, dtype in rows.dtypes if dtype == "float"]
    plain_encoded_cols = float_cols if len(float_cols) > MAX_FLOAT_DICTIONARIES else []
    return {f"parquet.enable.dictionary#{name}": "false" for name in plain_encoded_cols}
