"""Apply vectorized functions to a DataFrame's text column in Arrow batches of a few megabytes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.session import estimate_size_bytes
from loanloom.sources.library import ship_library

CHUNK_BYTES = 4 << 20
SMALL_FILE_BYTES_PER_TASK = 2 << 20
SMALL_FILE_TASKS = 32

BatchFunction = Callable[..., Sequence]


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def map_texts(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    passthrough: Sequence[Column | str] = (),
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Apply ``batch_fn`` to the texts and return the ``passthrough`` columns followed by its output columns.

    ``batch_fn`` receives a list of UTF-8 texts and one Arrow array per column in ``inputs``. It returns
    one sequence per column in ``schema``, each with one entry per text. If there are no passthrough
    columns, the sequences only need to be of equal length, which allows partial aggregation.
    """
    ship_library(df.sparkSession)
    passthrough_schema = df.select(*passthrough).schema
    result_schema = StructType.fromDDL(schema)
    names = passthrough_schema.names + result_schema.names
    types = to_arrow_schema(result_schema).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                texts, *other_columns = chunk.columns
                results = batch_fn(
                    texts.to_pylist(), *other_columns[len(passthrough_schema) :]
                )
                result_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, types, strict=True)
                ]
                yield pa.record_batch(
                    other_columns[: len(passthrough_schema)] + result_arrays, names
                )
        _freeze_worker_gc()

    projected = df.select(sanitized_text().cast("binary"), *passthrough, *inputs)
    renamed = projected.toDF(*(f"column_{i}" for i in range(len(projected.columns))))
    return _repartition_small_file(renamed, df).mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude a Python worker's imported modules from future garbage collections, once per process.

    Spark runs GC after every task, and traversing NumPy, pandas and Arrow objects often costs more than the task.
    """
    gc.collect()
    gc.freeze()


def _repartition_small_file(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition rows read from a single small file, which is often one row group and would use only one core."""
    spark = source.sparkSession
    num_tasks = estimate_size_bytes(source) // SMALL_FILE_BYTES_PER_TASK
    if not 1 < num_tasks <= SMALL_FILE_TASKS or len(source.inputFiles()) != 1:
        return df
    return df.repartition(min(num_tasks, spark.sparkContext.defaultParallelism))


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices whose first column holds about ``CHUNK_BYTES``, exceeding it by at most one text."""
    for start, end in iter_chunk_ranges(
        pc.binary_length(batch.column(0)).to_numpy(), CHUNK_BYTES
    ):
        yield batch.slice(start, end - start)


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) ranges of ``sizes`` that sum to about ``target_size``, exceeding it by at most one item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])
