"""Join long lists of 64-bit keys or words to a lookup table, and sum the matched values per list.

A plain join would shuffle and sort one row per key. Instead, the keys of a block of rows are packed into one
request per bucket of the table, and each response holds partial sums for the rows of that block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, length, lit, pmod, xxhash64

from loanloom.llm.grams import word_keys
from loanloom.llm.packing import (
    bucket_keys,
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
    word_counts,
)
from loanloom.session import choose_task_count
from loanloom.sources.library import ship_library
from loanloom.sources.scratch import materialize

ROWS_PER_BLOCK = 4_096
ENTRIES_PER_BUCKET = 250_000
KEY_BYTES_PER_GROUP = 32 << 20
# Key bytes per Python task: the minimum that justifies a task's overhead, and the target maximum.
KEY_BYTES_PER_TASK = (4 << 20, 64 << 20)
_REQUEST_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "owners": pa.binary(),
        "keys": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "owners": pa.binary(), "sums": pa.binary()}
)


class _ItemCodec(NamedTuple):
    """The join ``column`` for one type of list item, and the functions that pack, unpack, hash and measure it."""

    column: str
    sizes: Callable
    unpack: Callable
    keys: Callable
    pack: Callable
    widths: Callable


_KEY_CODEC = _ItemCodec(
    "key",
    lambda lists: pc.binary_length(lists).to_numpy() // 8,
    unpack_numbers,
    np.asarray,
    pack_numbers,
    lambda _: 8,
)
_WORD_CODEC = _ItemCodec(
    "word",
    word_counts,
    unpack_words,
    word_keys,
    pack_words,
    lambda words: pc.add(pc.binary_length(words), 1),
)


def sum_by_keys(
    packed_lists: DataFrame, table: DataFrame, names: Sequence[str]
) -> DataFrame:
    """For each ``row``, sum the columns ``names`` as doubles over the table entries matching its ``keys``.

    ``packed_lists`` and ``table`` should be materialized, and unique on ``row`` and ``key`` respectively. Rows with no
    match are dropped. The bucket count is chosen so that an average bucket's requests fill at most half a group. Only
    buckets with hot keys are replicated to extra groups, and the replicas total at most about half of the table.
    """
    return _sum_by_items(_KEY_CODEC, packed_lists, table, names)


def sum_by_words(
    packed_lists: DataFrame, table: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Like ``sum_by_keys``, but ``keys`` holds packed words and the table has ``word`` and ``key`` columns.

    The key only selects the bucket. Words are matched exactly, so hash collisions do not affect the result.
    """
    return _sum_by_items(_WORD_CODEC, packed_lists, table, names)


def _sum_by_items(
    codec: _ItemCodec, packed_lists: DataFrame, table: DataFrame, names: Sequence[str]
) -> DataFrame:
    ship_library(packed_lists.sparkSession)
    key_bytes = packed_lists.agg(F.sum(length("keys"))).first()[0] or 0
    buckets = math.ceil(
        max(1, table.count() / ENTRIES_PER_BUCKET, 2 * key_bytes / KEY_BYTES_PER_GROUP)
    )
    n_tasks = choose_task_count(
        packed_lists.sparkSession, key_bytes, *KEY_BYTES_PER_TASK
    )
    non_empty = (
        packed_lists.select("row", "keys").filter(length("keys") > 0).coalesce(n_tasks)
    )
    bucket_bytes = non_empty.mapInArrow(
        lambda batches: _estimate_bucket_bytes(codec, batches, buckets),
        "bucket long, bytes double",
    )
    group_counts = materialize(
        bucket_bytes.groupBy("bucket").agg(
            ceil(F.sum("bytes") / KEY_BYTES_PER_GROUP).alias("groups")
        )
    )
    requests = non_empty.mapInArrow(
        lambda batches: _build_lookup_requests(codec, batches, buckets),
        "block long, bucket long, owners binary, keys binary",
    )
    salted_requests = requests.join(broadcast(group_counts), "bucket").withColumn(
        "group", pmod(xxhash64("block"), "groups")
    )
    entries = table.select(
        pmod("key", lit(buckets)).alias("bucket"), codec.column, *names
    )
    extra_groups = group_counts.filter(col("groups") > 1).selectExpr(
        "bucket", "explode(sequence(1, groups - 1)) AS `group`"
    )
    salted_entries = entries.withColumn("group", lit(0).cast("long")).union(
        entries.join(broadcast(extra_groups), "bucket")
    )
    responses = (
        salted_requests.groupBy("bucket", "group")
        .cogroup(salted_entries.groupBy("bucket", "group"))
        .applyInArrow(
            lambda left, right: _process_lookup_requests(codec, left, right, names),
            "block long, owners binary, sums binary",
        )
    )
    schema = ", ".join(["row long", *(f"{name} double" for name in names)])
    return responses.groupBy("block").applyInArrow(
        lambda group: _aggregate_responses(group, names), schema
    )


def _estimate_bucket_bytes(
    codec: _ItemCodec, batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Estimate a task's request bytes per bucket without sorting or packing the keys."""
    bucket_bytes = np.zeros(buckets)
    for batch in batches:
        items = codec.unpack(batch["keys"])
        np.add.at(
            bucket_bytes,
            codec.keys(items) % buckets,
            np.asarray(codec.widths(items), np.float64),
        )
    bucket_ids = np.flatnonzero(bucket_bytes)
    yield pa.record_batch({"bucket": bucket_ids, "bytes": bucket_bytes[bucket_ids]})


def _build_lookup_requests(
    codec: _ItemCodec, batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, row_offsets = np.divmod(batch["row"].to_numpy(), ROWS_PER_BLOCK)
        for block in np.unique(blocks):
            packed_lists = batch["keys"].filter(blocks == block)
            items = codec.unpack(packed_lists)
            item_row_offsets = np.repeat(
                row_offsets[blocks == block].astype(np.uint16),
                codec.sizes(packed_lists),
            )
            order, bucket_ids, sizes = bucket_keys(codec.keys(items), buckets)
            packed = pack_numbers(item_row_offsets[order], sizes), codec.pack(
                items.take(order), sizes
            )
            yield pa.record_batch(
                [np.full(len(bucket_ids), block), bucket_ids, *packed], _REQUEST_SCHEMA
            )


def _process_lookup_requests(
    codec: _ItemCodec, requests: pa.Table, entries: pa.Table, names: Sequence[str]
) -> pa.Table:
    items = pa.array(codec.unpack(requests["keys"]))
    indices = (
        pc.index_in(items, entries[codec.column].cast(items.type).combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    values = [entries[name].to_numpy() for name in names]
    responses = []
    for block, packed_offsets in zip(
        requests["block"].to_pylist(), requests["owners"].to_pylist(), strict=True
    ):
        row_offsets = np.frombuffer(packed_offsets, np.uint16)
        entry_indices, indices = (
            indices[: len(row_offsets)],
            indices[len(row_offsets) :],
        )
        row_offsets, entry_indices = (
            row_offsets[entry_indices >= 0],
            entry_indices[entry_indices >= 0],
        )
        matched_offsets = np.flatnonzero(np.bincount(row_offsets))
        sums = np.array(
            [
                np.bincount(row_offsets, column[entry_indices])[matched_offsets]
                for column in values
            ],
            np.float64,
        )
        responses.append(
            {
                "block": block,
                "owners": matched_offsets.astype(np.uint16).tobytes(),
                "sums": sums.T.tobytes(),
            }
        )
    return pa.Table.from_pylist(responses, _RESPONSE_SCHEMA)


def _aggregate_responses(responses: pa.Table, names: Sequence[str]) -> pa.Table:
    row_offsets = unpack_numbers(responses["owners"], np.uint16)
    sums = unpack_numbers(responses["sums"], np.float64).reshape(-1, len(names))
    matched_offsets = np.flatnonzero(np.bincount(row_offsets))
    totals = {
        name: np.bincount(row_offsets, column)[matched_offsets].astype(np.float64)
        for name, column in zip(names, sums.T)
    }
    return pa.table(
        {
            "row": responses["block"][0].as_py() * ROWS_PER_BLOCK + matched_offsets,
            **totals,
        }
    )
