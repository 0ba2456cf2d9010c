"""Count words and word n-grams in a corpus with an arbitrarily large vocabulary.

Each n-gram is identified by a 64-bit ``key``, so no task needs the vocabulary. A word's key is its hash.
A longer n-gram's key combines the keys of its ``prefix`` and ``suffix``, which are both one token shorter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length
from xxhash import xxh64_intdigest

from loanloom.llm.packing import (
    bucket_keys,
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
)
from loanloom.llm.sieve import DEFAULT_FILTER_BYTES, PAGE_BITS, FILTER_SIZE_CONF_KEY
from loanloom.llm.tasks import map_texts, iter_chunk_ranges
from loanloom.llm.words import segment_sums
from loanloom.session import get_shuffle_partitions
from loanloom.sources.library import ship_library
from loanloom.sources.scratch import materialize

# End-of-text and start-of-text markers. Both are whitespace, so they cannot collide with a word.
END, START = "\n", "\t"
TEXT_BYTES_PER_BUCKET = 16 << 20
TOKENS_PER_BUCKET = 500_000
BUCKETS_PER_TASK = 4
FILTER_BITS_PER_KEY = 16
CELLS_PER_PAGE = PAGE_BITS // 64
# At this batch size, arrays fit in the CPU cache and their memory is reused instead of remapped.
PIECE_BYTES = 512 << 10
# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
# Hashing is vectorized across words, one lane at a time. The few words over four lanes are hashed individually.
LANE_BYTES = 8
_STEP_BYTES = 4 * LANE_BYTES
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)
_BLANK_LANE = np.uint64(int.from_bytes(b" " * LANE_BYTES))
_PATTERN_BITS = 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAM_PART_COLUMNS = ["prefix", "suffix"]


class TokenBatch:
    """A batch of texts as one ``sequence`` of token keys. Text ``i`` has ``sizes[i]`` tokens, including both markers.

    ``widths`` holds each token's byte length. Distinct tokens of equal width, up to ``LANE_BYTES``, never share a key.
    """

    def __init__(self, texts: list[bytes]):
        template = f" {START} %b {END} ".encode()
        delimited_texts = [
            template % text.translate(_NORMALIZATION_TABLE) for text in texts
        ]
        self._data = b"".join([*delimited_texts, b" " * LANE_BYTES])
        is_space = np.frombuffer(self._data, np.uint8) == ord(" ")
        self._edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.bounds = (
            np.searchsorted(self._edges, np.cumsum([0, *map(len, delimited_texts)]))
            // 2
        )
        self.sizes = np.diff(self.bounds)
        self.widths = self._edges[1::2] - self._edges[::2]

    @cached_property
    def sequence(self) -> np.ndarray:
        """The key of the token at each position."""
        return _hash_spans(self._data, self._edges[::2].copy(), self.widths)

    def spelled(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the token bytes at ``positions``. Defaults to the predicted tokens, i.e. all but the start markers."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.flatnonzero(self.fits(2)) if positions is None else positions)
        )

    def tally(self) -> tuple[pa.Array, np.ndarray]:
        """Return distinct predicted tokens and their counts. Tokens that fit a lane are padded and sorted as integers."""
        is_long = self.widths > LANE_BYTES
        short_indices = np.flatnonzero(self.fits(2) & ~is_long)
        masks = _LANE_MASKS.take(self.widths.take(short_indices))
        padded = (
            _view_as_lanes(self._data)[self._edges.take(2 * short_indices)] & masks
            | _BLANK_LANE & ~masks
        )
        padded, counts = np.unique(padded.astype("<u8", copy=False), return_counts=True)
        words = pc.ascii_rtrim(
            pack_numbers(padded, np.ones_like(counts)).view(pa.string()), " "
        )
        encoded = self.spelled(np.flatnonzero(is_long)).dictionary_encode()
        words = pa.concat_arrays([words.cast(pa.large_binary()), encoded.dictionary])
        return words, np.append(counts, np.bincount(encoded.indices.to_numpy()))

    def fits(self, length: int) -> np.ndarray:
        """Return whether the ``length``-token n-gram ending at each position lies within a single text."""
        is_valid = np.ones(self.bounds[-1], bool)
        for offset in range(length - 1):
            is_valid[self.bounds[:-1][self.sizes > offset] + offset] = False
        return is_valid

    def grams(self, longest: int) -> Iterator[np.ndarray]:
        """For each length, yield the key of the n-gram ending at each position. Only valid where ``fits`` is true."""
        keys = self.sequence
        yield keys
        for _ in range(1, longest):
            keys = _hash_ngrams(np.roll(keys, 1), keys)
            yield keys


def iter_token_batches(texts: list[bytes]) -> Iterator[TokenBatch]:
    """Yield batches of consecutive whole texts, each about ``PIECE_BYTES`` with at most one longer text."""
    for start, end in iter_chunk_ranges(
        np.fromiter(map(len, texts), np.int64, len(texts)), PIECE_BYTES
    ):
        yield TokenBatch(texts[start:end])


def word_keys(words: pa.Array) -> np.ndarray:
    """Hash each word to the same key it has in ``TokenBatch``."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    data = pack_words(words, np.array([len(words)]))[0].as_py() + b" " * LANE_BYTES
    return _hash_spans(data, np.cumsum(sizes + 1) - sizes - 1, sizes)


def _view_as_lanes(data: bytes) -> np.ndarray:
    """View ``data`` as overlapping uint64 lanes, one starting at each byte offset."""
    return np.ndarray(len(data) - LANE_BYTES + 1, "<u8", data, strides=(1,))


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span of ``data``, which must have one lane of padding after the last span."""
    lanes = _view_as_lanes(data)
    keys = _hash_ngrams(lanes[starts] & _LANE_MASKS.take(sizes, mode="clip"), sizes)
    pending = np.flatnonzero(sizes > LANE_BYTES)
    for offset in range(LANE_BYTES, _STEP_BYTES, LANE_BYTES):
        remaining_bytes = sizes[pending] - offset
        lane = lanes[starts[pending] + offset] & _LANE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        keys[pending] = _hash_ngrams(
            keys[pending].view(np.uint64) ^ lane, remaining_bytes
        )
        pending = pending[remaining_bytes > LANE_BYTES]
    spans = zip(starts[pending].tolist(), sizes[pending].tolist(), strict=True)
    keys[pending] = np.fromiter(
        (xxh64_intdigest(data[start : start + size]) for start, size in spans),
        np.uint64,
    ).view(np.int64)
    return keys


class KeyBloomFilter:
    """A Bloom filter over a materialized table's ``key`` column, capped at the session's configured filter size.

    It has no false negatives and is only an optimization: a saturated filter passes more keys without changing results.
    All bits for a key are in one 64-bit cell, so each key costs one shuffled row and one lookup.
    """

    def __init__(self, table: DataFrame):
        ship_library(table.sparkSession)
        max_bits = 8 * int(
            table.sparkSession.conf.get(FILTER_SIZE_CONF_KEY, str(DEFAULT_FILTER_BYTES))
        )
        bit_budget = max(
            PAGE_BITS, min(2 * FILTER_BITS_PER_KEY * table.count(), max_bits)
        )
        num_cells = (1 << bit_budget.bit_length() - 1) // 64
        by_page = table.select("key").repartition(
            floor(col("key").bitwiseAND(num_cells - 1) / CELLS_PER_PAGE)
        )
        pages = np.zeros((num_cells // CELLS_PER_PAGE, CELLS_PER_PAGE), np.int64)
        for page, cells in by_page.mapInArrow(
            partial(_build_filter_pages, num_cells), "page long, cells binary"
        ).collect():
            pages[page] |= np.frombuffer(cells, np.int64)
        self.cells = pages.ravel()

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely not in the table."""
        masks = _get_key_bitmasks(keys)
        return self.cells.take(keys & (len(self.cells) - 1)) & masks == masks


def _get_key_bitmasks(keys: np.ndarray) -> np.ndarray:
    """Return the bitmask each key sets in its cell. The key's high bits select the mask and its low bits the cell."""
    return _build_bit_patterns().take(
        (keys.view(np.uint64) >> 64 - _PATTERN_BITS).view(np.int64)
    )


@cache
def _build_bit_patterns() -> np.ndarray:
    """Build 64-bit masks with up to three pseudorandom bits set, deterministic across processes."""
    indices = np.arange(1 << _PATTERN_BITS)
    hashes = _hash_ngrams(indices, indices)
    return (
        1 << (hashes >> 58 & 63) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
    )


def _build_filter_pages(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = np.zeros((size // CELLS_PER_PAGE, CELLS_PER_PAGE), np.int64)
    for batch in batches:
        keys = batch["key"].to_numpy()
        np.bitwise_or.at(pages.ravel(), keys & (size - 1), _get_key_bitmasks(keys))
    nonempty_pages = np.flatnonzero(pages.any(axis=1))
    yield pa.record_batch(
        {
            "page": nonempty_pages,
            "cells": pa.array(
                [pages[page].tobytes() for page in nonempty_pages], pa.binary()
            ),
        }
    )


def count_words(training: DataFrame) -> DataFrame:
    """Return a materialized table of ``word``, ``key`` and ``count`` for every word and the end marker.

    Words are grouped by their text rather than their hash. Partial counts are packed into one row per
    chunk and bucket for the shuffle. The number of buckets scales with the total text size.
    """
    total_bytes = (
        training.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    num_buckets = max(
        BUCKETS_PER_TASK * get_shuffle_partitions(training.sparkSession),
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
    )

    def count_chunk(texts: list[bytes]) -> tuple:
        words, counts = TokenBatch(texts).tally()
        order, bucket_ids, bucket_sizes = bucket_keys(word_keys(words), num_buckets)
        return (
            bucket_ids,
            pack_words(words.take(order), bucket_sizes),
            pack_numbers(counts[order].astype(np.int32), bucket_sizes),
        )

    def count_bucket(rows: pa.Table) -> pa.Table:
        encoded = unpack_words(rows["words"]).dictionary_encode()
        words = encoded.dictionary
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            counts,
            encoded.indices.to_numpy(),
            unpack_numbers(rows["counts"], np.int32).astype(np.int64),
        )
        return pa.table(
            {"word": words.cast(pa.string()), "key": word_keys(words), "count": counts}
        )

    by_bucket = map_texts(
        training, count_chunk, "bucket long, words binary, counts binary"
    ).groupBy("bucket")
    return materialize(
        by_bucket.applyInArrow(count_bucket, "word string, key long, count long")
    )


def count_ngrams(
    training: DataFrame,
    length: int,
    lower_order_ngrams: DataFrame,
    min_count: int,
    num_tokens: int,
) -> DataFrame:
    """Return ``key``, ``prefix``, ``suffix`` and ``count`` for n-grams of ``length`` seen at least ``min_count`` times.

    ``lower_order_ngrams`` holds the keys of the (n-1)-grams that meet the same threshold. Partial counts are
    packed into one row per bucket for the shuffle. The bucket count scales with ``num_tokens`` to bound bucket size.
    """
    spark = training.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(KeyBloomFilter(lower_order_ngrams))
    num_buckets = max(
        BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        math.ceil(num_tokens / TOKENS_PER_BUCKET),
    )

    def find_candidates(batch: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        *_, lower_order_keys = batch.grams(length - 1)
        maybe_frequent = broadcast_filter.value.may_have(lower_order_keys)
        prefix_indices = np.flatnonzero(
            maybe_frequent[:-1] & maybe_frequent[1:] & batch.fits(length)[1:]
        )
        return lower_order_keys.take(prefix_indices), lower_order_keys[1:].take(
            prefix_indices
        )

    def count_chunk(texts: list[bytes]) -> tuple:
        key, prefix, suffix, count = _aggregate_ngram_counts(
            *map(
                np.concatenate,
                zip(*map(find_candidates, iter_token_batches(texts)), strict=True),
            )
        )
        bucket_sizes = np.bincount(((key >> 32) + 2**31) * num_buckets >> 32)
        bucket_ids = np.flatnonzero(bucket_sizes)
        return bucket_ids, *(
            pack_numbers(values, bucket_sizes[bucket_ids])
            for values in (prefix, suffix, count.astype(np.int32))
        )

    def count_bucket(rows: pa.Table) -> pa.Table:
        prefixes, suffixes = (unpack_numbers(rows[name]) for name in _GRAM_PART_COLUMNS)
        totals = _aggregate_ngram_counts(
            prefixes, suffixes, unpack_numbers(rows["count"], np.int32), min_count
        )
        return pa.table(totals, names=["key", *_GRAM_PART_COLUMNS, "count"])

    by_bucket = map_texts(
        training, count_chunk, "bucket long, prefix binary, suffix binary, count binary"
    ).groupBy("bucket")
    ngram_counts = materialize(
        by_bucket.applyInArrow(
            count_bucket, "key long, prefix long, suffix long, count long"
        )
    )
    broadcast_filter.unpersist()
    return ngram_counts


def _hash_ngrams(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    keys = prefixes.view(np.uint64) * _HASH_MULTIPLIER
    keys ^= keys >> 32
    keys += suffixes.view(np.uint64)
    keys *= _HASH_MULTIPLIER
    keys ^= keys >> 32
    return keys.view(np.int64)


def _aggregate_ngram_counts(
    prefixes: np.ndarray,
    suffixes: np.ndarray,
    counts: np.ndarray | None = None,
    min_count: int = 1,
) -> list[np.ndarray]:
    """Return the key, prefix, suffix and total count of n-grams seen at least ``min_count`` times, sorted by key.

    If ``counts`` is omitted, each entry counts as one occurrence.
    """
    keys, order = _sort_with_indices(_hash_ngrams(prefixes, suffixes))
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    if counts is None:
        sums = np.diff(starts, append=len(keys))
    else:
        sums = segment_sums(counts[order], np.append(starts, len(keys)))
    if min_count > 1:
        starts = starts[sums >= min_count]
        sums = sums[sums >= min_count]
    first_indices = order[starts]
    return [keys[starts], prefixes[first_indices], suffixes[first_indices], sums]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Sorting keys with their indices packed into the low bits is much faster than ``argsort``. A fallback
    sort handles the rare keys that differ only in those bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return keys[exact_order], order[exact_order]
    return keys, order
