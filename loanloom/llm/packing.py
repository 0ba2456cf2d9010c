"""Pack each list of numbers or words into one binary value, which Spark copies in bulk instead of per element."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = b" "


def pack_numbers(numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``numbers`` into lists of the given sizes, and pack each into a binary value."""
    buffers = [
        None,
        pa.py_buffer(_sizes_to_offsets(sizes) * numbers.itemsize),
        pa.py_buffer(np.ascontiguousarray(numbers)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_numbers(
    lists: pa.Array | pa.ChunkedArray, kind: type = np.int64
) -> np.ndarray:
    """Unpack all lists into one flat array of dtype ``kind``, preserving order."""
    return np.frombuffer(b"".join(lists.to_pylist()), kind)


def pack_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Pack ``words`` into space-delimited lists of the given sizes. No word may be empty or contain a space."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(
            _sizes_to_offsets(sizes), words.cast(pa.binary())
        ),
        _SPACE,
    )


def unpack_words(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Unpack all lists into one flat binary array of words, preserving order. No list may be empty."""
    words = pc.list_flatten(pc.split_pattern(lists.cast(pa.large_binary()), _SPACE))
    return words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words


def word_counts(lists: pa.Array) -> np.ndarray:
    """Return the number of words in each packed list. No list may be empty."""
    return pc.count_substring(lists, _SPACE).to_numpy() + 1


def bucket_keys(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by ``key % n_buckets``, and the ids and sizes of the non-empty buckets."""
    bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    return np.argsort(bucket_ids, kind="stable"), non_empty, sizes[non_empty]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
