"""Vectorized word tokenization and statistics for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# 2**64 divided by the golden ratio, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Dictionary-encoded words from texts split on ASCII whitespace, in input order.

    ``distinct`` holds the unique words, so expensive work runs once per word rather than per occurrence.
    ``codes`` holds the dictionary index of each occurrence, and text ``i`` spans the codes from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Iterable[bytes]):
        word_lists = pc.ascii_split_whitespace(
            pa.array([text.strip() or None for text in texts], pa.large_string())
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = word_lists.offsets.to_numpy().astype(np.int64)
        self.counts: np.ndarray = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each occurrence to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each occurrence in code points."""
        return pc.utf8_length(self.distinct).to_numpy()[self.codes]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each occurrence, stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-occurrence integer or boolean values by text."""
        return segment_sums(values, self.bounds)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each occurrence. Hashes are invalid where fewer remain."""
        hashes = self.hashes.copy()
        for offset in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes[:-offset] += self.hashes[offset:]
        return hashes

    def repeated_words(self, size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of ``size`` words that repeats within that text."""
        starts = np.flatnonzero(self.remaining >= size)
        ngram_keys = self.window_hashes(size)[starts] + self.owners[starts].astype(
            np.uint64
        )
        order = np.argsort(ngram_keys)
        duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
        duplicate_starts = starts[
            np.concatenate([order[duplicates], order[duplicates + 1]])
        ]
        is_covered = np.zeros(len(self.codes), bool)
        for offset in range(size):
            is_covered[duplicate_starts + offset] = True
        return self.totals(is_covered)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive ``offsets``. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def tally(
    group_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group id, item id and count of each distinct (group, item) pair, in sorted order."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | item_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating a zero denominator as 1 so that 0 / 0 gives 0."""
    return numerator / np.where(denominator == 0, 1, denominator)
