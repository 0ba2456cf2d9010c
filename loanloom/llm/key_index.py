"""A reusable hash index for 64-bit keys, since Arrow would rebuild its hash table for every chunk of lookups."""

from __future__ import annotations

import numpy as np

NOT_FOUND = -1
SLOTS_PER_KEY = 4


class KeyIndex:
    """Maps ``keys`` to their indices with linear probing. Keys should be hashes, as their low bits select the slot."""

    def __init__(self, keys: np.ndarray):
        # Empty slots point to the appended sentinel key, so matching it still yields NOT_FOUND.
        self._keys = np.append(keys, 0)
        self._last = (1 << (SLOTS_PER_KEY * len(keys)).bit_length()) - 1
        self._slots = np.full(self._last + 1, NOT_FOUND, np.int32)
        pending = np.arange(len(keys))
        slots = keys & self._last
        while len(pending):
            is_free = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) & self._last

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``NOT_FOUND``. A key indexed more than once maps to one of its indices."""
        indices = self._slots.take(keys & self._last).astype(np.int64)
        pending = np.flatnonzero(self._hold_others(indices, keys))
        probe_offset = 1
        while len(pending):
            pending_keys = keys[pending]
            indices[pending] = candidates = self._slots.take(
                (pending_keys + probe_offset) & self._last
            )
            pending = pending[self._hold_others(candidates, pending_keys)]
            probe_offset = probe_offset + 1
        return indices

    def _hold_others(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self._keys.take(indices) != keys) & (indices != NOT_FOUND)
