"""A hash index of integer keys with vectorized lookups and inserts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

_SLOTS_PER_KEY = 4
# Fibonacci hashing: 2**64 divided by the golden ratio distributes adjacent keys evenly.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Maps 64-bit keys to sequential ids, starting from 0 in order of first appearance.

    Unlike a pandas index, it supports adding keys without being rebuilt.
    """

    def __init__(self, keys: Sequence[int] | np.ndarray = ()):
        self._size = 0
        self._allocate(len(keys))
        self.add(np.array(keys, np.int64))

    def __len__(self) -> int:
        return self._size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        return self._numbers.take(self._slots(keys)).astype(np.int64)

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert missing keys, and return every key's id and one position in ``keys`` per new key."""
        ids = self.find(keys)
        missing = np.flatnonzero(ids < 0)
        codes, new_keys = pd.factorize(keys[missing])
        ids[missing] = self._size + codes
        positions = np.empty(len(new_keys), np.int64)
        positions[codes] = missing

        self._size += len(new_keys)
        if _SLOTS_PER_KEY * self._size > len(self._keys):
            occupied = self._numbers >= 0
            existing_entries = self._keys[occupied], self._numbers[occupied]
            self._allocate(self._size)
            self._store(*existing_entries)
        self._store(new_keys, ids[positions])
        return ids, positions

    def _allocate(self, size: int) -> None:
        self._bits = (_SLOTS_PER_KEY * size + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._numbers = np.full(1 << self._bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is missing."""
        slots = (keys.view(np.uint64) * _MULTIPLIER >> np.uint64(64 - self._bits)).view(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending := pending[self._numbers.take(slots[pending]) >= 0]):
            slots[pending] = next_slots = (slots[pending] + 1) & (len(self._keys) - 1)
            pending = pending[self._keys.take(next_slots) != keys[pending]]
        return slots

    def _store(self, keys: np.ndarray, ids: np.ndarray) -> None:
        """Insert distinct new keys. When keys collide on a slot, store one and retry the rest."""
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._numbers[slots[inserted]] = ids[inserted]
            keys, ids = keys[~inserted], ids[~inserted]
