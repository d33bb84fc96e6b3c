"""Multi-pattern search over integer symbols (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994)."""

from __future__ import annotations

import numpy as np

from rowtide.llm.arrays import concat_ranges
from rowtide.llm.words import HASH_MULTIPLIER

BLOCK_SYMBOLS = 3

# The text is split into lanes of this many symbols, with one cursor each. All cursors advance in one vectorized step.
_LANE_SYMBOLS = 128
_MAX_TABLE_BITS = 24
_PREFIX_BITS = 32


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        pattern_count, self._length = patterns.shape
        self._patterns = patterns
        self._block = min(BLOCK_SYMBOLS, (self._length + 1) // 2)
        self._table_bits = min(_MAX_TABLE_BITS, (16 * patterns.size).bit_length())

        symbols = patterns.ravel()
        ends = np.arange(1, pattern_count + 1) * self._length
        max_shift = min(self._length - self._block + 1, 255)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(symbols, ends - shift)] = shift

        # Sorting by key buckets the patterns by suffix hash and orders each bucket by prefix hash.
        keys = self._keys(symbols, ends)
        self._bucketed = np.argsort(keys)
        self._sorted_keys = keys[self._bucketed]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match, in no particular order."""
        ends = self.candidate_ends(text)
        keys = self._keys(text, ends)
        key_starts = np.searchsorted(self._sorted_keys, keys)
        counts = np.searchsorted(self._sorted_keys, keys, "right") - key_starts
        starts = np.repeat(ends - self._length, counts)
        pattern_ids = self._bucketed[concat_ranges(key_starts, counts)]
        is_match = (
            text[starts[:, None] + np.arange(self._length)]
            == self._patterns[pattern_ids]
        ).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def candidate_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the end offsets of candidate matches that the shift table cannot rule out."""
        cursors = np.arange(self._length, len(text) + 1, _LANE_SYMBOLS)
        limits = np.minimum(cursors + _LANE_SYMBOLS, len(text) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_blocks(symbols, ends, self._block, self._table_bits)

    def _keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_blocks(
            symbols, ends - self._block, self._length - self._block, _PREFIX_BITS
        )
        return self._block_hashes(symbols, ends) << _PREFIX_BITS | prefix_hashes


def _hash_blocks(
    symbols: np.ndarray, ends: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Hash the `width` symbols before each end offset to a value of `bits` bits."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, width + 1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
