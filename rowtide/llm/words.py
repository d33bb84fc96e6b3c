"""Vectorized tokenization of text batches, with word and n-gram hashing."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rowtide.llm.arrays import binary_array, flat_bytes, sizes_to_offsets, group_indices

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The XXH64 primes, and the input size below which XXH64 uses its simpler short-input path.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with ASCII letters lowercased and words indexed across the whole batch.

    `data` stores each word with one trailing space, starting at `offsets[word]`. `origins[word]` is the word's byte
    offset in its source text. Text `i` contains the words from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray, separators: bytes = WHITESPACE) -> Words:
        """Split texts into words on runs of `separators`, which must include the space character."""
        raw_bytes, text_offsets = flat_bytes(texts)
        translation = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalized = np.frombuffer(
            np.insert(raw_bytes, text_offsets[1:], _SPACE)
            .tobytes()
            .translate(translation),
            np.uint8,
        )
        text_offsets = text_offsets + np.arange(len(text_offsets))
        is_word_byte = normalized != _SPACE
        follows_word_byte = np.roll(is_word_byte, 1)
        starts = np.flatnonzero(is_word_byte & ~follows_word_byte)
        bounds = np.searchsorted(starts, text_offsets)
        data = normalized[is_word_byte | follows_word_byte]
        offsets = np.concatenate(([0], np.flatnonzero(data == _SPACE) + 1))
        return cls(
            data,
            offsets,
            starts - np.repeat(text_offsets[:-1], np.diff(bounds)),
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return group_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])

    def as_array(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow array, each with its trailing space."""
        return binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word, including its trailing space."""
        sizes = np.minimum(np.diff(self.offsets), _LONG_WORD_BYTES).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        hashes = np.empty(len(sizes), np.uint64)
        for size, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(sizes)))
        ):
            indices = order[start:end]
            if size == _LONG_WORD_BYTES:
                hashes[indices] = list(
                    map(
                        xxh64_intdigest,
                        self.as_array().take(indices).to_numpy(zero_copy_only=False),
                    )
                )
            elif start < end:
                hashes[indices] = _hash_short_words(
                    self.data, self.offsets[indices], size
                )
        return hashes


def _hash_short_words(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute XXH64 over the `size` bytes at each start. Several times faster than calling the library per word."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    hashes = np.full(len(starts), prime5 + size, np.uint64)
    offset = 0
    for width in [8] * (size // 8) + [4] * (size % 8 // 4) + [1] * (size % 4):
        strided_view = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        lanes = strided_view[starts].astype(np.uint64, copy=False)
        if width == 8:
            hashes = (
                rotate_left(hashes ^ rotate_left(lanes * prime2, 31) * prime1, 27)
                * prime1
                + prime4
            )
        elif width == 4:
            hashes = rotate_left(hashes ^ lanes * prime1, 23) * prime2 + prime3
        else:
            hashes = rotate_left(hashes ^ lanes * prime5, 11) * prime1
        offset += width
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of the `length`-gram at each position. Hashes that run past the end are invalid."""
    padded = np.concatenate((hashes, np.zeros(length, np.uint64)))
    ngram_hashes = hashes.copy()
    for offset in range(1, length):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += padded[offset : offset + len(hashes)]
    return ngram_hashes
