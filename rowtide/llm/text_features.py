"""Language-independent heuristic features for text quality. Each value is between 0 and 1."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rowtide.llm.arrays import flat_bytes, list_array, group_indices, run_offsets
from rowtide.llm.tasks import make_text_udf
from rowtide.llm.words import HASH_MULTIPLIER, Words, sequence_hashes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_LENGTH_SCALES = (5, 20, 80)
_PHRASE_WORDS = 5
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24
# Bits reserved for the hash in the packed (text index, hash) sort key.
_HASH_BITS = np.uint64(40)

FEATURES = (
    *_BYTE_CLASSES,
    *(f"shorter_than_{scale}" for scale in _LENGTH_SCALES),
    "short_words",
    "long_words",
    "words_opening_with_a_sign",
    "commonest_word",
    "stutter",
    "repeated_phrases",
)


def text_features(text: Column | str) -> Column:
    """Compute `FEATURES` over the full text as an array of doubles. Null is treated as empty."""

    def compute_features(texts: pa.LargeBinaryArray) -> pa.Array:
        values = np.column_stack(
            [*_byte_class_ratios(texts).T, *_word_features(Words.of(texts))]
        )
        return list_array(values.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    return make_text_udf(compute_features, "array<double>")(text)


def _byte_class_ratios(texts: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bins = group_indices(sizes) * n_classes + np.frombuffer(
        data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    return (
        np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)[
            :, 1:
        ]
        / np.maximum(sizes, 1)[:, None]
    )


def _word_features(words: Words) -> list[np.ndarray]:
    counts = words.counts
    text_indices = words.owners()
    hashes = words.hashes()

    def word_ratio(matched_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_indices, minlength=len(counts)) / np.maximum(
            counts, 1
        )

    lengths = np.diff(words.offsets) - 1
    first_bytes = words.data[words.offsets[:-1]]
    is_symbol = np.array(
        [code < 128 and not chr(code).isalnum() for code in range(256)]
    )
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, *_count_repeats(text_indices, hashes))
    is_ngram_start = words.remaining() >= _PHRASE_WORDS
    ngram_hashes = sequence_hashes(hashes, _PHRASE_WORDS) * HASH_MULTIPLIER
    return [
        *(1 / (1 + (counts / scale) ** 2) for scale in _LENGTH_SCALES),
        word_ratio(text_indices[lengths <= _SHORT_WORD_BYTES]),
        word_ratio(text_indices[lengths >= _LONG_WORD_BYTES]),
        word_ratio(text_indices[is_symbol[first_bytes]]),
        max_repeats / np.maximum(counts, 1),
        word_ratio(
            text_indices[1:][
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ]
        ),
        word_ratio(
            np.repeat(
                *_count_repeats(
                    text_indices[is_ngram_start], ngram_hashes[is_ngram_start]
                )
            )
        ),
    ]


def _count_repeats(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and repeat count (occurrences after the first) for each distinct (text, hash) pair."""
    keys = np.sort(
        text_indices.astype(np.uint64) << _HASH_BITS
        | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    runs = run_offsets(keys)
    return (keys[runs[:-1]] >> _HASH_BITS).astype(np.int64), np.diff(runs) - 1
