"""Encode each distinct word once, for tokenizers that never use context across word boundaries.

This supports byte-level BPE with GPT-2's split pattern and no added prefix space, and tokenizers that discard
whitespace. A *word* here includes its leading whitespace, so concatenating the words reproduces the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import binary_array, flat_bytes, batch_slices
from rowtide.llm.splicing import PipelineEncoder, chunk_encoder, encode_in_chunks
from rowtide.llm.words import WHITESPACE

# Each worker caches token ids for short words until the cache is full, with no eviction. An entry is about 130 bytes.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_CHARS_PER_CALL = 4096

_IS_SPACE = bytes(code in WHITESPACE for code in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class WordEncoder:
    def __init__(self, encoder: PipelineEncoder):
        self._encoder = encoder
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = flat_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        dict_array = binary_array(data, word_offsets).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_words(
                [word.decode(errors="replace") for word in words[cache_misses]]
            ),
        ):
            encoded[index] = ids
            if (
                len(self._remembered) < _MAX_CACHED_WORDS
                and len(words[index]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._remembered[words[index]] = ids
        ids, offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch_slice in batch_slices([len(word) for word in words], _CHARS_PER_CALL):
            batch = words[batch_slice]
            if len(batch) == 1:
                # Encode in chunks: in a script without spaces, a single word may be an entire text.
                yield np.fromiter(
                    chain.from_iterable(encode_in_chunks(self._encoder, batch[0])),
                    np.uint32,
                ).tobytes()
                continue
            encoding = self._encoder.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoding.ids, np.uint32).tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from map(data.__getitem__, map(slice, byte_offsets, byte_offsets[1:]))


@lru_cache(maxsize=1)
def word_encoder(content: bytes) -> WordEncoder:
    """Return this worker's cached encoder for the contents of a tokenizers `.json` file."""
    return WordEncoder(chunk_encoder(PipelineEncoder, content))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows a non-whitespace character."""
    is_space = np.frombuffer(data.tobytes().translate(_IS_SPACE), bool)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = ~np.isin(
        data[splits - 2].astype(np.int32) << 8 | data[splits - 1], _WIDE_SPACE_ENDS
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
