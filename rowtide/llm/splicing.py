"""Exact tokenization of arbitrarily long texts by encoding overlapping chunks and splicing the results.

A tokenizer needs on the order of a hundred times its input size in memory, so long texts are encoded in chunks.
Tokens near a chunk edge can be wrong, because the edge may split a word, a contraction or a special token. However,
tokens never cross a pre-token boundary, and tokenization after a boundary does not depend on the text before it. If
two overlapping chunks start a pre-token at the same character, far enough from both edges, the left chunk is correct
up to that point and the right chunk from there on. The overlap is doubled until it contains such a splice point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

from rowtide.llm.tokenizer_files import load_tokenizer

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

# How far split patterns and normalizers look past a pre-token boundary, plus a safety margin.
_LOOKAHEAD_CHARS = 8
_WORD_MARK = "▁"


@dataclass(frozen=True)
class _Chunk:
    """Token `ids` for the character range [`start`, `end`).

    `locate` returns a token's character offset within the chunk and whether it starts a pre-token.
    """

    start: int
    end: int
    ids: list[int]
    locate: Callable[[int], tuple[int, bool]]

    def boundaries(self, token_indices: range, low: int, high: int) -> dict[int, int]:
        """Map the character position of each pre-token start in [`low`, `high`] to its token index.

        `token_indices` must run inward from the chunk edge nearest to that range.
        """
        token_by_position = {}
        for index in token_indices:
            offset, is_boundary = self.locate(index)
            position = self.start + offset
            if position > high if token_indices.step > 0 else position < low:
                break
            if is_boundary and low <= position <= high:
                token_by_position[position] = index
        return token_by_position


class PipelineEncoder:
    """Chunk encoder backed by a Hugging Face tokenizers `.json` file."""

    def __init__(self, content: bytes):
        self.tokenizer = load_tokenizer(content)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.reach = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)

        def locate(index: int) -> tuple[int, bool]:
            offset = encoding.token_to_chars(index)[0]
            previous_end = encoding.token_to_chars(index - 1)[1]
            return offset, offset >= previous_end and encoding.token_to_word(
                index
            ) != encoding.token_to_word(index - 1)

        return _Chunk(start, end, encoding.ids, locate)


class PieceEncoder:
    """Chunk encoder backed by a SentencePiece `.model` file."""

    reach = _LOOKAHEAD_CHARS

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        vocabulary = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        # Words act as pre-tokens only if no piece spans a word boundary.
        self._splits_words = not any(
            _WORD_MARK in piece.lstrip(_WORD_MARK) for piece in vocabulary
        )

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._model.encode_as_offset_mapping(text[start:end])
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]

        def locate(index: int) -> tuple[int, bool]:
            is_word_start = pieces[index].startswith(_WORD_MARK) and not pieces[
                index - 1
            ].endswith(_WORD_MARK)
            return offsets[index][0], self._splits_words and is_word_start

        return _Chunk(start, end, encoding["ids"], locate)


ChunkEncoder = PipelineEncoder | PieceEncoder


@lru_cache(maxsize=2)
def chunk_encoder(kind: type[ChunkEncoder], content: bytes) -> ChunkEncoder:
    """Return an encoder for the given tokenizer file content, cached per worker."""
    return kind(content)


def encode_in_chunks(
    encoder: ChunkEncoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in consecutive chunks."""
    left = encoder.encode(text, 0, chunk_chars)
    first_token = 0
    overlap = overlap_chars
    while left.end < len(text):
        right_start = left.end - overlap
        right = encoder.encode(
            text, right_start, right_start + max(chunk_chars, 2 * overlap)
        )
        if splice_point := _find_splice_point(left, first_token, right, encoder.reach):
            yield left.ids[first_token : splice_point[0]]
            left = right
            first_token = splice_point[1]
            overlap = overlap_chars
        else:
            overlap *= 2
            left = encoder.encode(text, left.start, right_start + overlap)
    yield left.ids[first_token:]


def _find_splice_point(
    left: _Chunk, first_token: int, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk at which the two can be spliced, or None if there is none.

    The left chunk is known to be correct from `first_token` on. As an extra check that the right chunk has
    resynchronized, both must agree on the pre-token before the splice point.
    """
    low = right.start + margin
    high = left.end - margin
    left_bounds = left.boundaries(range(len(left.ids) - 1, first_token, -1), low, high)
    right_bounds = right.boundaries(range(1, len(right.ids)), low, high)
    for start, end in pairwise(sorted(left_bounds.keys() & right_bounds.keys())):
        if (
            left.ids[left_bounds[start] : left_bounds[end]]
            == right.ids[right_bounds[start] : right_bounds[end]]
        ):
            return left_bounds[end], right_bounds[end]
    return None
