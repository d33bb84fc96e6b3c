"""Exact token counts for texts of any length, computed by splicing overlapping chunks (see `splicing`)."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rowtide.llm.arrays import as_strings
from rowtide.llm.splicing import (
    CHUNK_CHARS,
    OVERLAP_CHARS,
    PieceEncoder,
    PipelineEncoder,
    chunk_encoder,
    encode_in_chunks,
)
from rowtide.llm.tasks import make_text_udf
from rowtide.llm.word_encoder import word_encoder


def token_count(
    text: Column | str,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    *,
    word_by_word: bool = False,
) -> Column:
    """Return the token count of the full text as a long, or 0 for null and empty texts.

    `.model` files are loaded with sentencepiece and all others with tokenizers. No special tokens, padding or
    truncation are applied, and special-token strings in the text get the library's default handling. The file is
    read on the driver and sent to the workers. Memory is bounded by the chunk size, or by a small multiple of the
    longest pre-token if that is larger.

    Texts that fit in one chunk need no splicing or offsets. With `word_by_word`, these texts reuse cached word
    encodings, which gives the same counts faster. Use it only with the tokenizers that `word_encoder` supports.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive, and half of a chunk at most")
    path = Path(tokenizer_path)
    encoder_cls = PieceEncoder if path.suffix == ".model" else PipelineEncoder
    content = path.read_bytes()
    if word_by_word and encoder_cls is PieceEncoder:
        raise ValueError("word_by_word needs a .json tokenizer")

    def count_tokens(texts: pa.LargeBinaryArray) -> pa.Array:
        encoder = chunk_encoder(encoder_cls, content)
        counts = np.zeros(len(texts), np.int64)
        use_word_encoder = word_by_word & (
            pc.binary_length(texts).to_numpy() <= chunk_chars
        )
        counts[~use_word_encoder] = [
            sum(map(len, encode_in_chunks(encoder, text, chunk_chars, overlap_chars)))
            for text in as_strings(texts.filter(~use_word_encoder))
        ]
        if use_word_encoder.any():
            _, offsets = word_encoder(content).encode(texts.filter(use_word_encoder))
            counts[use_word_encoder] = np.diff(offsets)
        return pa.array(counts)

    return make_text_udf(count_tokens, "long")(text)
