"""Column functions for byte-level BPE encoding and decoding, using the merge ranks in a `.tiktoken` file."""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rowtide.llm.arrays import (
    as_strings,
    binary_array,
    flat_bytes,
    list_array,
    list_sizes,
    sizes_to_offsets,
    batch_slices,
)
from rowtide.llm.merging import Merges
from rowtide.llm.pre_tokens import PreTokenizer
from rowtide.llm.tasks import make_arrow_udf, make_text_udf

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct pre-token is encoded once per batch, so larger batches than the default save work.
_BATCH_BYTES = 8 << 20
_IDS_PER_BATCH = 1 << 20


def encode(
    text: Column | str, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode text as an array of integer token ids. Null or empty text produces an empty array.

    Each match of `pattern` is encoded independently by repeatedly merging the lowest-ranked adjacent pair, leftmost
    first on ties. There are no special tokens. Runtime is nearly linear in pre-token length, so even a megabyte
    without whitespace is handled efficiently. The ranks file is read on the driver and sent to the workers.
    """
    ranks_file = Path(ranks_path).read_bytes()
    pre_tokenizer = PreTokenizer(pattern)

    def bpe_encode(texts: pa.LargeBinaryArray) -> pa.Array:
        return _encode_batch(texts, ranks_file, pre_tokenizer)

    return make_text_udf(bpe_encode, "array<int>", _BATCH_BYTES)(text)


def decode(token_ids: Column | str, ranks_path: str | Path) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and out-of-vocabulary ids decode to empty bytes."""
    ranks_file = Path(ranks_path).read_bytes()

    def bpe_decode(id_lists: pa.ListArray) -> Iterator[pa.Array]:
        return (
            _decode_batch(id_lists[rows], ranks_file)
            for rows in batch_slices(list_sizes(id_lists), _IDS_PER_BATCH)
        )

    return make_arrow_udf(bpe_decode, "binary")(token_ids)


def round_trip(
    text: Column | str, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode and then decode text, returning a struct of the token `ids` and the `decoded` bytes.

    Spark would run `encode` and `decode` in separate Python workers. This runs both in one.
    """
    ranks_file = Path(ranks_path).read_bytes()
    pre_tokenizer = PreTokenizer(pattern)

    def bpe_round_trip(texts: pa.LargeBinaryArray) -> pa.Array:
        ids = _encode_batch(texts, ranks_file, pre_tokenizer)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(ids, ranks_file)], ["ids", "decoded"]
        )

    return make_text_udf(
        bpe_round_trip, "struct<ids: array<int>, decoded: binary>", _BATCH_BYTES
    )(text)


def _encode_batch(
    texts: pa.LargeBinaryArray, ranks_file: bytes, pre_tokenizer: PreTokenizer
) -> pa.ListArray:
    pre_token_index = defaultdict(count().__next__)
    indices_by_text = [
        np.fromiter(map(pre_token_index.__getitem__, pre_tokenizer(text)), np.int32)
        for text in as_strings(texts)
    ]
    distinct_pre_tokens = pa.array(list(pre_token_index), pa.large_binary())
    pre_token_index.clear()
    ids_by_pre_token = (
        _merges(ranks_file)
        .encode(distinct_pre_tokens)
        .take(np.concatenate(indices_by_text))
    )
    text_offsets = sizes_to_offsets([len(indices) for indices in indices_by_text])
    return list_array(
        ids_by_pre_token.values, ids_by_pre_token.offsets.to_numpy()[text_offsets]
    )


def _decode_batch(id_lists: pa.ListArray, ranks_file: bytes) -> pa.BinaryArray:
    tokens = _tokens(ranks_file)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flat_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return binary_array(data, offsets[sizes_to_offsets(list_sizes(id_lists))]).cast(
        pa.binary()
    )


@lru_cache(maxsize=2)
def _tokens(ranks_file: bytes) -> pa.LargeBinaryArray:
    """Return token bytes indexed by rank, with nulls for ranks missing from the file."""
    by_rank = {
        int(rank): b64decode(token)
        for token, rank in map(bytes.split, filter(None, ranks_file.splitlines()))
    }
    return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())


@lru_cache(maxsize=2)
def _merges(ranks_file: bytes) -> Merges:
    return Merges(_tokens(ranks_file))
