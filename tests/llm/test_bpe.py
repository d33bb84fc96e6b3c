from base64 import b64decode
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import bpe, queries
from rowtide.llm.merging import Merges, RankQueue
from rowtide.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus_data import EDGE_CASE_TEXTS, make_documents_df, read_table_rows


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_path(queries.BPE_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    token_ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


def test_query_matches_tiktoken(spark, sample, library):
    expected = []
    for row in read_table_rows(sample, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, str(sample)).collect()) == sorted(
        expected
    )


def test_round_trips_edge_case_texts_and_long_pre_tokens(spark, ranks, library):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_001,
        "".join(rng.choices("etaoinshr", k=200_000)),
        "語" * 50_000,
    ]
    texts += ["".join(map(chr, rng.choices(range(0x700), k=5000)))]
    encoded_df = make_documents_df(spark, enumerate(texts * 2)).select(
        "text", bpe.encode("text", ranks).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", bpe.decode("ids", ranks)).collect()
    assert len(rows) == 2 * len(texts)
    for text, ids, decoded in rows:
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )


def test_pre_tokenization_matches_tiktoken_for_recent_unicode_versions(
    spark, ranks, library
):
    # The contraction is a separate pre-token after a letter or digit, but not after other symbols.
    blocks = [
        range(0x500, 0xD00),
        range(0xA700, 0xA800),
        range(0x11D00, 0x11E00),
        range(0x30000, 0x3FFFE),
    ]
    texts = [
        "".join(f"a{chr(code_point)}'s " for code_point in block) for block in blocks
    ]
    encoded = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", bpe.encode("text", ranks))
        .collect()
    )
    assert [
        ids == library.encode_ordinary(texts[doc_id]) for doc_id, ids in encoded
    ] == [True] * len(texts)


def test_decode_skips_unknown_ids_and_encode_handles_empty_input(spark, ranks, library):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, 300, None, 10**6],)], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(bpe.decode("ids", ranks)).collect()
    assert [row[0] for row in decoded] == [b"", b"", library.decode_bytes([300])]
    assert (
        make_documents_df(spark, []).select(bpe.encode("text", ranks)).collect() == []
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=30
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=6),
)
def test_merging_matches_tiktoken_for_arbitrary_rank_order(merged_tokens, pre_tokens):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    token_ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=token_ranks, special_tokens={}
    )
    actual = Merges(pa.array(tokens, pa.large_binary())).encode(
        pa.array(pre_tokens, pa.large_binary())
    )
    assert actual.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in pre_tokens
    ]


def test_queue_pops_whole_buckets_in_ascending_rank_order():
    queue = RankQueue(300_000)
    for position, rank in enumerate([299_999, 64, 4096, 0, 63, 64, 262_144]):
        queue.push(rank, np.array([position]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [
        (0, [3]),
        (63, [4]),
        (64, [1, 5]),
        (4096, [2]),
        (262_144, [6]),
        (299_999, [0]),
    ]
