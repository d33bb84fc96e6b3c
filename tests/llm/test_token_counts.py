from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.token_counts import token_count
from rowtide.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
)


def reference_token_counts(name, texts):
    path, texts = str(tokenizer_path(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def test_query_matches_reference_tokenizer(spark, sample):
    rows = read_table_rows(sample, "documents")
    counts = reference_token_counts(
        queries.COUNTING_TOKENIZER, [row["text"] for row in rows]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    assert sorted(queries.token_counts(spark, str(sample)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_are_exact_regardless_of_chunk_boundaries(spark, name):
    rng = Random(2)
    parts = [
        "'ll",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "<|endoftext|>",
        "<|",
        "word",
        "É",
        "e\u0301",
    ]
    parts += [
        "😀",
        "語",
        "42",
        "!?",
        "\u00a0",
        "\u2003",
        "\x1c",
        "à",
        "x" * 150,
        " " * 90,
        "7" * 70,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 9000)),
        "unbroken" * 5000,
    ]
    texts += [
        "".join(rng.choices(parts, [*[20] * 19, 1, 1, 1], k=400)) for _ in range(120)
    ]
    chunk_configs = [(64, 8), (150, 60), (16_384, 128)]
    count_cols = [
        token_count("text", tokenizer_path(name), *config) for config in chunk_configs
    ]
    count_cols += [
        token_count("text", tokenizer_path(name), word_by_word=name.endswith(".json"))
    ]
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", *count_cols)
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, *[count] * len(count_cols))
        for doc_id, count in enumerate(reference_token_counts(name, texts))
    ]


def test_empty_table_and_invalid_chunk_overlap(spark):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    assert (
        make_documents_df(spark, []).select(token_count("text", path)).collect() == []
    )
    with pytest.raises(ValueError):
        token_count("text", path, chunk_chars=100, overlap_chars=51)
