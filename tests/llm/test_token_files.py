from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)


def encode_texts(name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


def test_query_matches_reference_tokenizer_across_shards(spark, sample):
    rows = sorted(read_table_rows(sample, "documents"), key=lambda row: row["doc_id"])
    sequences = encode_texts(queries.EXPORT_TOKENIZER, [row["text"] for row in rows], 1)
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), crc32(np.array(ids, "<u4")))
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert (
        sorted(queries.exported_tokens(no_coalesce_session, str(sample)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "name, word_by_word, end_id, dtype",
    [
        ("word_bpe_49k.json", True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_edge_case_rows_round_trip_and_can_be_memory_mapped(
    spark, tmp_path, name, word_by_word, end_id, dtype
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, "no id"),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [(2**40, " ".join(generate_words(1, 100_000)))]
    output_dir = tmp_path / "token files"
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    write_token_files(
        documents_df,
        str(output_dir),
        tokenizer_path(name),
        end_id,
        word_by_word=word_by_word,
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    expected = Counter(zip(doc_ids, encode_texts(name, texts, end_id)))
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    all_tokens = np.concatenate(
        [np.memmap(path, dtype, "r") for path in sorted(output_dir.glob("*.tokens"))]
    )
    assert len(all_tokens) == sum(row.n_tokens for row in actual)
    assert all(
        all_tokens[row.start : row.start + row.n_tokens].tolist() == row.token_ids
        for row in actual
    )


def test_empty_table_and_existing_output_directory(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path / "empty"),
        tokenizer_path(queries.EXPORT_TOKENIZER),
        1,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_truncated_shard_fails_manifest_validation(spark, tmp_path):
    output_dir = tmp_path / "cut"
    write_token_files(
        make_documents_df(spark, [(1, "some text")]),
        str(output_dir),
        tokenizer_path(queries.EXPORT_TOKENIZER),
        1,
    )
    (shard_path,) = output_dir.glob("*.tokens")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not match the manifest"):
        read_token_files(spark, str(output_dir)).collect()
