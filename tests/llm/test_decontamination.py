from collections import Counter
from random import Random

import numpy as np
import pytest

from rowtide.llm import queries
from rowtide.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from rowtide.llm.wu_manber import WuManber
from tests.comparison import assert_same
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    tokenize_lowercase,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def reference_contamination(text, items):
    words = tokenize_lowercase(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_lowercase(item, WORD_PATTERN)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


def test_query_matches_reference_sql(spark, sample):
    actual = queries.benchmark_overlap(spark, str(sample)).toArrow()
    assert_same(actual, run_corpus_sql(sample, "benchmark_overlap"))
    assert any(actual["contaminated"].to_pylist())


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_edge_case_rows_and_short_items_match_brute_force(spark, shard_bytes):
    rng = Random(4)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(7, 18))) for item_id in range(30)]
    items += [
        items[0],
        (1, "two words"),
        (40, "ONE"),
        (41, None),
        (42, "?!"),
        (None, "straße"),
        (43, "école"),
    ]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [generate_text(rng.randint(0, 40)) for _ in range(150)]
            + [generate_text(5000)]
        )
    ]
    rows += [(None, "one"), (3, "one"), (3, "two words, one id")]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    actual = find_contamination(
        documents_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    ).collect()
    expected = {
        (doc_id, *reference_contamination(text, items)): 1 for doc_id, text in rows
    }
    assert (
        Counter(
            (doc_id, n_words, tuple(hits), tuple(ids))
            for doc_id, n_words, hits, ids in actual
        )
        == expected
    )


def test_drops_contaminated_rows_and_preserves_schema(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, "the Secret answer"),
        (None, "secret, answer"),
        (None, None),
        (2, "secret"),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, "secret answer")])
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert Counter(row.text for row in clean_df.collect()) == {
        "clean": 2,
        None: 1,
        "secret": 1,
    }


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    benchmark_df = make_benchmark_df(
        spark, [(item_id, f"question number {item_id}") for item_id in range(12)]
    )
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    monkeypatch.setattr(type(benchmark_df), "toLocalIterator", None)
    documents_df = make_documents_df(
        spark, [(1, "question number 0 or question number 11")]
    )
    actual = find_contamination(documents_df, benchmark_df, shard_bytes=80).collect()
    assert actual == [(1, 7, [0, 1, 2, 4, 5, 6], ["0", "11"])]


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, [], [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(1)
    patterns = rng.integers(0, 1000, (500, 10))
    text = rng.integers(0, 1000, 100_000)
    text[123:133] = patterns[7]
    matcher = WuManber(patterns)
    assert [indices.tolist() for indices in matcher.search(text)] == [[123], [7]]
    assert len(matcher.candidate_ends(text)) < 200
