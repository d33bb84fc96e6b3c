"""Test that pruning in the repeated-passage search saves work without losing matches. All test text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from rowtide.llm import substring_dedup
from rowtide.llm.alignment import (
    TruncationFlags,
    align,
    make_prune_predicate,
    has_enough_common_words,
)
from rowtide.llm.arrays import to_utf8
from rowtide.llm.chaining import Match, find_collinear_chains
from rowtide.llm.packs import sort_records
from rowtide.llm.screening import Sketches, lcs_length, may_chain, sketch_packs
from rowtide.llm.seeding import MATCH
from rowtide.llm.words import Words
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_words,
)


def test_text_is_not_fetched_for_spurious_matches(spark, monkeypatch):
    original = generate_words(0, 600)
    min_id = -(1 << 63)
    max_id = (1 << 63) - 1
    rows = [
        (i, generate_words(i, 40) + original[i : i + 5] + generate_words(1000 + i, 40))
        for i in range(5, 500, 5)
    ]
    rows += [(min_id, original), (max_id, ["own", *original[520:]])]
    fetched_ids = []
    original_sides = substring_dedup._sides

    def spy_on_sides(regions_df):
        fetched_ids.extend(row.doc_id for row in regions_df.collect())
        return original_sides(regions_df)

    monkeypatch.setattr(substring_dedup, "_sides", spy_on_sides)
    monkeypatch.setattr(substring_dedup, "_PASS_BYTES", 1000)
    actual = substring_dedup.find_repeated_passages(
        make_documents_df(spark, rows)
    ).collect()
    assert actual == [(max_id, min_id, 1, 81, 520, 600, 0)]
    assert fetched_ids == [max_id]


def test_screening_rejects_only_non_extendable_matches():
    rng, n_rejected, n_alignments = Random(1), 0, 0
    for seed in range(300):
        source, offset, edit_rate = (
            generate_words(seed, rng.randint(50, 150)),
            rng.randrange(46),
            rng.choice([0.1, 0.2, 0.3, 0.9]),
        )
        edited = [
            (
                rng.choice([["other"], [], ["added", word]])
                if rng.random() < edit_rate
                else [word]
            )
            for word in source
        ]
        prefix = sum(edited[:offset], [])
        words = prefix + source[offset : offset + 4] + sum(edited[offset + 4 :], [])
        (packs,) = sketch_packs(
            [
                pa.record_batch(
                    {"doc_id": [1, 2], "text": [" ".join(source), " ".join(words)]}
                )
            ],
            1,
        )
        contexts = Sketches(packs["pack"].to_pylist(), 32).around(
            np.array([1, 2]), np.array([offset, len(prefix)]), 4
        )
        passes_screening = has_enough_common_words(
            4, *lcs_length(*contexts), 0.8, 50, 32
        )
        alignments = list(
            align(words, source, [Match(len(prefix), offset, 4)], 0.8, 50)
        )
        assert passes_screening or not alignments
        n_rejected = n_rejected + (not passes_screening)
        n_alignments = n_alignments + len(alignments)
    assert n_rejected > 20 and n_alignments > 20


def test_pruned_matches_yield_no_alignment_and_need_no_more_context():
    rng, n_pruned = Random(2), 0

    def generate_runs():
        return "".join(
            rng.choice("abcde") * rng.randint(1, 30) for _ in range(rng.randint(0, 4))
        )

    for _ in range(3000):
        prefix = generate_runs()
        source_prefix = generate_runs()
        words = f"{prefix}aaaa{generate_runs()}"
        source = f"{source_prefix}aaaa{generate_runs()}"
        match = Match(len(prefix), len(source_prefix), 4)
        truncation_flags = [
            TruncationFlags(rng.random() < 0.3, rng.random() < 0.3) for _ in range(2)
        ]
        if make_prune_predicate(words, source, 0.8, 50, *truncation_flags)(*match):
            assert not list(align(words, source, [match], 0.8, 50, *truncation_flags))
            n_pruned += 1
    assert n_pruned > 500


@settings(database=None, deadline=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 40), st.integers(0, 200), st.integers(4, 8)),
        min_size=1,
        max_size=4,
    )
)
def test_may_chain_has_no_false_negatives(matches):
    records = sort_records(
        np.array([(2, 1, *match) for match in matches], MATCH), "source_start"
    )
    assert may_chain(records).any() or len(
        list(find_collinear_chains(list(matches), overlap=3))
    ) == len(matches)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.integers(-(1 << 63), (1 << 63) - 1)] * 2,
            *[st.integers(-9, 1 << 30)] * 3,
        )
    )
)
def test_records_sort_lexicographically(rows):
    assert sort_records(np.array(rows, MATCH), *MATCH.names).tolist() == sorted(rows)


def test_word_hashes_match_xxh64_across_lengths():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            "".join(Random(size).choices("abcXYZ019", k=size)) for size in range(1, 70)
        ),
    ]
    expected = [
        xxh64_intdigest(f"{word} ".encode())
        for text in texts
        for word in tokenize_lowercase(text)
    ]
    assert Words.of(to_utf8(pa.array(texts))).hashes().tolist() == expected
    assert Words.of(to_utf8(pa.array([""]))).hashes().tolist() == []
