from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.alignment import align, edit_distance
from rowtide.llm.chaining import GAP_COST, Match, find_collinear_chains
from rowtide.llm.substring_dedup import (
    MatchConfig,
    drop_repeated_passages,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_sound_and_complete(texts, result, config=MatchConfig()):
    """Assert that removed passages match an earlier document and that n-grams seen in one are fully removed."""
    words_by_id = {doc_id: tokenize_lowercase(text) for doc_id, text in texts.items()}
    ngram_size = config.min_words
    retained_ngram_docs = defaultdict(set)
    first_seen = {}
    for doc_id, text, n_removed, passages in sorted(result):
        words, removed_positions = words_by_id[doc_id], set()
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for start, end, source_id, source_start, source_end, edits in passages:
            passage = words[start:end]
            source = words_by_id[source_id][source_start:source_end]
            assert source_id < doc_id and len(passage) >= ngram_size
            if edits:
                max_edits = (1.001 - config.min_identity) * max(
                    len(passage), len(source)
                )
                assert edit_distance(passage, source) <= edits <= max_edits
            else:
                assert all(
                    ngram in first_seen
                    for ngram in ngrams[start : end - ngram_size + 1]
                )
            removed_positions.update(range(start, end))
        assert n_removed == len(removed_positions)
        assert tokenize_lowercase(text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert passages or text == texts[doc_id]
        for start, ngram in enumerate(ngrams):
            if first_seen.setdefault(ngram, doc_id) < doc_id:
                assert removed_positions.issuperset(range(start, start + ngram_size))
            if removed_positions.isdisjoint(range(start, start + ngram_size)):
                retained_ngram_docs[ngram].add(doc_id)
    assert len(result) == len(texts) and all(
        len(doc_ids) == 1 for doc_ids in retained_ngram_docs.values()
    )


def test_query_removes_all_duplicates_and_preserves_other_text(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    result = queries.deduplicated_texts(spark, str(sample)).collect()
    assert_sound_and_complete(texts, result)
    assert any(row.n_removed_words for row in result)


def test_deduplicates_documents_built_from_shared_fragments(spark):
    rng = Random(3)
    config = MatchConfig(min_words=14, seed_words=4)
    fragments = [generate_words(seed, rng.randint(3, 9)) for seed in range(9)] + [
        ["again"] * 20,
        ["tick", "tock"] * 9,
    ]
    texts = {
        doc_id: " ".join(sum(rng.choices(fragments, k=rng.randint(1, 12)), []))
        for doc_id in range(250)
    }
    result = remove_repeated_passages(
        make_documents_df(spark, texts.items()), config
    ).collect()
    assert_sound_and_complete(texts, result, config)


def test_locates_exact_and_near_duplicate_passages(spark):
    passage = generate_words(1, 150)
    left = generate_words(2, 30)
    right = generate_words(3, 30)
    edited = [
        *passage[:35],
        "changed",
        *passage[36:75],
        "two",
        "more",
        *passage[75:110],
        *passage[111:],
    ]
    rows = [
        (1, generate_words(11, 40) + passage),
        (2, generate_words(12, 7) + edited + generate_words(13, 9)),
        (3, ["x", *passage[:50], "y"]),
        (4, ["z", *passage[60:109], "w"]),
        (5, passage[:60] + [f"own{i}" for i in range(30)] + passage[90:]),
        (6, left),
        (7, right),
        (8, left + right),
        (9, ["v", *left, *right]),
        (10, generate_words(14, 60) * 2),
    ]
    assert sorted(find_repeated_passages(make_documents_df(spark, rows)).collect()) == [
        (2, 1, 7, 158, 40, 190, 4),
        (3, 1, 1, 51, 40, 90, 0),
        (5, 1, 0, 60, 40, 100, 0),
        (5, 1, 90, 150, 130, 190, 0),
        (9, 8, 1, 61, 0, 60, 0),
    ]


def apply_random_edits(words, n_edits, rng):
    edited = [[word] for word in words]
    for i in rng.sample(range(2, len(words) - 2), n_edits):
        edited[i] = rng.choice([[f"changed{i}"], [], [f"added{i}", words[i]]])
    return sum(edited, [])


def replace_every_nth_word(step, words):
    return [
        f"changed{i}" if i % step == step // 2 else word for i, word in enumerate(words)
    ]


def test_finds_all_near_duplicates_found_by_brute_force(spark):
    rng, pairs = Random(5), []
    for seed, (edit_percent, size, _) in enumerate(
        product((5, 10, 15, 20), (55, 60, 80, 150), range(10))
    ):
        pairs.append(
            (
                generate_words(seed, size),
                apply_random_edits(
                    generate_words(seed, size), size * edit_percent // 100, rng
                ),
            )
        )
    pairs += [
        (
            generate_words(1000 + step, 50),
            replace_every_nth_word(step, generate_words(1000 + step, 50)),
        )
        for step in (5, 6, 12)
    ]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(sum(pairs, ()))}
    near_duplicate_ids = {
        2 * i + 1
        for i, (source, copy) in enumerate(pairs)
        if len(copy) >= 50
        and 5 * reference_edit_distance(source, copy) <= max(len(source), len(copy))
    }
    result = remove_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert_sound_and_complete(texts, result)
    assert (
        len(near_duplicate_ids & {row.doc_id for row in result if row.passages})
        == len(near_duplicate_ids)
        > 150
    )


def test_alignment_extends_far_beyond_last_seed(spark):
    prefix = generate_words(1, 240)
    middle = generate_words(2, 60)
    suffix = generate_words(3, 2400)
    copy = (
        replace_every_nth_word(10, prefix) + middle + replace_every_nth_word(10, suffix)
    )
    # Seeds in the edited prefix and suffix match short earlier documents, so only the middle's seeds point to the source.
    fragments = [
        part[start : start + 30]
        for part in (prefix, suffix)
        for start in range(0, len(part), 15)
    ]
    rows = [
        *enumerate(fragments),
        (1000, generate_words(4, 70) + prefix + middle + suffix),
        (1001, copy + generate_words(5, 70)),
    ]
    actual = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert actual == [(1001, 1000, 0, 2700, 70, 2770, 264)]


def test_fully_removes_duplicate_containing_an_earlier_passage(spark):
    prefix = generate_words(1, 10)
    boilerplate = generate_words(2, 80)
    suffix = generate_words(3, 20)
    passage = prefix + boilerplate + suffix
    texts = dict(
        enumerate(
            map(" ".join, [boilerplate, passage[:35], passage[-45:], passage, passage])
        )
    )
    result = remove_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert [row.n_removed_words for row in sorted(result)] == [0, 0, 0, 80, 110]
    assert_sound_and_complete(texts, result)


def test_short_boilerplate_is_reported_once_for_each_later_document(spark):
    boilerplate = generate_words(1, 54)
    rows = [
        (doc_id, [f"before{doc_id}", *boilerplate, f"after{doc_id}"])
        for doc_id in range(300)
    ]
    actual = sorted(find_repeated_passages(make_documents_df(spark, rows)).collect())
    assert actual == [(doc_id, 0, 1, 55, 1, 55, 0) for doc_id in range(1, 300)]


def test_removes_periodic_text_longer_than_its_source(spark):
    rows = [
        (1, "tick tock " * 30),
        (2, f"start {'tick tock ' * 400}middle {'tock tick ' * 26}end"),
    ]
    deduped_df = drop_repeated_passages(make_documents_df(spark, rows))
    assert sorted(deduped_df.collect()) == [rows[0], (2, "start  middle  end")]


def test_deduplicates_edge_case_rows_and_preserves_schema(spark):
    passage = " ".join(generate_words(1, 70))
    wrapped_passage = f"Früh\n{passage.upper().replace('É', 'é')}\n\nspät"
    long_text = " ".join(generate_words(2, 400_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, passage),
        (1, passage),
        (2, "Another text under the same id"),
        (5, long_text),
    ]
    duplicates = [
        (2, wrapped_passage),
        (2, wrapped_passage),
        (3, passage),
        (6, f"{long_text} end"),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows + duplicates))
    deduped_df = drop_repeated_passages(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = rows + [(2, "Früh\n\n\nspät")] * 2 + [(6, " end")]
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_config_rejects_seed_too_long_for_min_words():
    with pytest.raises(ValueError):
        MatchConfig(min_words=20, seed_words=12)


@settings(database=None, deadline=None)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance(first, second):
    assert edit_distance(first, second) == reference_edit_distance(first, second)


@settings(database=None, deadline=None)
@given(*[st.text("ab", max_size=25)] * 4)
def test_alignment_edit_count_is_at_least_edit_distance(
    prefix, suffix, source_prefix, source_suffix
):
    words = f"{prefix}MATCH{suffix}"
    source = f"{source_prefix}MATCH{source_suffix}"
    (alignment,) = align(
        words, source, [Match(len(prefix), len(source_prefix), 5)], 0.8
    )
    assert (
        0 <= alignment.start <= len(prefix)
        and len(prefix) + 5 <= alignment.end <= len(words)
        and alignment.identity >= 0.8
    )
    assert (
        reference_edit_distance(
            words[alignment.start : alignment.end],
            source[alignment.source_start : alignment.source_end],
        )
        <= alignment.edits
    )


@settings(database=None, deadline=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_score_matches_quadratic_reference(matches):
    def gap_cost(left, right):
        return GAP_COST * (
            right.start - left.end + right.source_start - left.source_end
        )

    def precedes(left, right):
        return left.end <= right.start and left.source_end <= right.source_start

    best_scores = {}
    for match in sorted(matches):
        gains = [
            score - gap_cost(prev, match)
            for prev, score in best_scores.items()
            if precedes(prev, match)
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = list(find_collinear_chains(list(matches), overlap=0))
    assert sorted(sum(chains, [])) == sorted(matches)
    assert all(precedes(*pair) for chain in chains for pair in pairwise(chain))
    score = sum(match.length for match in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
