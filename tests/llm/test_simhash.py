from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from rowtide.llm import queries
from rowtide.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)


def reference_simhash(text):
    words = tokenize_lowercase(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def test_query_matches_brute_force(spark, sample):
    expected = reference_clusters(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    )
    actual = queries.simhash_classes(spark, str(sample)).collect()
    assert Counter(map(tuple, actual)) == {
        (doc_id, f"{fp:016x}", component_id): 1 for doc_id, fp, component_id in expected
    }


def test_clusters_edge_case_rows_and_near_duplicates(spark):
    words = generate_words(1, 3000)
    near_duplicates = [
        " ".join([*words[:offset], "edit", *words[offset + 4 :]])
        for offset in range(0, 3000, 250)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + near_duplicates),
        (3, "one"),
        (None, "ONE"),
        (None, "without any id"),
        (4, "other"),
    ]
    actual = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == reference_clusters(rows)
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 2
    )


@pytest.mark.parametrize(
    "distance, slice_size", [(0, 512), (3, 512), (3, 16), (3, 4), (6, 64)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, slice_size):
    rng, fingerprints = Random(distance), set()
    for cluster_size in [300, *[4] * 100]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, distance, slice_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_words(1, 80)
    other_text = generate_words(2, 80)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (None, text),
        (None, other_text),
        (7, None),
        (8, ""),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert Counter((row.doc_id, row.key) for row in deduped_df.collect()) == {
        (2, "key"): 1,
        (None, "key"): 1,
        (7, "key"): 1,
    }


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
