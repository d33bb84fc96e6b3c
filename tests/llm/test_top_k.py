import math
from random import Random

import pytest

from rowtide.llm import queries
from rowtide.llm.top_k import quantized_terms, top_k
from tests.comparison import assert_same
from tests.llm.corpus_data import run_corpus_sql, with_clashing_columns


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return with_clashing_columns(
        vectors_df.withColumn("terms", quantized_terms("embedding", 256))
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same(
        queries.nearest_vectors(spark, str(sample)),
        run_corpus_sql(sample, "nearest_vectors"),
    )


@pytest.mark.parametrize(
    "k, exclude_self, block", [(5, True, 1000), (5, True, 9), (200, False, 40)]
)
def test_ties_and_edge_case_vectors_match_brute_force(spark, k, exclude_self, block):
    rng = Random(7)
    valid_rows = [
        (vec_id, rng.choices([0.0, 0.0, 0.5, -0.25, -(2**-12)], k=rng.randint(0, 5)))
        for vec_id in range(90)
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [1e30],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:20],
            *enumerate(invalid_vectors, 100),
            (None, [1.0]),
        ],
    )
    block_sizes = {"queries_per_block": 5 * block, "candidates_per_block": block}
    actual_df = top_k(
        vectors_df, vectors_df, k, exclude_self=exclude_self, **block_sizes
    )

    expected = []
    for query_id, query in valid_rows:
        scores = [
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in valid_rows
            if vec_id != query_id or not exclude_self
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    assert sorted(actual_df.collect()) == expected


def test_empty_inputs_and_single_vector_return_no_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    assert [
        top_k(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
