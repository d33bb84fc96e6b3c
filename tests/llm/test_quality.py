from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rowtide.llm import quality, queries
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def generate_noisy_text(seed, noise_rate):
    """Generate synthetic words, corrupting each with probability `noise_rate`."""
    rng = Random(seed)
    return [
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in generate_words(seed, 300)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, test_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(test_data / "sf0.1", "labels")
    }
    scores = queries.quality_scores(spark, str(test_data / "sf0.1")).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(label == predicted for label, predicted in eval_pairs) / len(eval_pairs)
        > 0.94
    )
    assert eval_pairs.count((1, 0)) < 0.02 * eval_pairs.count((1, 1))


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels = read_table_rows(sample, "labels")
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    text_table = pq.read_table(sample / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(text_table, tmp_path / "documents.parquet")
    baseline, actual = (
        sorted(queries.quality_scores(spark, str(data_dir)).collect())
        for data_dir in (sample, tmp_path)
    )
    assert flipped_labels != labels and baseline == actual


def test_preference_model_drops_documents_below_quantile(spark):
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, generate_noisy_text(doc_id, doc_id // 10 / 4))
            for doc_id in range(40)
        ],
    )
    pairs = [(doc_id, doc_id + 10) for doc_id in range(0, 30, 2)] * 2 + [
        (None, 1),
        (1, 999),
    ]
    preferences_df = spark.createDataFrame(pairs, "winner_id long, loser_id long")
    model = quality.fit_to_preferences(
        quality.build_feature_table(documents_df), preferences_df, quantile=0.25
    )
    assert model.quantile == 0.25
    assert sorted(
        row.doc_id for row in quality.drop_low_quality(documents_df, model).collect()
    ) == list(range(30))


def test_scoring_and_filtering_agree_on_edge_case_rows(spark):
    rows = [(doc_id, generate_noisy_text(doc_id, doc_id % 2)) for doc_id in range(40)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        (None, generate_words(50, 90)),
        (200, generate_words(51, 500_000)),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)] * 2 + [
        (None, 1),
        (20, None),
        (21, 7),
        (999, 0),
    ]
    features_df = quality.build_feature_table(documents_df)
    model = quality.fit_to_labels(
        features_df, make_labels_df(spark, labels), max_labelled=15
    )
    scores = features_df.select("doc_id", model.score(col("features"))).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    filtered_df = quality.drop_low_quality(documents_df, model)
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.dtypes == documents_df.dtypes
    assert set(retained_ids) == {
        doc_id for doc_id, score in scores if score >= quality.SCORE_THRESHOLD
    }
    assert (
        set(retained_ids) - set(range(100, 200)) == {None, 200, *range(0, 40, 2)}
        and retained_ids.count(0) == 2
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 0), (0, 1)]])
def test_keeps_all_rows_when_labels_imply_no_preference(spark, labels):
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = quality.fit_to_labels(
        quality.build_feature_table(documents_df), make_labels_df(spark, labels)
    )
    assert quality.drop_low_quality(documents_df, model).count() == len(EDGE_CASE_TEXTS)


def test_empty_table(spark):
    documents_df = make_documents_df(spark, [])
    model = quality.fit_to_labels(
        quality.build_feature_table(documents_df),
        make_labels_df(spark, [(1, 1)]),
        quantile=0.5,
    )
    assert quality.drop_low_quality(documents_df, model).collect() == []
