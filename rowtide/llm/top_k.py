"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates and queries are hash-partitioned into blocks of bounded size, and each (query block, candidate block)
pair is processed in its own task, so nothing is broadcast. The task builds an inverted index of its candidates.
For each query, it scatter-adds the weighted postings of the non-zero terms into a dense score array and selects
the top k with `np.partition`. The per-block results are then merged for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rowtide.llm.arrays import list_sizes, sizes_to_offsets, group_indices, run_offsets
from rowtide.llm.tasks import configure_workers
from rowtide.store.scratch import materialize_with_metrics

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 16_384
_MAX_TASKS = 100_000

# Vectors with squared norms below this limit cannot overflow a 64-bit inner product.
_MAX_SQUARED_LENGTH = 9.2e18


def quantized_terms(vector: Column | str, scale: float) -> Column:
    """Quantize a float vector to a sparse array of (term, weight), keeping indices where floor(scale * x) is not 0.

    Returns null if the vector is null, has a null or non-finite component, or has a norm too large for 64-bit scores.
    """
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, value: acc + value * value)
    terms = transform(
        scaled,
        lambda value, index: struct(index.alias("term"), floor(value).alias("weight")),
    )
    return when(
        squared_norm < _MAX_SQUARED_LENGTH,
        F.filter(terms, lambda entry: entry["weight"] != 0),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to k candidates per query, by descending inner product.

    Both inputs need `vec_id` and `terms`, an array of integer (term, weight). Ranks start at 1, and ties go to the
    smaller id. Missing terms have weight 0, so dimensions may differ. Zero and negative scores are ranked normally.
    Rows with a null id or null terms are dropped. Rows are deduplicated by id, keeping the maximum `terms` value.
    With `exclude_self`, each query skips the candidate with the same id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k, exclude_self
        )

    configure_workers(queries.sparkSession)
    queries, n_query_blocks = _in_blocks(queries, queries_per_block, "query_block")
    candidates, n_candidate_blocks = _in_blocks(
        candidates, candidates_per_block, "candidate_block"
    )
    queries = queries.withColumn(
        "candidate_block", explode(sequence(lit(0), lit(n_candidate_blocks - 1)))
    )
    candidates = candidates.withColumn(
        "query_block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
    )
    # Block pairs are compute-heavy for their data size, so derive the task count from the number of pairs.
    block_keys = ["query_block", "candidate_block"]
    n_tasks = min(n_query_blocks * n_candidate_blocks, _MAX_TASKS)
    queries, candidates = (
        df.repartition(n_tasks, *block_keys).groupBy(*block_keys)
        for df in (queries, candidates)
    )
    block_top_k = queries.cogroup(candidates).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _in_blocks(
    vectors: DataFrame, rows_per_block: int, name: str
) -> tuple[DataFrame, int]:
    valid_vectors = vectors.select(col("vec_id").cast("long"), "terms").filter(
        "vec_id IS NOT NULL"
    )
    valid_vectors = (
        valid_vectors.groupBy("vec_id").agg(F.max("terms").alias("terms")).dropna()
    )
    valid_vectors, metrics = materialize_with_metrics(valid_vectors, count=F.count("*"))
    n_blocks = max(1, math.ceil(metrics["count"] / rows_per_block))
    return (
        valid_vectors.withColumn(
            name, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    terms, weights, sizes = _entries(queries)
    offsets = sizes_to_offsets(sizes)
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(queries["vec_id"].to_numpy(), offsets, offsets[1:]):
        scores = np.zeros(len(candidate_ids), np.int64)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in postings:
                rows, candidate_weights = postings[term]
                np.add.at(scores, rows, weight * candidate_weights)
        top_indices = _top_k_indices(scores, k + exclude_self)
        if exclude_self:
            top_indices = top_indices[candidate_ids[top_indices] != query_id]
        results.append(
            np.stack(
                (
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                )
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms and weights of all vectors, and the number of entries per vector."""
    term_lists = vectors["terms"].combine_chunks()
    terms, weights = (
        field.fill_null(0).to_numpy().astype(np.int64)
        for field in term_lists.flatten().flatten()
    )
    return terms, weights, list_sizes(term_lists)


def _build_inverted_index(
    candidates: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list as (row indices, weights)."""
    terms, weights, sizes = _entries(candidates)
    order = np.argsort(terms, kind="stable")
    terms, weights, rows = terms[order], weights[order], group_indices(sizes)[order]
    offsets = run_offsets(terms)
    return {
        int(terms[start]): (rows[start:end], weights[start:end])
        for start, end in zip(offsets, offsets[1:])
    }


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= count:
        return np.arange(len(scores))
    threshold = np.partition(scores, -count)[-count]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        (
            above_threshold,
            np.flatnonzero(scores == threshold)[: count - len(above_threshold)],
        )
    )
