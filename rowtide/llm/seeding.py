"""Pairs each occurrence of a seed with its first occurrence, and merges these *anchors* into exact matches.

There is one seed per word, so seeds are shuffled as `packs`. Seeds are partitioned into buckets by hash, and anchors
by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.arrays import run_offsets
from rowtide.llm.packs import (
    PACK_SCHEMA,
    repartition_by_bucket,
    partition_records,
    concat_packs,
    pack_records,
    make_records,
    sort_records,
    iter_pack_groups,
)
from rowtide.llm.tasks import map_partitions, iter_text_batches
from rowtide.llm.words import HASH_MULTIPLIER, Words, sequence_hashes
from rowtide.operators.joins import union_all
from rowtide.store.scratch import ScratchSpace

ANCHOR_DTYPE = np.dtype(
    [("doc_id", "i8"), ("source_id", "i8"), ("diagonal", "i4"), ("position", "i4")]
)
MATCH = np.dtype(
    [
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("start", "i4"),
        ("source_start", "i4"),
        ("length", "i4"),
    ]
)
# The part of a bucket that holds its anchors. Part 0 is reserved for document data that a task must read first.
ANCHORS_PART = 1

# Target bytes of text per bucket.
_BUCKET_BYTES = 8 << 20
# Bytes of text per batch, small enough for its arrays to stay in the CPU cache.
_BATCH_BYTES = 512 << 10

_SEED_DTYPE = np.dtype([("seed", "i8"), ("doc_id", "i8"), ("position", "i4")])
_OUTER, _INNER = range(2)


def bucket_count(spark: SparkSession, num_bytes: int) -> int:
    return max(spark.sparkContext.defaultParallelism, num_bytes // _BUCKET_BYTES + 1)


def build_anchor_packs(
    texts: DataFrame,
    window_sizes: dict[int, int],
    buckets: int,
    num_passes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build the anchors for (doc_id, start, text) rows, bucketed by document.

    An anchor's source is an earlier document or the same one. For each k in `window_sizes`, the seeds are the
    minimizers: the k-mers with the smallest hash among `window_sizes[k]` consecutive k-mers. Each of the
    `num_passes` passes shuffles only its share of the seeds, which reduces disk usage.
    """
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, -(-buckets // num_passes)
    )

    def run_pass(pass_idx: int) -> DataFrame:
        packs = map_partitions(
            texts,
            lambda batches: _build_seed_packs(
                _extract_seeds(batches, window_sizes, num_passes, pass_idx),
                num_partitions,
            ),
            PACK_SCHEMA,
        )
        return scratch.write(
            map_partitions(
                repartition_by_bucket(packs, num_partitions),
                partial(_find_anchors, buckets=buckets),
                PACK_SCHEMA,
            )
        )

    return union_all(map(run_pass, range(num_passes)))


def merge_anchors(anchors: np.ndarray, seed_words: int) -> np.ndarray:
    """Merge overlapping or adjacent anchors on the same diagonal. Each anchor covers at least `seed_words` words."""
    anchors = sort_records(anchors, *ANCHOR_DTYPE.names)
    doc_diff, source_diff, diagonal_diff, position_diff = (
        np.diff(anchors[name]) for name in ANCHOR_DTYPE.names
    )
    is_boundary = ((doc_diff | source_diff | diagonal_diff) != 0) | (
        position_diff > seed_words
    )
    first = anchors.compress(np.append(True, is_boundary))
    last = anchors.compress(np.append(is_boundary, True))
    starts = first["position"]
    ends = last["position"] + seed_words
    return make_records(
        MATCH,
        first["doc_id"],
        first["source_id"],
        starts,
        starts + first["diagonal"],
        ends - starts,
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    window_sizes: dict[int, int],
    num_passes: int,
    pass_idx: int,
) -> Iterator[bytes]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _BATCH_BYTES):
            words = Words.of(texts)
            word_hashes = words.hashes()
            remaining = words.remaining()
            word_doc_idx = words.owners()
            doc_ids = batch["doc_id"][rows].to_numpy()
            shifts = batch["start"][rows].to_numpy() - words.bounds[:-1]
            for k, window_size in window_sizes.items():
                hashes = sequence_hashes(word_hashes, k) * HASH_MULTIPLIER | np.uint64(
                    1
                )
                in_pass = (
                    hashes.astype(np.uint32) >> 16
                ) * num_passes >> 16 == pass_idx
                seed_idx = np.flatnonzero(
                    _is_minimizer(hashes, window_size, remaining >= k + window_size - 1)
                    & in_pass
                )
                doc_idx = word_doc_idx[seed_idx]
                yield make_records(
                    _SEED_DTYPE,
                    hashes[seed_idx].view(np.int64),
                    doc_ids[doc_idx],
                    seed_idx + shifts[doc_idx],
                ).tobytes()


def _is_minimizer(
    hashes: np.ndarray, window_size: int, is_valid_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the hashes that are the minimum of a window with a valid start. Hashes must be positive."""
    if window_size == 1:
        return is_valid_start
    steps = [
        min(1 << power, window_size - (1 << power))
        for power in range((window_size - 1).bit_length())
    ]
    minima = hashes.copy()
    for step in steps:
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
    minima *= is_valid_start
    for step in steps:
        minima[step:] = np.maximum(minima[step:], minima[:-step])
    return hashes == minima


def _build_seed_packs(
    occurrences: Iterator[bytes], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket seed occurrences by hash and pack them into outer and inner parts.

    An occurrence is *inner* if it is neither the first nor the last of its seed within its chunk.
    """
    for chunk in concat_packs(occurrences):
        seeds = np.frombuffer(chunk, _SEED_DTYPE)
        order, may_repeat = _argsort_by_high_bits(seeds["seed"])
        seeds, repeat_idx, is_inner = (
            seeds.take(order),
            np.flatnonzero(may_repeat),
            np.zeros(len(seeds), bool),
        )
        if len(repeat_idx):
            repeat_idx = repeat_idx[
                np.argsort(seeds["seed"][repeat_idx], kind="stable")
            ]
            repeats = seeds.take(repeat_idx)
            is_inner[repeat_idx] = ~(
                _is_boundary_occurrence(repeats, np.minimum)
                | _is_boundary_occurrence(repeats, np.maximum)
            )
        for part, part_seeds in (
            (_OUTER, seeds.compress(~is_inner)),
            (_INNER, seeds.compress(is_inner)),
        ):
            yield pack_records(
                part_seeds,
                ((part_seeds["seed"] >> 32) + (1 << 31)) * buckets >> 32,
                part,
            )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pair each later occurrence of a shared seed with its first occurrence.

    Only a bucket's outer occurrences are held in memory at once. Inner ones are streamed, however frequent a seed is.
    """
    for part, packs in iter_pack_groups(batches):
        for chunk in concat_packs(packs) if part == _INNER else [b"".join(packs)]:
            seeds = np.frombuffer(chunk, _SEED_DTYPE)
            if part == _OUTER:
                seeds = _filter_shared_seeds(seeds)
                first_occurrences = seeds.compress(
                    _is_boundary_occurrence(seeds, np.minimum)
                )
            if len(first_occurrences):
                sources = first_occurrences.take(
                    np.searchsorted(first_occurrences["seed"], seeds["seed"]),
                    mode="clip",
                )
                diagonals = sources["position"] - seeds["position"]
                anchors = make_records(
                    ANCHOR_DTYPE,
                    seeds["doc_id"],
                    sources["doc_id"],
                    diagonals,
                    seeds["position"],
                )
                anchors = anchors.compress(
                    (sources["seed"] == seeds["seed"]) & (sources != seeds)
                )
                yield partition_records(
                    anchors, anchors["doc_id"], buckets, ANCHORS_PART
                )


def _filter_shared_seeds(seeds: np.ndarray) -> np.ndarray:
    """Return the occurrences of seeds that appear in multiple documents, sorted by seed."""
    order, may_repeat = _argsort_by_high_bits(seeds["seed"])
    seeds = seeds.take(order[may_repeat])
    seeds = seeds.take(np.argsort(seeds["seed"], kind="stable"))
    bounds = run_offsets(seeds["seed"])
    doc_ids = seeds["doc_id"]
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return seeds.compress(np.repeat(is_shared, np.diff(bounds)))


def _argsort_by_high_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by their high bits, and a mask of sorted entries that tie with a neighbour.

    The index is stored in the low bits, since sorting values is several times faster than an argsort.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes & -1 << index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    same_prefix = (keys[1:] ^ keys[:-1]) >> index_bits == 0
    keys &= (1 << index_bits) - 1
    return keys, np.append(same_prefix, False) | np.append(False, same_prefix)


def _is_boundary_occurrence(seeds: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Return a mask of each seed's first (`np.minimum`) or last (`np.maximum`) occurrence by document and position.

    `seeds` must be sorted by seed.
    """
    bounds = run_offsets(seeds["seed"])

    def is_group_extremum(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            reducer.reduceat(values, bounds[:-1]), np.diff(bounds)
        )

    sentinel = np.iinfo(np.int32).max if reducer is np.minimum else -1
    return is_group_extremum(
        np.where(is_group_extremum(seeds["doc_id"]), seeds["position"], sentinel)
    )
