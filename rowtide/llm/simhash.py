"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The index has one posting list per
(position, byte value). Pairs that co-occur in at least 8 - d lists become candidates, and their Hamming distance
is then verified.

With only 2,048 posting lists for the whole corpus this would be quadratic, so the index is sharded first. At least
half of the bytes that a close pair shares fall in one half of the fingerprint. Each combination of that many positions
within a half is a *band* (the `route` column), and fingerprints that match on a band form a *cell* (an LSH bucket).
Every close pair shares at least one cell, where matches are counted over the remaining positions.

Near duplicates of one text skew a few cells. The remaining bits of an oversized cell are partitioned into d + 1
blocks, at least one of which must match for a close pair. This repeats until the cells are small. Cells are then
split into tiles, which bounds the work per fingerprint and the group size in any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from rowtide.llm.arrays import (
    list_sizes,
    sizes_to_offsets,
    group_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from rowtide.llm.documents import document_key, to_keyed_rows
from rowtide.llm.tasks import map_partitions, make_text_udf
from rowtide.llm.words import Words
from rowtide.operators.components import connected_components
from rowtide.operators.joins import salted_join, union_all
from rowtide.store.scratch import materialize, materialize_with_max_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Cells are hash-partitioned into slices of about this many fingerprints. A tile is a pair of slices.
SLICE_SIZE = 512
# A cell that would need more slices than this is first split on additional bits.
_MAX_SLICES = 16
# Tiles are batched together up to this many potential pairs.
_PAIRS_PER_BATCH = 1 << 20

# Members of a cell have the same `bits` under its `mask`, which includes the band mask (`route`).
_CELL_KEYS = ["route", "mask", "bits"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than `shingle_words` counts as
    one shingle. Null texts and texts without words have fingerprint zero.
    """

    def simhash(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            _majority_bits(*_shingle_hashes(Words.of(texts), shingle_words))
        )

    return make_text_udf(simhash, "long")(text)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every input row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id in the
    connected component. Rows with a null id are clustered too; `component_id` is null if all its ids are null.
    """
    fingerprints = materialize(
        documents.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct, max_duplicates = _distinct_fingerprints(fingerprints)
    components = materialize(_with_component(distinct, max_distance, slice_size))
    representatives, max_component_size = materialize_with_max_count(
        _component_representatives(components)
    )
    labeled = salted_join(
        components.select("fingerprint", "component"),
        representatives.select("component", col("key.doc_id").alias("component_id")),
        ["component"],
        ["fingerprint"],
        counts=representatives,
        busiest=max_component_size,
    )
    members = salted_join(
        fingerprints,
        labeled,
        ["fingerprint"],
        ["key"],
        counts=distinct,
        busiest=max_duplicates,
    )
    return members.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster, preserving all columns.

    All texts without words form one cluster. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints = documents.select(
        document_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    distinct, _ = _distinct_fingerprints(fingerprints)
    representatives = _component_representatives(
        _with_component(distinct, max_distance, slice_size)
    )
    return (
        to_keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that give the same connected components as all close pairs.

    Each tile emits at most one edge per member, so a dense cluster of near duplicates never expands to all its pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6, so that close fingerprints share two bytes"
        )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = list_sizes(batch["members"])
            for row_slice in batch_slices(sizes**2 // 2, _PAIRS_PER_BATCH):
                members = batch["members"][row_slice].flatten().to_numpy()
                tile_ids = group_indices(sizes[row_slice])
                masks = batch["route"][row_slice].to_numpy()[tile_ids]
                roots = _find_component_roots(
                    len(members),
                    *_find_close_pairs(members, tile_ids, masks, max_distance),
                )
                non_root = roots != np.arange(len(members))
                yield pa.record_batch(
                    {"a": members[roots[non_root]], "b": members[non_root]}
                )

    tiles = _build_tiles(
        _assign_cells(fingerprints, max_distance, _MAX_SLICES * slice_size), slice_size
    )
    return map_partitions(tiles, find_tile_edges, "a long, b long").distinct()


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, counts)] - 1
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(first_words),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    result = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[non_empty]
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), starts).astype(
            np.int64
        )
        result[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def _distinct_fingerprints(fingerprints: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate fingerprints, keeping the `first` document and `count` of each. Also return the maximum count."""
    first_doc = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    return materialize_with_max_count(
        fingerprints.groupBy("fingerprint").agg(first_doc, count("*").alias("count"))
    )


def _with_component(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    edges = materialize(find_spanning_edges(fingerprints, max_distance, slice_size))
    components = connected_components(edges).toDF("fingerprint", "component")
    return fingerprints.join(components, "fingerprint", "left").select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )


def _component_representatives(components: DataFrame) -> DataFrame:
    """Return the `key` of the first document and the fingerprint `count` for each component."""
    return components.groupBy("component").agg(
        F.min("first")["key"].alias("key"), count("*").alias("count")
    )


def _band_masks(shared_bytes: int) -> list[int]:
    """Return byte masks such that two fingerprints sharing `shared_bytes` bytes match under at least one."""
    return [
        int.from_bytes(
            bytes(255 * (position in band) for position in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for band in combinations(half, (shared_bytes + 1) // 2)
    ]


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Return a row per fingerprint and non-singleton cell, with the cell's `count` (at most `max_size`)."""
    band_mask = explode(lit(_band_masks(8 - max_distance)).cast("array<long>")).alias(
        "route"
    )
    members = fingerprints.select("fingerprint", band_mask).withColumn(
        "mask", col("route")
    )
    levels = []
    is_oversized = col("count") > max_size
    while True:
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        cell_counts = members.groupBy(*_CELL_KEYS).count().filter("count > 1")
        cells, max_count = materialize_with_max_count(
            cell_counts.withColumn(
                "finer", when(is_oversized, _refine_masks(max_distance + 1))
            )
        )
        joined = salted_join(
            members,
            cells,
            _CELL_KEYS,
            ["fingerprint"],
            "inner",
            counts=cells,
            busiest=max_count,
        )
        levels.append(joined.filter(~is_oversized).drop("finer"))
        if max_count <= max_size:
            return union_all(levels)
        members = materialize(
            joined.select(
                "fingerprint", "route", explode("finer").alias("mask")
            ).distinct()
        )


def _refine_masks(n_blocks: int) -> Column:
    """Partition the bits outside `mask` into `n_blocks` blocks and return `mask` extended with each block."""
    free_bits = "filter(sequence(0, 63), place -> getbit(mask, place) = 0)"
    block_bits = f"filter({free_bits}, (place, number) -> number % {n_blocks} = part)"
    extended_mask = (
        f"aggregate({block_bits}, mask, (bits, place) -> bits | shiftleft(1L, place))"
    )
    return expr(f"transform(sequence(0, {n_blocks - 1}), part -> {extended_mask})")


def _build_tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Group fingerprints into small (route, members) tiles so that every pair in a cell shares at least one tile."""
    n_slices = ceil(col("count") / slice_size)
    replicated = members.select(
        "*",
        pmod(F.hash("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    # Pairs within a slice appear in all its tiles, so it only needs its own tile if it is the cell's only slice.
    replicated = replicated.filter((col("own") != col("other")) | (n_slices == 1))
    tiles = replicated.groupBy(
        *_CELL_KEYS, least("own", "other"), greatest("own", "other")
    )
    return tiles.agg(sort_array(collect_list("fingerprint")).alias("members")).select(
        "route", "members"
    )


def _find_close_pairs(
    members: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs within each tile that pass the count filter and the Hamming distance check."""
    in_band = masks.view(np.uint8).reshape(-1, 8) != 0
    postings, positions = np.nonzero(~in_band)
    terms = (tile_ids[postings] * 8 + positions) * 256 + members.view(np.uint8).reshape(
        -1, 8
    )[postings, positions]
    order = np.argsort(terms, kind="stable")
    postings = postings[order]
    list_offsets = run_offsets(terms[order])

    next_indices = np.arange(1, len(postings) + 1)
    pair_counts = np.repeat(list_offsets[1:], np.diff(list_offsets)) - next_indices
    pair_keys = (
        np.repeat(postings, pair_counts) * len(members)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(
        pairs[in_band[0].sum() + match_counts >= 8 - max_distance], len(members)
    )
    is_close = (
        np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_close], right[is_close]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
