"""Benchmark contamination detection, using Wu-Manber multi-pattern search for each item's word windows (n-grams)."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    sort_array,
)

from rowtide.llm.arrays import (
    list_array,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
)
from rowtide.llm.documents import document_key, to_keyed_rows
from rowtide.llm.task_files import created, opened
from rowtide.llm.tasks import map_partitions, make_text_udf
from rowtide.llm.words import NOT_ALPHANUMERIC, Words
from rowtide.llm.wu_manber import WuManber
from rowtide.operators.joins import union_all
from rowtide.store.scratch import materialize, new_scratch_path

WINDOW_WORDS = 10

# Maximum bytes of text per benchmark shard. A shard's lookup tables take about 15 times as much space.
SHARD_BYTES = 8 << 20
# Average partition size as a fraction of the shard size, so few tasks overflow into a second shard.
_SHARD_FILL_RATIO = 0.9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, hit_words, item_ids) for each document, given a `benchmark` of (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the entire item if it is shorter. `hit_words` lists the zero-based positions of
    the words covered by any matching window, and `item_ids` lists the matching items' ids as sorted strings.

    Null and empty texts have no words in either input. Items with a null id contribute to `hit_words` but not to
    `item_ids`. Rows are deduplicated by id and text. The corpus is scanned once per benchmark shard and never shuffled.
    """
    return _scan_documents(documents, benchmark, window_words, shard_bytes).select(
        "key.doc_id", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows that contain a benchmark window, keeping all columns. Also applies to duplicate rows and null ids."""
    contaminated = _scan_documents(
        documents, benchmark, window_words, shard_bytes
    ).filter("size(hit_words) > 0")
    return (
        to_keyed_rows(documents)
        .join(materialize(contaminated.select("key")), "key", "left_anti")
        .select("row.*")
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    def merge_arrays(col_name: str):
        return sort_array(
            array_distinct(array_compact(flatten(collect_set(col_name))))
        ).alias(col_name)

    scans = union_all(
        _scan(documents, shard)
        for shard in _write_shards(benchmark, window_words, shard_bytes)
    )
    return scans.groupBy("key", "n_words").agg(
        merge_arrays("hit_words"), merge_arrays("item_ids")
    )


def _scan(documents: DataFrame, stored_shard: _StoredShard) -> DataFrame:
    def search_windows(texts: pa.LargeBinaryArray) -> pa.Array:
        return stored_shard.shard.search(texts)

    search_udf = make_text_udf(
        search_windows,
        "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>",
    )
    return documents.select(document_key(), search_udf("text").alias("found")).select(
        "key", "found.*"
    )


def _write_shards(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> list[_StoredShard]:
    """Write at least one shard to the checkpoint directory. Executors build them; the driver collects only paths."""
    folder = new_scratch_path(benchmark.sparkSession)

    def write_shard(shard: _Shard) -> str:
        with created(location := f"{folder}/{uuid4().hex}") as stream:
            stream.write(pickle.dumps(shard))
        return location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _build_shards(batches, window_words, shard_bytes):
            yield pa.record_batch({"location": [write_shard(shard)]})

    items = benchmark.filter("text != ''").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    repartitioned = items.repartition(
        int(n_bytes / (_SHARD_FILL_RATIO * shard_bytes)) + 1
    )
    locations = [
        row.location
        for row in map_partitions(
            repartitioned, write_partition, "location string"
        ).collect()
    ]
    return [
        _StoredShard(location)
        for location in locations or [write_shard(_Shard([], [], window_words))]
    ]


def _build_shards(
    batches: Iterator[pa.RecordBatch], window_words: int, shard_bytes: int
) -> Iterator[_Shard]:
    """Group items into shards of at most `shard_bytes` of text. An oversized item gets its own shard."""
    ids, texts, size = [], [], 0
    for item_id, text in (
        item for batch in batches for item in zip(*batch.to_pydict().values())
    ):
        if texts and size + len(text) > shard_bytes:
            yield _Shard(ids, texts, window_words)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield _Shard(ids, texts, window_words)


class _StoredShard:
    """A lazily loaded shard file. Each scan task reads it once and holds no other shard in memory."""

    def __init__(self, location: str):
        self._location = location

    @cached_property
    def shard(self) -> _Shard:
        with opened(self._location) as stream:
            return pickle.loads(stream.read_buffer())


class _WindowIndex:
    """An inverted index from distinct windows of a single length to the benchmark items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        distinct_windows, window_indices = np.unique(
            windows, axis=0, return_inverse=True
        )
        window_indices, self._items = np.unique(
            np.stack((window_indices.ravel(), item_indices)), axis=1
        )
        self._item_offsets = sizes_to_offsets(np.bincount(window_indices))
        self.matcher = WuManber(distinct_windows)

    def items_in(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        """Map (text, window) matches to (text, item) index pairs, returned as an array of shape (2, n)."""
        text_indices, window_indices = np.unique(
            np.stack((text_indices, window_indices)), axis=1
        )
        starts = self._item_offsets[window_indices]
        sizes = self._item_offsets[window_indices + 1] - starts
        return np.stack(
            (np.repeat(text_indices, sizes), self._items[concat_ranges(starts, sizes)])
        )


class _Shard:
    """Indexed benchmark items. Each window length has its own index, so short items don't slow down the rest."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ):
        words = Words.of(pa.array(texts, pa.large_binary()), NOT_ALPHANUMERIC)
        self._item_ids = pa.array(item_ids, pa.string())
        self._vocabulary = words.as_array().unique()
        self._by_length = {}
        symbols = self._symbols(words)
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            windows = symbols[
                concat_ranges(words.bounds[item_indices], window_counts)[:, None]
                + np.arange(length)
            ]
            self._by_length[length] = _WindowIndex(
                windows, item_indices[group_indices(window_counts)]
            )

    def search(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        symbols = self._symbols(words)
        is_hit = np.zeros(len(symbols), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for length, inverted_index in self._by_length.items():
            starts, window_indices = inverted_index.matcher.search(symbols)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_one_text = starts + length <= words.bounds[text_indices + 1]
            is_hit[starts[in_one_text, None] + np.arange(length)] = True
            text_item_pairs.append(
                inverted_index.items_in(
                    text_indices[in_one_text], window_indices[in_one_text]
                )
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.bounds)
        positions = (hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets))).astype(
            np.int32
        )
        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs, axis=1), axis=1
        )
        item_ids = list_array(
            self._item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )
        return pa.StructArray.from_arrays(
            [words.counts, list_array(positions, hit_offsets), item_ids],
            ["n_words", "hit_words", "item_ids"],
        )

    def _symbols(self, words: Words) -> np.ndarray:
        """Map each word to its index in the shard's vocabulary. Out-of-vocabulary words share one extra index."""
        return (
            pc.index_in(words.as_array(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
