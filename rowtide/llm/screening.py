"""Separates coincidental phrase matches from those that may belong to a repeated passage, without the full texts.

The larger the corpus, the more of a document's short phrases have occurred before. Matches are screened using
*sketches*, which store one byte of each word's hash. Equal words have equal bytes, so sketches can only overestimate
similarity and produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowtide.llm.arrays import sizes_to_offsets
from rowtide.llm.chaining import GAP_COST
from rowtide.llm.packs import assign_buckets, group_offsets, make_pack_batch
from rowtide.llm.tasks import iter_text_batches
from rowtide.llm.words import Words

# The part of a bucket that holds the sketches of its documents.
SKETCHES_PART = 0

_ID_BYTES = 8
_COMPARISONS_PER_BATCH = 8192


def sketch_packs(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build one pack per (doc_id, text) row, containing the document id followed by its sketch."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            words = Words.of(texts)
            doc_ids = batch["doc_id"][rows].to_numpy()
            hash_bytes = words.hashes().astype(np.uint8).tobytes()
            spans = zip(doc_ids, pairwise(words.bounds.tolist()))
            packs = pa.array(
                [
                    doc_id.tobytes() + hash_bytes[start:end]
                    for doc_id, (start, end) in spans
                ],
                pa.binary(),
            )
            yield make_pack_batch(
                assign_buckets(doc_ids, buckets), SKETCHES_PART, packs
            )


class Sketches:
    """The document sketches of one bucket, used to look up `near` words of context on each side of a match."""

    def __init__(self, packs: Iterable[bytes], near: int):
        packs = set(packs)
        doc_ids = np.frombuffer(b"".join(pack[:_ID_BYTES] for pack in packs), np.int64)
        padding = bytes(near)
        padded = [padding + pack[_ID_BYTES:] for pack in packs]
        self._ids, first_indices, counts = np.unique(
            doc_ids, return_index=True, return_counts=True
        )
        self._ambiguous = self._ids[counts > 1]
        self._offsets = sizes_to_offsets(list(map(len, padded)))[first_indices]
        self._windows = sliding_window_view(
            np.frombuffer(b"".join(padded) + padding, np.uint8), near
        )
        self._near = near

    def is_ambiguous(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids shared by multiple texts. The result of `around` is meaningless for these ids."""
        return np.isin(doc_ids, self._ambiguous)

    def around(
        self, doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the sketch bytes before and after each span of words."""
        left_starts = self._offsets[np.searchsorted(self._ids, doc_ids)] + starts
        window_indices = np.stack(
            (left_starts, left_starts + lengths + self._near), axis=1
        )
        return self._windows[np.minimum(window_indices, len(self._windows) - 1)]


def any_per_document_pair(matches: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return, for each match, whether any match between the same two documents is flagged.

    The matches of each document pair must be contiguous.
    """
    bounds = group_offsets(matches, "doc_id", "source_id")
    return np.repeat(np.logical_or.reduceat(flags, bounds[:-1]), np.diff(bounds))


def may_chain(matches: np.ndarray) -> np.ndarray:
    """Return a mask of the matches whose length exceeds the gap cost to the next match position in the source.

    If a document pair has no such match, none of its matches can be chained. `matches` must be sorted by doc_id,
    source_id and source_start.
    """
    bounds = group_offsets(matches, "doc_id", "source_id", "source_start")
    next_matches = matches.take(np.repeat(bounds[1:], np.diff(bounds)), mode="clip")
    distances = next_matches["source_start"] - matches["source_start"]
    same_pair = (next_matches["doc_id"] == matches["doc_id"]) & (
        next_matches["source_id"] == matches["source_id"]
    )
    return (
        same_pair
        & (distances > 0)
        & (GAP_COST * (distances - matches["length"] - 1) < matches["length"])
    )


def lcs_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence along the last axis, which must have 32 or 64 elements.

    The algorithm is bit-parallel: each column of the dynamic programming table is one integer (Hyyrö, 2004).
    """
    *shape, width = left.shape
    left, right = left.reshape(-1, width), right.reshape(-1, width)
    columns = ~np.zeros(len(left), f"<u{width // 8}")
    for start in range(0, len(left), _COMPARISONS_PER_BATCH):
        left_batch, right_batch, column = (
            values[start : start + _COMPARISONS_PER_BATCH]
            for values in (left, right, columns)
        )
        for i in range(width):
            match_bits = column & np.packbits(
                left_batch == right_batch[:, i, None], bitorder="little"
            ).view(column.dtype)
            column[:] = column + match_bits | column - match_bits
    return np.bitwise_count(~columns).astype(np.int64).reshape(shape)
