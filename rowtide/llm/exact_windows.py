"""Finds exact repeats that can be missed when short seeds are paired only with their first occurrences.

All documents in a bucket are processed at once by mapping word positions to global positions, with a large gap
between documents.
"""

from __future__ import annotations

import numpy as np

from rowtide.llm.arrays import group_indices, concat_ranges, run_offsets
from rowtide.llm.packs import group_offsets, make_records, sort_records
from rowtide.llm.seeding import MATCH

SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
REPEAT_DTYPE = np.dtype(
    [
        *SPAN_DTYPE.descr,
        ("source_id", "i8"),
        ("source_start", "i4"),
        ("source_end", "i4"),
    ]
)

_POSITION_BITS = 32

Spans = tuple[np.ndarray, np.ndarray]


def find_candidate_spans(
    matches: np.ndarray, seed_words: int, min_words: int
) -> np.ndarray:
    """Return all spans that may contain a repeated window of `min_words` words not covered by any single match.

    This includes windows that cross the boundary of a long match. Every seed in such a window has an anchor. At the
    window's first occurrence, either the same is true or one of its seeds is also a first occurrence, so the context
    around each source is a candidate too.
    """
    doc_ids = np.unique(matches["doc_id"])
    starts = _to_global_positions(doc_ids, matches, "start")
    ends = starts + matches["length"]
    covered = _window_starts(*_merge_spans(starts, ends), min_words)
    resolved = _window_starts(starts, ends, min_words)
    unresolved_starts, unresolved_ends = _subtract_spans(covered, resolved)
    candidate_starts, candidate_ends = _merge_spans(
        unresolved_starts, unresolved_ends + min_words - 1
    )

    first_overlaps = np.searchsorted(candidate_ends, starts, "right")
    counts = np.searchsorted(candidate_starts, ends) - first_overlaps
    match_idx = group_indices(counts)
    span_idx = concat_ranges(first_overlaps, counts)
    margin = min_words - seed_words
    shifts = matches["source_start"][match_idx] - starts[match_idx]
    source_starts = np.maximum(
        np.maximum(candidate_starts[span_idx], starts[match_idx] - margin) + shifts, 0
    )
    source_ends = (
        np.minimum(candidate_ends[span_idx], ends[match_idx] + margin) + shifts
    )
    source_spans = make_records(
        SPAN_DTYPE, matches["source_id"][match_idx], source_starts, source_ends
    )
    source_spans = source_spans.compress(source_ends - source_starts >= min_words)

    spans = np.concatenate(
        (_to_document_spans(doc_ids, candidate_starts, candidate_ends), source_spans)
    )
    span_doc_ids = np.unique(spans["doc_id"])
    return _to_document_spans(
        span_doc_ids,
        *_merge_spans(
            _to_global_positions(span_doc_ids, spans, "start"),
            _to_global_positions(span_doc_ids, spans, "end"),
        ),
    )


def find_repeats(
    anchors: np.ndarray, passages: np.ndarray, min_words: int
) -> np.ndarray:
    """Return runs of consecutive windows with the same earlier source, given one anchor per window.

    A window is excluded if one of the `passages` covers all of its occurrences in its document.
    """
    anchors = anchors.compress(anchors["doc_id"] != anchors["source_id"])
    ids = (anchors["doc_id"], anchors["source_id"])
    starts = anchors["position"]
    windows = make_records(MATCH, *ids, starts, starts + anchors["diagonal"], min_words)
    windows = sort_records(
        _drop_covered_windows(passages, windows), "doc_id", "source_id", "start"
    )
    breaks = run_offsets(windows["start"] - np.arange(len(windows)))
    bounds = np.union1d(group_offsets(windows, "doc_id", "source_id"), breaks)
    first = windows.take(bounds[:-1])
    last = windows.take(bounds[1:] - 1)
    source_starts = np.minimum.reduceat(windows["source_start"], bounds[:-1])
    source_ends = np.maximum.reduceat(windows["source_start"], bounds[:-1]) + min_words
    span = first["doc_id"], first["start"], last["start"] + min_words
    return make_records(
        REPEAT_DTYPE, *span, first["source_id"], source_starts, source_ends
    )


def _drop_covered_windows(passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    windows = sort_records(windows, "doc_id", "source_id", "source_start", "start")
    bounds = group_offsets(windows, "doc_id", "source_id", "source_start")
    doc_ids = np.union1d(windows["doc_id"], passages["doc_id"])
    passages = sort_records(passages, "doc_id", "start")
    starts = _to_global_positions(doc_ids, windows, "start")
    running_max_ends = np.append(
        0, np.maximum.accumulate(_to_global_positions(doc_ids, passages, "end"))
    )
    covered_ends = running_max_ends[
        np.searchsorted(
            _to_global_positions(doc_ids, passages, "start"),
            starts[bounds[:-1]],
            "right",
        )
    ]
    return windows.compress(
        np.repeat(
            (starts + windows["length"])[bounds[1:] - 1] > covered_ends, np.diff(bounds)
        )
    )


def _to_global_positions(
    doc_ids: np.ndarray, records: np.ndarray, position_field: str
) -> np.ndarray:
    return (np.searchsorted(doc_ids, records["doc_id"]) << _POSITION_BITS) + records[
        position_field
    ]


def _to_document_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    doc_idx = starts >> _POSITION_BITS
    return make_records(
        SPAN_DTYPE,
        doc_ids[doc_idx],
        starts - (doc_idx << _POSITION_BITS),
        ends - (doc_idx << _POSITION_BITS),
    )


def _window_starts(starts: np.ndarray, ends: np.ndarray, window_size: int) -> Spans:
    """Return the ranges of start positions for windows that fit within a single span."""
    is_long_enough = ends - starts >= window_size
    return _merge_spans(starts[is_long_enough], ends[is_long_enough] - window_size + 1)


def _subtract_spans(spans: Spans, inner_spans: Spans) -> Spans:
    """Subtract `inner_spans` from the `spans` that contain them. The spans within each input must be disjoint."""
    starts, ends = np.sort(np.concatenate((*spans, *inner_spans))).reshape(-1, 2).T
    return starts[starts < ends], ends[starts < ends]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
