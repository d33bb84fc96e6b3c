"""Word-level seed-and-extend alignment: bridge the gaps in a chain of exact matches, then extend both ends."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

from rowtide.llm.chaining import Match

# Matches separated by more than this many words belong to different passages.
MAX_GAP_WORDS = 500
# Number of matched words counted on each side of a gap when computing its local identity.
CONTEXT_WORDS = 12
# Floating-point tolerance, so a passage exactly at the identity threshold is not rejected.
_EPSILON = 1e-9


class Alignment(NamedTuple):
    """A pair of word ranges that differ by `edits` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def holds(self, other: Alignment | Match) -> bool:
        in_source = (
            self.source_start <= other.source_start
            and other.source_end <= self.source_end
        )
        return in_source and self.start <= other.start and other.end <= self.end

    def overlaps(self, other: Alignment) -> bool:
        in_source = (
            self.source_start < other.source_end
            and other.source_start < self.source_end
        )
        return in_source and self.start < other.end and other.start < self.end


class TruncationFlags(NamedTuple):
    """Whether the text excerpt and the source excerpt are truncated in a given direction."""

    cut: bool = False
    source_cut: bool = False


class ExcerptTooShortError(Exception):
    """Raised when an alignment reaches the boundary of a truncated excerpt and needs more text to find its end."""


class _Extension(NamedTuple):
    """The word counts added at one end of an alignment. `gain` is the score: allowed edits minus actual edits."""

    gain: float
    words: int
    source_words: int
    edits: int


def allowed_edits(n_words: int, min_identity: float) -> int:
    return int(n_words * (1 - min_identity) + _EPSILON)


def align(
    words: Sequence,
    source: Sequence,
    chain: list[Match],
    min_identity: float,
    min_words: int = 0,
    before: TruncationFlags = TruncationFlags(),
    after: TruncationFlags = TruncationFlags(),
) -> Iterator[Alignment]:
    """Yield alignments around the chain's verified matches that satisfy `min_identity` and `min_words`.

    Each end uses its highest-gain extension, or a longer one if that is needed to reach `min_words`.
    """
    x_drop = allowed_edits(min_words, min_identity)
    previous = None
    for segment in _bridge_gaps(words, source, chain, min_identity):
        if previous and previous.holds(segment):
            continue
        backward = _find_extensions(
            words,
            source,
            segment.start - 1,
            segment.source_start - 1,
            -1,
            before,
            min_identity,
            x_drop,
        )
        forward = _find_extensions(
            words,
            source,
            segment.end,
            segment.source_end,
            1,
            after,
            min_identity,
            x_drop,
        )
        for left, right in sorted(
            product(backward, forward), key=lambda pair: -pair[0].gain - pair[1].gain
        ):
            extended = Alignment(
                segment.start - left.words,
                segment.end + right.words,
                segment.source_start - left.source_words,
                segment.source_end + right.source_words,
                left.edits + segment.edits + right.edits,
            )
            if (
                extended.end - extended.start >= min_words
                and extended.identity + _EPSILON >= min_identity
            ):
                yield (previous := extended)
                break


def can_extend(
    words: Sequence,
    source: Sequence,
    match: Match,
    min_identity: float,
    min_words: int,
    near: int,
) -> bool:
    """Prefilter a single match by the `near` words on each side. Return False only if `align` would find nothing."""
    common_counts = []
    for start, source_start in (
        (match.start - near, match.source_start - near),
        (match.end, match.source_end),
    ):
        source_words = set(source[max(0, source_start) : source_start + near])
        common_counts.append(
            sum(map(source_words.__contains__, words[max(0, start) : start + near]))
        )
    return has_enough_common_words(
        match.length, *common_counts, min_identity, min_words, near
    )


def has_enough_common_words(
    length, n_before, n_after, min_identity: float, min_words: int, near: int
):
    """Check whether a match has enough common words around it to be extended.

    `n_before` and `n_after` are upper bounds on how many of the `near` words on each side can match, and may be
    arrays. If they are too low, extension terminates within those words and the alignment is too short.
    """
    x_drop = allowed_edits(min_words, min_identity)
    min_common = near - allowed_edits(near, min_identity) - x_drop - 1
    return (
        (n_before >= min_common)
        | (n_after >= min_common)
        | (length + n_before + n_after >= min_words - x_drop)
    )


def make_prune_predicate(
    words: Sequence,
    source: Sequence,
    min_identity: float,
    min_words: int,
    before: TruncationFlags,
    after: TruncationFlags,
) -> Callable[[int, int, int], bool]:
    """Build a cheap predicate on a single match's fields that is true only if `align` would finish with no results.

    A match is pruned if the run of equal words around it is too short and the texts share no words within extension
    range of either end. This matters for text that repeats one word, which has such a match at every position.
    """
    lookahead = (
        int((allowed_edits(min_words, min_identity) + 1) / max(min_identity, _EPSILON))
        + 2
    )
    min_start = lookahead * before.cut
    source_min_start = lookahead * before.source_cut
    max_end = len(words) - lookahead * after.cut
    source_max_end = len(source) - lookahead * after.source_cut

    def should_prune(start: int, source_start: int, length: int) -> bool:
        end, shift = start + length, source_start - start
        first = max(0, -shift)
        last = min(len(words), len(source) - shift, start + min_words)
        while end < last and words[end] == source[end + shift]:
            end += 1
        while (
            first < start <= last
            and end - start < min_words
            and words[start - 1] == source[start + shift - 1]
        ):
            start -= 1
        source_start = start + shift
        source_end = end + shift
        context_start = max(0, start - lookahead)
        source_context_start = max(0, source_start - lookahead)
        return (
            end - start < min_words
            and min_start <= start <= end <= max_end
            and source_min_start <= source_start <= source_end <= source_max_end
            and set(words[end : end + lookahead]).isdisjoint(
                source[source_end : source_end + lookahead]
            )
            and set(words[context_start:start]).isdisjoint(
                source[source_context_start:source_start]
            )
        )

    return should_prune


def drop_shifted_alignments(
    words: Sequence, source: Sequence, alignments: list[Alignment], min_words: int
) -> Iterator[Alignment]:
    """Drop inexact alignments that are just shifted copies of an exact one, which can occur in repetitive text.

    An alignment is dropped only if exact windows of `min_words` cover all the words it shares with the source, so
    no duplicated word is missed.
    """
    last_exact, covered = None, None
    for alignment in alignments:
        if alignment.edits and last_exact and last_exact.overlaps(alignment):
            covered = covered or _shared_window_positions(words, source, min_words)
            uncovered_words = {
                words[pos]
                for pos in range(alignment.start, alignment.end)
                if pos not in covered
            }
            if uncovered_words.isdisjoint(
                source[alignment.source_start : alignment.source_end]
            ):
                last_exact = alignment
                continue
        last_exact = None if alignment.edits else alignment
        yield alignment


def _shared_window_positions(
    words: Sequence, source: Sequence, length: int
) -> set[int]:
    source_hashes = {
        hash(tuple(source[start : start + length]))
        for start in range(len(source) - length + 1)
    }
    starts = (
        start
        for start in range(len(words) - length + 1)
        if hash(tuple(words[start : start + length])) in source_hashes
    )
    return {pos for start in starts for pos in range(start, start + length)}


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Compute bit-parallel Levenshtein distance, encoding each DP column as two bit vectors (Myers, 1999)."""
    match_masks = {}
    for pos, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    row_mask = (1 << len(first)) - 1
    vert_plus, vert_minus = row_mask, 0
    for word in second:
        equal = match_masks.get(word, 0) | vert_minus
        diag_zero = ((equal & vert_plus) + vert_plus) ^ vert_plus | equal
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (diag_zero & vert_plus) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & row_mask
        vert_minus = diag_zero & horiz_plus & row_mask
    return len(second) + vert_plus.bit_count() - vert_minus.bit_count()


def _bridge_gaps(
    words: Sequence, source: Sequence, chain: list[Match], min_identity: float
) -> Iterator[Alignment]:
    """Merge adjacent matches when both the merged alignment and the gap with its context meet `min_identity`.

    The second check prevents two long duplicated passages from being merged across original text between them.
    """
    segment = None
    for match in chain:
        overlap = (
            max(0, segment.end - match.start, segment.source_end - match.source_start)
            if segment
            else 0
        )
        start = match.start + overlap
        source_start = match.source_start + overlap
        if words[start : match.end] != source[
            source_start : match.source_end
        ] or match.end > len(words):
            continue
        if segment:
            gap = words[segment.end : start]
            source_gap = source[segment.source_end : source_start]
            gap_length = max(len(gap), len(source_gap))
            if gap_length <= MAX_GAP_WORDS:
                edits = edit_distance(gap, source_gap)
                merged = Alignment(
                    segment.start,
                    match.end,
                    segment.source_start,
                    match.source_end,
                    segment.edits + edits,
                )
                if (
                    min(merged.identity, 1 - edits / (gap_length + 2 * CONTEXT_WORDS))
                    >= min_identity
                ):
                    segment = merged
                    continue
            yield segment
        segment = Alignment(start, match.end, source_start, match.source_end, 0)
    if segment:
        yield segment


def _find_extensions(
    words: Sequence,
    source: Sequence,
    origin: int,
    source_origin: int,
    step: int,
    truncation: TruncationFlags,
    min_identity: float,
    x_drop: int,
) -> list[_Extension]:
    """Return the highest-gain extension, followed by longer ones that add at least as many matching words as edits.

    Any other extension would pad a too-short duplicate with unrelated text. For each edit count, a wavefront stores
    the furthest offset on each diagonal (Ukkonen, 1985). A diagonal is pruned once its gain falls more than `x_drop`
    below the best.
    """
    available = len(words) - origin if step > 0 else origin + 1
    source_available = len(source) - source_origin if step > 0 else source_origin + 1
    extensions = [_Extension(0.0, 0, 0, 0)]
    best_gain = 0.0
    edits = 0
    wavefront = {0: 0}
    max_edit_rate = 1 - min_identity
    while wavefront:
        next_wavefront = {}
        get_furthest = next_wavefront.get
        for diagonal, start_offset in wavefront.items():
            offset = start_offset
            limit = (
                available
                if available + diagonal < source_available
                else source_available - diagonal
            )
            while (
                offset < limit
                and words[origin + step * offset]
                == source[source_origin + step * (offset + diagonal)]
            ):
                offset += 1
            if offset >= limit:
                if offset > limit:
                    continue
                if (
                    truncation.cut
                    and offset == available
                    or truncation.source_cut
                    and offset + diagonal == source_available
                ):
                    raise ExcerptTooShortError
            gain = (
                offset + diagonal if diagonal < 0 else offset
            ) * max_edit_rate - edits
            if gain + _EPSILON < best_gain - x_drop:
                continue
            if offset > start_offset:
                best = extensions[0]
                if gain + _EPSILON >= best_gain:
                    extensions = [_Extension(gain, offset, offset + diagonal, edits)]
                    best_gain = gain
                elif max(
                    offset - best.words, offset + diagonal - best.source_words
                ) >= 2 * (edits - best.edits):
                    extensions.append(
                        _Extension(gain, offset, offset + diagonal, edits)
                    )
            if offset >= get_furthest(diagonal, -1):
                next_wavefront[diagonal] = offset + 1
            if offset >= get_furthest(diagonal - 1, -1):
                next_wavefront[diagonal - 1] = offset + 1
            if offset > get_furthest(diagonal + 1, -1):
                next_wavefront[diagonal + 1] = offset
        wavefront, edits = next_wavefront, edits + 1
    return extensions
