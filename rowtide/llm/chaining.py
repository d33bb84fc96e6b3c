"""Collinear chaining of exact matches with linear gap costs, in O(n log n) using a Fenwick tree."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

# Penalty per word that a chain skips in either text. Each matched word scores one point.
GAP_COST = 0.1


class Match(NamedTuple):
    """An exact match of `length` words, at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over values that only increase."""

    def __init__(self, size: int, min_value):
        self._lowest = min_value
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def among_first(self, prefix_length: int):
        prefix_max = self._lowest
        while prefix_length:
            prefix_max = max(prefix_max, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return prefix_max


def find_collinear_chains(
    matches: list[Match], overlap: int, gap_cost: float = GAP_COST
) -> Iterator[list[Match]]:
    """Partition the matches into chains that are ordered in both texts, yielding the highest-scoring chain first.

    Adjacent matches in a chain may share `overlap` words, which must be less than the shortest match length. The
    gap cost separates into an end term minus a start term. A match's best predecessor is therefore a prefix maximum,
    keyed by source end position, over the matches already passed by a sweep line through the text.
    """
    matches = sorted(matches)
    if len({match.source_start for match in matches}) == 1:
        yield from (
            [match] for match in sorted(matches, key=lambda match: -match.length)
        )
        return
    endpoints = sorted(
        (match.end - overlap, match.source_end - overlap, index)
        for index, match in enumerate(matches)
    )
    source_ends = sorted({source_end for _, source_end, _ in endpoints})
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors, sweep_index = [], [], 0
    for match in matches:
        while endpoints[sweep_index][0] <= match.start:
            text_end, source_end, index = endpoints[sweep_index]
            adjusted_score = scores[index] + gap_cost * (text_end + source_end)
            tree.raise_to(bisect_left(source_ends, source_end), (adjusted_score, index))
            sweep_index += 1
        adjusted_score, index = tree.among_first(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: (-scores[index], index)):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]
