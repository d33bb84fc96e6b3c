"""Applies BPE merges in rank order, using a bucket queue indexed by a hierarchical bitmap.

The bytes of many pre-tokens are stored in one doubly linked list. Each rank has a bucket of the list positions where
a pair of that rank starts. Find-first-set on the bitmap gives the lowest non-empty rank, and its whole bucket is
merged in one vectorised operation. Deletion is lazy: an entry whose pair has changed since it was enqueued is stale,
and is skipped when its bucket is popped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import flat_bytes, list_array, run_offsets

_NO_RANK = np.iinfo(np.int32).max
_PENDING = -1
_POSITIONS_PER_BATCH = 1 << 18


class RankQueue:
    """A bucket queue of positions keyed by rank. Each upper-level bitmap bit is set if any of its 64 children is."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Merges:
    """A BPE vocabulary in which two adjacent tokens merge if their concatenation is also a token."""

    def __init__(self, tokens: pa.LargeBinaryArray):
        ranks = {token: rank for rank, token in enumerate(tokens.to_pylist()) if token}
        self._tokens = tokens
        self.fence = len(tokens)
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        left, right, merged = np.array(
            [*sorted(splits), (self.fence, self.fence, _NO_RANK)], np.int64
        ).T
        self._pair_keys = left << 32 | right
        self._pair_ranks = merged.astype(np.int32)
        self.in_lower_rank = np.zeros(self.fence + 1, bool)
        self.in_lower_rank[
            np.concatenate((left[merged < left], right[merged < right]))
        ] = True

    def pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_RANK
        )

    def encode(self, pre_tokens: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each pre-token's token ids. A pre-token in the vocabulary maps directly to its id, without merging."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        matched_ids = vocab_ids.drop_null()
        encoded = pa.concat_arrays(
            [
                list_array(matched_ids, np.arange(len(matched_ids) + 1)),
                _TokenList(self, pre_tokens.filter(vocab_ids.is_null())).merged(),
            ]
        )
        order = np.argsort(
            vocab_ids.is_null().to_numpy(zero_copy_only=False), kind="stable"
        )
        return encoded.take(np.argsort(order))


class _TokenList:
    """Pre-tokens delimited by sentinels (`fence`) that never merge. A token keeps the position of its first byte."""

    def __init__(self, merges: Merges, pre_tokens: pa.LargeBinaryArray):
        data, offsets = flat_bytes(pre_tokens)
        self._merges = merges
        self._fences = offsets + np.arange(len(offsets))
        self._tokens = np.insert(merges.byte_ranks[data], offsets, merges.fence)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._pair_ranks = np.full(len(positions), _NO_RANK, np.int32)
        self._queue = RankQueue(merges.fence)
        for start in range(0, len(positions) - 1, _POSITIONS_PER_BATCH):
            self._enqueue(positions[:-1][start : start + _POSITIONS_PER_BATCH])

    def merged(self) -> pa.ListArray:
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._pair_ranks[positions] == rank]
            if len(valid_positions):
                valid_positions.sort()
                self._merge(rank, self._due(rank, valid_positions))
        token_positions = np.flatnonzero(self._tokens != self._merges.fence)
        return list_array(
            self._tokens[token_positions],
            np.searchsorted(token_positions, self._fences),
        )

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the subset of the sorted `positions` that sequential BPE would merge before any other rank."""
        ready = positions
        overlapping = self._next[positions[:-1]] == positions[1:]
        if overlapping.any():
            index = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(np.concatenate(([False], overlapping)), 0, index)
            )
            ready = positions[(index - run_start) % 2 == 0]
        if not self._merges.in_lower_rank[rank]:
            return ready
        # In a trained vocabulary, a merge never creates a lower-ranked pair. If one does, that pair takes
        # priority, so the remaining positions in its pre-token are requeued.
        before = self._previous[ready]
        after = self._next[self._next[ready]]
        left = np.where(np.roll(after, 1) == ready, rank, self._tokens[before])
        new_ranks = np.minimum(
            self._merges.pair_ranks(left, rank),
            self._merges.pair_ranks(rank, self._tokens[after]),
        )
        stop_positions = ready[new_ranks < rank]
        if not len(stop_positions):
            return ready
        pre_token_starts = self._fences[self._fences.searchsorted(positions) - 1]
        deferred = positions[
            stop_positions.searchsorted(positions)
            > stop_positions.searchsorted(pre_token_starts)
        ]
        self._queue.push(rank, deferred)
        return np.setdiff1d(ready, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        after = self._next[right_positions]
        self._tokens[positions], self._tokens[right_positions] = (
            rank,
            self._merges.fence,
        )
        self._pair_ranks[positions], self._pair_ranks[right_positions] = (
            _PENDING,
            _NO_RANK,
        )
        self._next[positions], self._previous[after] = after, positions
        before = self._previous[positions]
        self._enqueue(
            np.concatenate((positions, before[self._pair_ranks[before] != _PENDING]))
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._merges.pair_ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._pair_ranks[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank != _NO_RANK:
                self._queue.push(rank, positions[start:end])
