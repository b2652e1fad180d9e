"""Byte-pair merging of many words at once with contiguous rank arrays.

Short words of one length form a matrix: a row holds the parts of a word, a second matrix the rank of
each adjacent pair. Each step takes the lowest rank of every row, joins that pair by deleting the
boundary between its parts, and looks up the ranks of the two pairs that touch the new part. Long
words, where scanning for the lowest rank again and again would grow with the square of their length,
take the same merges from a heap.
"""

from __future__ import annotations

import heapq

import numpy as np

from aeris.llm.words import running

NEVER = np.int32(2**31 - 1)
#: Stands where a part was before it joined another. Parts below zero are letters outside the vocabulary.
GONE = -2

#: Words of more parts than this are merged with a heap.
LONGEST_SHORT = 48

_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Rank and merged part of every pair of parts that may merge, for lookups of whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        bits = max(10, int(np.ceil(np.log2(len(left) * 4 + 1))))
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._rank = np.full(1 << bits, NEVER, dtype=np.int32)
        self._merged = np.zeros(1 << bits, dtype=np.int32)
        keys = self._key(left, right)
        slots, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[waiting[free]]
            placed = self._keys[slots] == keys[waiting]
            self._rank[slots[placed]] = rank[waiting[placed]]
            self._merged[slots[placed]] = merged[waiting[placed]]
            slots, waiting = (slots[~placed] + 1) & self._mask, waiting[~placed]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MIX) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NEVER where the pair does not merge) and merged part of each pair."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        seen = self._keys[slots]
        on = np.flatnonzero((seen != keys) & (seen != -1))
        while len(on):
            slots[on] = (slots[on] + 1) & self._mask
            seen = self._keys[slots[on]]
            on = on[(seen != keys[on]) & (seen != -1)]
        hit = self._keys[slots] == keys
        return np.where(hit, self._rank[slots], NEVER), self._merged[slots]


def merge_words(parts: np.ndarray, lengths: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word to its final parts.

    `parts` holds the first parts of all words one after the other, `lengths` their number by word.
    Returns the same two arrays after merging. Words without parts stay empty.
    """
    starts = running(lengths)[:-1]
    counts = lengths.astype(np.int64)
    out = np.array(parts, dtype=np.int32)  # a word's final parts fit where its first parts were
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length < 2:
            continue
        if length > LONGEST_SHORT:
            for row in rows:
                begin = starts[row]
                done = _merge_long(parts[begin : begin + length], pairs)
                out[begin : begin + len(done)] = done
                counts[row] = len(done)
            continue
        matrix, left = _merge_short(parts[starts[rows][:, None] + np.arange(length)].astype(np.int32), pairs)
        out[starts[rows][:, None] + np.arange(length)] = matrix
        counts[rows] = left
    keep = np.repeat(starts, lengths) + np.repeat(counts, lengths) > np.arange(len(out))
    return out[keep], counts


def _merge_short(parts: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    n, length = parts.shape
    final, left = parts.copy(), np.full(n, length, dtype=np.int64)
    ranks, merged = (x.reshape(n, length - 1) for x in pairs.find(parts[:, :-1].ravel(), parts[:, 1:].ravel()))
    rows = np.arange(n)
    while len(rows):
        width = parts.shape[1]
        lowest = ranks.argmin(axis=1)
        own = np.arange(len(rows))
        live = ranks[own, lowest] != NEVER
        if not live.all():
            done = ~live
            final[rows[done], :width] = parts[done]
            left[rows[done]] = width
            rows, parts, ranks, merged, lowest = rows[live], parts[live], ranks[live], merged[live], lowest[live]
            own = np.arange(len(rows))
        if not len(rows):
            break
        joined = merged[own, lowest]
        if width == 2:
            final[rows, 0] = joined
            left[rows] = 1
            break
        after = np.arange(width - 1)[None, :] > lowest[:, None]
        parts = np.where(after, parts[:, 1:], parts[:, :-1])
        parts[own, lowest] = joined
        shut = np.arange(width - 2)[None, :] >= lowest[:, None]
        ranks = np.where(shut, ranks[:, 1:], ranks[:, :-1])
        merged = np.where(shut, merged[:, 1:], merged[:, :-1])
        before, behind = np.flatnonzero(lowest > 0), np.flatnonzero(lowest < width - 2)
        at, to = lowest[before] - 1, lowest[behind]
        ranks[before, at], merged[before, at] = pairs.find(parts[before, at], parts[before, at + 1])
        ranks[behind, to], merged[behind, to] = pairs.find(parts[behind, to], parts[behind, to + 1])
    return final, left


def _merge_long(parts: np.ndarray, pairs: PairRanks) -> list[int]:
    part = parts.tolist()
    n = len(part)
    behind, before = list(range(1, n + 1)), list(range(-1, n - 1))
    ranks, merged = pairs.find(parts[:-1], parts[1:])
    heap = [(int(ranks[i]), int(i), part[i], part[i + 1], int(merged[i])) for i in np.flatnonzero(ranks != NEVER)]
    heapq.heapify(heap)

    def offer(i: int, j: int) -> None:
        rank, joined = pairs.find(np.array([part[i]]), np.array([part[j]]))
        if rank[0] != NEVER:
            heapq.heappush(heap, (int(rank[0]), i, part[i], part[j], int(joined[0])))

    while heap:
        _, i, a, b, joined = heapq.heappop(heap)
        j = behind[i]
        if part[i] != a or j >= n or part[j] != b:
            continue  # one of the two has merged since
        part[i], part[j] = joined, GONE
        behind[i] = behind[j]
        if behind[i] < n:
            before[behind[i]] = i
            offer(i, behind[i])
        if before[i] >= 0:
            offer(before[i], i)
    return [x for x in part if x != GONE]
