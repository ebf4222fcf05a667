"""Byte-pair merging over numpy arrays.

All functions give what merging one pair at a time gives: always the pair of lowest rank,
and of equal ones the leftmost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

# A merge is one number: its rank in the upper 32 bits, then the merged symbol.
NO_MERGE, SYMBOL = np.int64(2**63 - 1), np.int64(2**32 - 1)
_EMPTY = np.int64(-1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Hash table from a pair of symbols to its merge."""

    def __init__(self, left, right, rank, merged):
        keys = (np.asarray(left, np.int64) << 32) | np.asarray(right, np.int64)
        rank, merged = np.asarray(rank, np.int32), np.asarray(merged, np.int32)
        bits = max(4, int(len(keys)).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.full(1 << bits, _EMPTY)
        self._merge = np.full(1 << bits, NO_MERGE)
        merge = (rank.astype(np.int64) << 32) | merged
        self._probes = 1
        slots, todo = self._slots(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slots[todo]] == _EMPTY]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self._keys[slots[put]], self._merge[slots[put]] = keys[put], merge[put]
            todo = todo[self._keys[slots[todo]] != keys[todo]]
            if len(todo):
                slots[todo] = (slots[todo] + 1) & self._mask
                self._probes += 1
        # A merge is settled if no merge that takes its result has a lower rank: then all
        # places of the pair in a sequence are merged before anything that they give rise to.
        top = int(max(np.max(left, initial=0), np.max(right, initial=0), np.max(merged, initial=0))) + 1
        first_use = np.full(top, np.iinfo(np.int32).max)
        np.minimum.at(first_use, np.asarray(left, np.int64), rank)
        np.minimum.at(first_use, np.asarray(right, np.int64), rank)
        self.settled = np.zeros(int(np.max(rank, initial=0)) + 1, bool)
        self.settled[rank] = True
        self.settled[rank[first_use[merged] <= rank]] = False

    def _slots(self, keys):
        return ((keys.astype(np.uint64) * _FACTOR) >> self._shift).astype(np.int64)

    @cached_property
    def by_pair(self) -> dict[int, int]:
        """Merges by the pair's symbols, the left one in the upper 32 bits."""
        used = self._keys != _EMPTY
        return dict(zip(self._keys[used].tolist(), self._merge[used].tolist()))

    def find(self, left, right):
        """The merges of pairs, NO_MERGE for a pair that never merges."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        slots = self._slots(keys)
        merge, there = self._merge[slots], self._keys[slots]
        lost = np.flatnonzero(there != keys)
        merge[lost] = NO_MERGE
        lost = lost[there[lost] != _EMPTY]
        for _ in range(self._probes - 1):
            if not len(lost):
                break
            slots[lost] = (slots[lost] + 1) & self._mask
            there = self._keys[slots[lost]]
            found = there == keys[lost]
            merge[lost[found]] = self._merge[slots[lost[found]]]
            lost = lost[~found & (there != _EMPTY)]
        return merge.reshape(left.shape)


def _starts(lengths):
    return np.cumsum(lengths) - lengths


def merge_ragged(symbols, lengths, table: MergeTable):
    """Merge sequences that lie one after another in ``symbols``; none may be empty.

    In each round every sequence merges its pair of lowest rank, at all its places at once
    where the merge is settled and else at the first.  Returns merged symbols and lengths.
    """
    n = len(lengths)
    result, kept = np.zeros(n, np.int64), []
    symbols, row = np.asarray(symbols, np.int32), np.repeat(np.arange(n, dtype=np.int32), lengths)

    def merges(at):
        """The merge of the pair that starts at each of ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = table.find(symbols[at], symbols[after])
        found[(after == at) | (row[after] != row[at])] = NO_MERGE
        return found

    merge = merges(np.arange(len(symbols)))
    while len(symbols):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        sizes = np.diff(np.r_[first, len(row)])
        lowest = np.minimum.reduceat(merge, first)
        done = lowest == NO_MERGE
        if done.any():
            result[row[first[done]]] = sizes[done]
            over = np.repeat(done, sizes)
            kept.append((row[over], symbols[over]))
            symbols, row, merge = symbols[~over], row[~over], merge[~over]
            lowest, sizes = lowest[~done], sizes[~done]
            if not len(symbols):
                break
        hits = np.flatnonzero(merge == np.repeat(lowest, sizes))
        # Of hits that overlap (as in "aaa") every other one counts, from the left.
        lead = np.r_[True, np.diff(hits) > 1]
        run = np.maximum.accumulate(np.where(lead, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
        opening = np.r_[True, row[hits[1:]] != row[hits[:-1]]]
        hits = hits[opening | table.settled[merge[hits] >> 32]]
        symbols[hits] = merge[hits] & SYMBOL
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        moved = (np.cumsum(keep) - 1)[hits]
        symbols, row, merge = symbols[keep], row[keep], merge[keep]
        near = np.concatenate([moved, moved[moved > 0] - 1])
        merge[near] = merges(near)
    if not kept:
        return np.zeros(0, np.int32), result
    rows, out = (np.concatenate(x) for x in zip(*kept))
    return out[np.argsort(rows, kind="stable")], result


def merge_padded(symbols, lengths, table: MergeTable):
    """Merge sequences that lie one after another in ``symbols``; none may be empty.

    Sequences of like length share a padded matrix; in each round every row merges its
    leftmost pair of lowest rank and closes the gap.  Returns merged symbols and lengths.
    """
    lengths = np.asarray(lengths, np.int64)
    symbols, starts = np.asarray(symbols, np.int32), _starts(lengths)
    rows_of, kept, result = [], [], np.zeros(len(lengths), np.int64)

    def emit(rows, matrix, sizes):
        result[rows] = sizes
        rows_of.append(np.repeat(rows, sizes))
        kept.append(matrix[np.arange(matrix.shape[1]) < sizes[:, None]])

    low, width = 0, 4
    while low < lengths.max(initial=0):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        low, width = width, width * 2
        if not len(rows):
            continue
        size = lengths[rows]
        column = np.arange(size.max() + 1)
        matrix = np.where(column < size[:, None], symbols[np.minimum(starts[rows, None] + column, len(symbols) - 1)], -1)
        merge = table.find(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = merge.argmin(axis=1)
            line = np.arange(len(rows))
            own = merge[line, at]
            done = own == NO_MERGE
            if done.any():
                emit(rows[done], matrix[done], size[done])
                rows, matrix, size, merge, at, own = (x[~done] for x in (rows, matrix, size, merge, at, own))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            matrix[line, at] = own & SYMBOL
            behind = np.arange(merge.shape[1]) > at[:, None]
            matrix[:, 1:-1] = np.where(behind[:, 1:], matrix[:, 2:], matrix[:, 1:-1])
            merge[:, :-1] = np.where(behind[:, :-1], merge[:, 1:], merge[:, :-1])
            merge[:, -1] = NO_MERGE
            size = size - 1
            for near in (at, np.maximum(at - 1, 0)):
                merge[line, near] = table.find(matrix[line, near], matrix[line, near + 1])
    if not kept:
        return np.zeros(0, np.int32), result
    return np.concatenate(kept)[np.argsort(np.concatenate(rows_of), kind="stable")], result


def merge_by_queue(symbols, table: MergeTable) -> list[int]:
    """Merge one sequence by a queue of its pairs; twice the length takes little more than twice the time."""
    merge = table.find(symbols[:-1], symbols[1:])
    # An entry is one number: the pair's rank, then where its left symbol is.
    places = np.flatnonzero(merge != NO_MERGE)
    queue = ((merge[places] & ~SYMBOL) | places).tolist()
    heapify(queue)
    known, symbols, end = table.by_pair, symbols.tolist(), len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    while queue:
        entry = heappop(queue)
        left = entry & 0xFFFFFFFF
        right = after[left]
        if symbols[left] < 0 or right == end:
            continue
        found = known.get(symbols[left] << 32 | symbols[right])
        # An entry is out of date once one of its symbols has merged with another.
        if found is None or found >> 32 != entry >> 32:
            continue
        symbols[left], symbols[right] = found & 0xFFFFFFFF, -1
        after[left] = right = after[right]
        if right < end:
            before[right] = left
        for at, then in ((before[left], left), (left, right)):
            if at >= 0 and then < end and (pair := known.get(symbols[at] << 32 | symbols[then])) is not None:
                heappush(queue, pair >> 32 << 32 | at)
    return [x for x in symbols if x >= 0]


def merge_sequences(symbols, lengths, table: MergeTable, together: Callable, widest: int = 256):
    """Merge sequences by ``together``, which is merge_ragged or merge_padded.

    Both take a number of rounds that grows with the longest sequence, and each round costs its
    length; so sequences over ``widest`` symbols are merged by queue.  Returns merged symbols
    and lengths.
    """
    symbols, lengths = np.asarray(symbols, np.int32), np.asarray(lengths, np.int64)
    long = lengths > widest
    if not long.any():
        return together(symbols, lengths, table)
    apart, sizes = np.repeat(long, lengths), np.zeros(len(lengths), np.int64)
    short, sizes[~long] = together(symbols[~apart], lengths[~long], table)
    queued = [merge_by_queue(x, table) for x in np.split(symbols[apart], np.cumsum(lengths[long])[:-1])]
    sizes[long] = [len(x) for x in queued]
    apart, merged = np.repeat(long, sizes), np.zeros(int(sizes.sum()), np.int32)
    merged[~apart], merged[apart] = short, np.concatenate(queued)
    return merged, sizes
