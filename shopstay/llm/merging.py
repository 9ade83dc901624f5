"""Merging many symbol sequences at once by the ranks of a byte-pair vocabulary."""

from __future__ import annotations

import heapq

import numpy as np

#: Rounds in which sequences merge side by side. What is left then merges few pairs a round, as long runs of blanks do.
_ROUNDS = 64
_NEVER = np.iinfo(np.int32).max


class PairRanks:
    """Ranks and results of the symbol pairs that may merge; the lowest rank merges first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, n_symbols: int):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], rank[order].astype(np.int32), merged[order].astype(np.int32)
        # the lowest rank of any pair that a symbol is part of
        self.next_rank = np.full(n_symbols, _NEVER, dtype=np.int32)
        np.minimum.at(self.next_rank, left, rank)
        np.minimum.at(self.next_rank, right, rank)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that never merge have the rank ``_NEVER``."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.rank[at], _NEVER), np.where(found, self.merged[at], -1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence to its end; returns the surviving symbols and their number per sequence.

        Equal pairs of a sequence merge together unless a new symbol would merge with
        a neighbour before the next of them; then only the leftmost one does. Sequences
        that are not at their end after ``_ROUNDS`` rounds go on alone, pair by pair.
        """
        done_symbols, done_rows = [], []
        out_lengths = np.zeros(len(lengths), dtype=np.int64)
        rows = np.flatnonzero(lengths)
        symbols, lengths = symbols.astype(np.int64), lengths[rows].astype(np.int64)
        rank = np.full(len(symbols), _NEVER, dtype=np.int32)
        result = np.full(len(symbols), -1, dtype=np.int32)
        rank[:-1], result[:-1] = self.find(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = _NEVER
        for _ in range(_ROUNDS):
            if not len(rows):
                break
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == _NEVER
            if ended.any():
                gone = np.repeat(ended, lengths)
                done_symbols.append(symbols[gone])
                done_rows.append(np.repeat(rows[ended], lengths[ended]))
                out_lengths[rows[ended]] = lengths[ended]
                symbols, rank, result = symbols[~gone], rank[~gone], result[~gone]
                rows, lengths, lowest = rows[~ended], lengths[~ended], lowest[~ended]
                if not len(rows):
                    break
                starts = np.cumsum(lengths) - lengths
            row = np.repeat(np.arange(len(rows)), lengths)
            at = np.flatnonzero(rank == lowest[row])
            first = np.concatenate(([True], row[at[1:]] != row[at[:-1]]))
            chained = np.concatenate(([False], at[1:] == at[:-1] + 1))
            place = np.arange(len(at))
            place -= np.maximum.accumulate(np.where(chained, 0, place))
            safe = self.next_rank[result[at]] > rank[at]
            several = np.flatnonzero(~safe & (np.bincount(row[at], minlength=len(rows))[row[at]] > 1))
            safe[several] = self._apart(symbols, row, at[several], result[at[several]], rank[at[several]])
            all_safe = np.logical_and.reduceat(safe, np.flatnonzero(first))[np.cumsum(first) - 1]
            at = at[first | (all_safe & (place % 2 == 0))]

            symbols[at] = result[at]
            rank[at] = rank[at + 1]  # keeps the mark of a sequence's end
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            lengths -= np.bincount(row[at], minlength=len(rows))
            at = at - np.arange(len(at))
            symbols, rank, result = symbols[stay], rank[stay], result[stay]
            last = np.zeros(len(symbols), dtype=bool)
            last[np.cumsum(lengths) - 1] = True
            changed = np.concatenate((at, at[at > 0] - 1))
            changed = changed[~last[changed]]
            rank[changed], result[changed] = self.find(symbols[changed], symbols[changed + 1])
            rank[last] = _NEVER
        ends = np.cumsum(lengths)
        for row, start, end in zip(rows.tolist(), (ends - lengths).tolist(), ends.tolist()):
            done_symbols.append(self._merge_one(symbols[start:end]))
            out_lengths[row] = len(done_symbols[-1])
            done_rows.append(np.full(out_lengths[row], row))
        if not done_symbols:
            return symbols[:0], out_lengths
        order = np.argsort(np.concatenate(done_rows), kind="stable")
        return np.concatenate(done_symbols)[order], out_lengths

    def _merge_one(self, sequence: np.ndarray) -> np.ndarray:
        """Merge one sequence to its end with a heap of its pairs, the lowest rank and then the leftmost first."""
        symbols = sequence.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []
        known: dict[tuple[int, int], tuple[int, int]] = {}

        def add(at: int) -> None:
            if at < 0 or after[at] == len(symbols):
                return
            pair = symbols[at], symbols[after[at]]
            if pair not in known:
                rank, merged = self.find(*(np.array([one]) for one in pair))
                known[pair] = int(rank[0]), int(merged[0])
            rank, merged = known[pair]
            if rank != _NEVER:
                heapq.heappush(waiting, (rank, at, *pair, merged))

        for at in range(len(symbols)):
            add(at)
        while waiting:
            _, at, left, right, merged = heapq.heappop(waiting)
            gone = after[at]
            if symbols[at] != left or gone == len(symbols) or symbols[gone] != right:
                continue  # one of the two has merged with another since
            symbols[at], symbols[gone], after[at] = merged, -1, after[gone]
            if after[at] < len(symbols):
                before[after[at]] = at
            add(at)
            add(before[at])
        return np.array([one for one in symbols if one >= 0], dtype=np.int64)

    def _apart(self, symbols: np.ndarray, row: np.ndarray, at: np.ndarray, new: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Whether the new symbols at ``at`` merge with no neighbour, old or new, at ``rank`` or before."""
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(row[before] == row[at], self.find(symbols[before], new)[0], _NEVER)
        right = np.where(row[after] == row[at], self.find(new, symbols[after])[0], _NEVER)
        return (left > rank) & (right > rank) & (self.find(new, new)[0] > rank)
