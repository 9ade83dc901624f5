"""Texts of an Arrow batch as flat numpy arrays: words, hashes and joined pieces.

A batch of texts is one ``uint8`` array and the offsets of its rows. Words and
n-grams are found and hashed for the whole array at once, so Python never loops
over words. Batches are worked off in slices of about ``SLICE_BYTES`` to bound
memory; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[32, 9, 10, 11, 12, 13]] = False

#: Letters A-Z and a-z, and the ASCII characters that are neither letters, digits nor control characters or blanks.
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.zeros(256, dtype=bool)
MARK[33:127] = True
MARK &= ~LETTER
MARK[48:58] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def release() -> None:
    """Give freed memory of Arrow and numpy back to the system: idle workers of earlier stages share an executor with the busy ones."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``rows`` rows and about ``size`` bytes of text, a longer text alone."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        stop = min(stop, start + rows)
        yield batch.slice(start, stop - start)
        start = stop
    release()


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes marked in ``inside``, none across two rows."""
    member = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], member[:-1])) if len(member) else member
    after = np.concatenate((member[1:], [False])) if len(member) else member
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    return starts, ends


def row_counts(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending positions ``starts`` lie in each row."""
    return np.diff(np.searchsorted(starts, offsets))


def _table(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        powers = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: differences of one running polynomial sum."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _table(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` word hashes within a row, and how many each row has."""
    if len(words) < size:
        return words[:0], np.zeros(len(counts), dtype=np.int64)
    n = len(words) - size + 1
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined = (joined + words[k : k + n]) * np.uint64(_BASE)
    room = np.repeat(np.cumsum(counts), counts)[:n] - np.arange(n)
    return mix(joined[room >= size]), np.maximum(counts - size + 1, 0)


def take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``values[start : start + length]``, joined in order."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of ``counts`` values; empty groups give 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class TokenCache:
    """Token ids of text segments, each distinct segment encoded once.

    ``encode`` takes the segments as bytes and returns their ids, joined, and the
    number of ids of each. Segments are known by their 64-bit hash. A full cache
    starts anew, so memory stays bounded by ``limit`` segments and one slice.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.entry = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.int32)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The cache's entry for each segment; ``lengths``, ``starts`` and ``ids`` hold its ids."""
        keys, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        entries = np.empty(len(keys), dtype=np.int32)
        entries[known] = self.entry[at[known]]
        if len(new):
            ids, lengths = self.encode(data, starts[first[new]], ends[first[new]])
            entries[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths.astype(np.int32)))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.entry = np.insert(self.entry, at[new], entries[new])
        return entries[back]


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The spans as bytes objects."""
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
