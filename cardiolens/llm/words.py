"""Vectorised word work on Arrow text columns, for use inside Spark tasks.

A column of texts is one byte buffer. Words are found by marking separator
bytes, and get 64-bit hashes from one running sum over the buffer, so the cost
per word is a few array operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
#: The arrays for a slice take some fifty times its size, in every Python worker of an executor.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Space and the control characters from tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null as empty) and the n + 1 offsets of its rows in them."""
    if pa.types.is_large_string(column.type) or pa.types.is_string_view(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about `limit` bytes; no row is lost."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = buffers(batch[column])
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a text column: byte ranges, 64-bit hashes, and where each row's words begin.

    raw: the texts' bytes. starts, ends: byte range of each word. first: n + 1
    offsets of the rows in the list of words.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False):
        raw, self.rows = buffers(column)
        self.raw = _LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~separators[self.raw]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.rows[(self.rows > 0) & (self.rows < len(raw))]
        begins[edges] = inside[1:-1][edges]
        stops[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.rows)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.raw, self.starts, self.ends)

    def joined(self, keep: np.ndarray | None = None) -> Iterator[memoryview]:
        """Each row's words, or those marked in keep, joined by single spaces."""
        keep = np.ones(len(self), bool) if keep is None else keep
        size = (self.ends - self.starts + 1)[keep]
        stops = np.cumsum(size)
        data = np.append(self.raw, np.uint8(0x20))[ragged(self.starts[keep], size)]
        data[stops - 1] = 0x20
        at = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(keep)])[self.first]].tolist()
        whole = memoryview(data.tobytes())
        return (whole[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:], strict=True))

    def word(self, i: int) -> str:
        return self.raw[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of each range of bytes or 64-bit values; equal content has equal hashes wherever it stands."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((_BYTE_VALUES[values] if values.dtype == np.uint8 else values) * power[: len(values)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hasher(raw)(starts, ends)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values; runs across rows are the caller's to skip."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total ^ np.uint64(width))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordTable:
    """Values worked out once per distinct word and kept for a worker's later batches.

    Words are kept in the slot that their hash names; a later word may take the
    slot, and the earlier one is then worked out again. The values are dropped
    when they pass `most`, so a task's memory stays bounded. The table doesn't
    hold the function that makes them: its owner would be part of a cycle, and
    stay in the worker's memory beside that of the next task.
    """

    SLOTS = 1 << 20

    def __init__(self, dtype, most: int = 4_000_000):
        self.most = most
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.at, self.size = np.zeros(self.SLOTS, np.int32), np.zeros(self.SLOTS, np.int32)
        self.values, self.used = np.zeros(1 << 20, dtype), 0

    def _keep(self, flat: np.ndarray) -> int:
        """Append values and return where they begin."""
        start, self.used = self.used, self.used + len(flat)
        if self.used > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(max(len(flat), len(self.values) // 2), self.values.dtype)])
        self.values[start : self.used] = flat
        return start

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, make: Callable) -> tuple[np.ndarray, np.ndarray]:
        """(start, length) in self.values for every byte range; they hold until the next call.

        make(words: list[bytes]) returns (flat values, length per word).
        """
        if self.used > self.most:
            self.keys[:], self.used = 0, 0
        hashes = span_hashes(raw, starts, ends)
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            _, sample, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[sample]
            data = raw.tobytes()
            flat, length = make([data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            begin = self._keep(flat) + np.cumsum(length) - length
            at[missing], size[missing] = begin[back], length[back]
            self.keys[slot[new]], self.at[slot[new]], self.size[slot[new]] = hashes[new], begin, length
        return at, size
