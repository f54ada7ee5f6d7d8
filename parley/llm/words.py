"""Words of many texts at once, as numpy arrays over one Arrow batch.

A word is a longest run of characters other than the ASCII white space
characters U+0020 and U+0009 to U+000D.  Words are found and hashed with
array operations over the bytes of the whole batch, so the cost is a few
nanoseconds a byte whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\t\n\x0b\x0c\r "

#: Bytes hashed at a time; bounds the memory of the 8-byte arrays below.
_BLOCK = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _BLOCK)
_INV = _powers(_BASE_INVERSE, _BLOCK)


class Texts(NamedTuple):
    """The bytes of a batch of texts; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Every word of a batch in order; row ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, which bounds a task's memory.

    A longer text makes a batch of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def texts(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(at) == 0 or at[-1] == at[0]:
        return Texts(np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64))
    return Texts(np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0])


def bounds(batch: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the batch starts and ends, and the first word of each text; see ``Words``."""
    data, offsets = batch
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edge] = solid[edge]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def words(batch: Texts, fold_case: bool = False) -> Words:
    """The words of each text with a 64-bit hash; ``fold_case`` makes A-Z equal to a-z."""
    data = batch.data
    start, end, first = bounds(batch)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(end, a + _BLOCK, side="right")))
        b = end[j - 1]
        power, inverse = (_POW, _INV) if b - a <= _BLOCK else (_powers(_BASE, b - a), _powers(_BASE_INVERSE, 1))
        term = codes[data[a:b]] * power[: b - a]
        total = np.cumsum(term, dtype=np.uint64)
        s, e = start[i:j] - a, end[i:j] - a
        out[i:j] = (total[e - 1] - total[s] + term[s]) * inverse[s]
        i = j
    return Words(mix(out + (end - start).astype(np.uint64)), start, end, first)


def windows(word_hash: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` consecutive words, ``len - n + 1`` of them.

    Runs that cross from one text into the next are included; see ``inside``.
    """
    if len(word_hash) < n:
        return np.zeros(0, dtype=np.uint64)
    count = len(word_hash) - n + 1
    out = np.full(count, n, dtype=np.uint64)
    power, size, at = word_hash, 1, 0
    while True:
        if n & size:
            out = mix(out * _BASE + power[at : at + count])
            at += size
        if at == n:
            return out
        power = mix(power[:-size] * _BASE_INVERSE + power[size:])
        size *= 2


def inside(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` runs of ``n`` words lie within one text."""
    ok = np.zeros(count + n, dtype=np.int64)
    sizes = np.diff(first)
    long = sizes >= n
    np.add.at(ok, first[:-1][long], 1)
    np.add.at(ok, first[1:][long] - n + 1, -1)
    return np.cumsum(ok)[:count] > 0
