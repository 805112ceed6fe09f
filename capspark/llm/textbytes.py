"""Columns of texts as flat UTF-8 byte arrays, with words and substring hashes found for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Two numbers for each byte, for two hashes that don't depend on one another.
_CODES, _OTHER_CODES = (np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=U64) * U64(2) + U64(1) for seed in (5, 6))
#: Space and the control characters tab to carriage return separate words; every other byte belongs to one.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_tables: dict[int, np.ndarray] = {}
#: Bytes hashed as one number.  In longer runs, some patterns of two letters would always hash alike.
_PIECE = 80


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < n:
        steps = np.full(max(n, 1 << 21), base, U64)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps)
    return _tables[base][:n]


class Texts:
    """Texts laid end to end: text i holds ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        return cls(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))

    def lowered(self) -> Texts:
        """With A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    @cached_property
    def characters(self) -> np.ndarray:
        """Where each character begins, and the end of the last text."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, U64)
        np.cumsum(codes[self.data] * _powers(_BASE, len(self.data)), out=out[1:])
        return out

    @cached_property
    def _prefix(self) -> np.ndarray:
        return self._sums(_CODES)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, other: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end; equal bytes hash alike anywhere.

        With ``other``, a second hash: different bytes that agree in one agree in the other only by a new chance.
        """
        prefix, back = self._sums(_OTHER_CODES) if other else self._prefix, _powers(_INVERSE, len(self.data) + 1)

        def short(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return mix((prefix[b] - prefix[a]) * back[a] + (b - a).astype(U64))

        out = short(starts, np.minimum(ends, starts + _PIECE))
        long = np.flatnonzero(ends - starts > _PIECE)
        if len(long):  # add up the hashes of their pieces, each mixed with its place
            count = -((starts[long] - ends[long]) // _PIECE)
            first = np.cumsum(count) - count
            run = np.repeat(long, count)
            place = np.arange(len(run)) - np.repeat(first, count)
            at = starts[run] + place * _PIECE
            pieces = mix(short(at, np.minimum(at + _PIECE, ends[run])) + mix(place.astype(U64) + U64(1)))
            out[long] = mix(np.add.reduceat(pieces, first) + (ends - starts)[long].astype(U64))
        return out

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position on, across text borders too."""
        p = self._prefix
        return mix((p[width:] - p[:-width]) * _powers(_INVERSE, len(p) - width)) if len(p) > width else np.zeros(0, U64)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        inside = _IN_WORD[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.diff(self.offsets) > 0
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[first], ends[last] = inside[first], inside[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, starts, "right") - 1


def flat(column: pa.Array) -> Texts:
    """The texts of an Arrow string column, without a copy; nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def sliced(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows with about ``size`` bytes of text each, so that working memory doesn't follow the batch's size.

    A text is never cut: one that is longer than ``size`` makes a run of its own.
    """
    ends = flat(batch.column(column)).offsets
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        part = batch.slice(at, to - at)
        yield part, flat(part.column(column))
        at = to
