"""Vectorised words and span hashes over Arrow text columns.

Text is handled as UTF-8 bytes.  All documents of a slice form one byte array
with document offsets, so one NumPy pass tokenizes and hashes all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Slices hold about this many bytes of text (one longer text is a slice of its own).
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FIRST, _SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)

#: Bytes that belong to a word: all but space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to an alphanumeric word: digits, letters and every non-ASCII byte.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - 1) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array, and where each text starts (plus the end).

    A null text is an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if texts.offset:
        texts = pa.concat_arrays([texts, pa.array([], pa.large_binary())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (plus the total)."""
    inside = np.zeros(len(data) + 1, bool)
    np.take(word_bytes, data, out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    # A word also ends where its text ends, and the next text starts a new one.
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = borders[inside[borders] & inside[borders - 1]]
    begins[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` exponents."""
    return _power_table(max(1 << 21, 1 << (size - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    values = values ^ (values >> np.uint64(33))
    values *= _FIRST
    values ^= values >> np.uint64(29)
    values *= _SECOND
    values ^= values >> np.uint64(32)
    return values


class SpanHasher:
    """64-bit hashes of any spans of one sequence, from prefix sums of a polynomial.

    Equal spans have equal hashes wherever they stand.
    """

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse = _powers(len(symbols) + 1)
        terms = symbols.astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers[:len(symbols)]
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = self._sums[ends]
        values -= self._sums[starts]
        values *= self._inverse[starts]
        return mix(values)

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` symbols, by start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        values = self._sums[length:] - self._sums[:count]
        values *= self._inverse[:count]
        return mix(values)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones, by start."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    if width == 1:
        return values
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])
