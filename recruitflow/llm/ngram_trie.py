"""One level of an n-gram model: contexts, and after each its likely next words.

Contexts and the pointers to their successors are increasing sequences in Elias-Fano
code: low bits plainly, high bits in unary.  The successors of a context lie side by side
and are found by a search among them alone.  Probabilities take one byte each.  A level is
one file that is mapped into memory.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from recruitflow.llm.warc import file_system


class EliasFano:
    """An increasing sequence in few bits per number, with search and access by place."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        self.shift = np.uint64(low.dtype.itemsize * 8)
        ones = np.bitwise_count(high).astype(np.int64)
        self._ones = np.concatenate([[0], np.cumsum(ones)])
        self._zeros = np.concatenate([[0], np.cumsum(64 - ones)])

    @classmethod
    def encode(cls, values: np.ndarray, limit: int) -> EliasFano:
        """``values`` are increasing and below ``limit``; low parts fill whole bytes."""
        spread = max(limit // max(len(values), 1), 1).bit_length()
        size = next((bits for bits in (8, 16, 32) if bits >= spread), 32)
        tops = (values >> np.uint64(size)).astype(np.int64)
        bits = np.zeros((len(values) + (limit >> size) + 2 + 63) // 64 * 64, np.uint8)
        bits[np.arange(len(values)) + tops] = 1
        return cls(values.astype(np.dtype(f"uint{size}")), np.packbits(bits, bitorder="little").view(np.uint64))

    def _place(self, number: np.ndarray, of_ones: bool) -> np.ndarray:
        """Where the one (or zero) bit with each ``number`` stands in the unary part."""
        sums = self._ones if of_ones else self._zeros
        word = np.searchsorted(sums, number, side="right") - 1
        left = number - sums[word]
        bits = self.high[word] if of_ones else ~self.high[word]
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            later = left >= count
            left -= np.where(later, count, 0)
            place += np.where(later, width, 0)
            bits >>= np.where(later, np.uint64(width), np.uint64(0))
        return place

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        top = (self._place(places, True) - places).astype(np.uint64)
        return top << self.shift | self.low[places]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not len(self.low) or not len(values):
            return np.full(len(values), -1)
        top = (values >> self.shift).astype(np.int64)
        starts = lambda top: np.where(top > 0, self._place(np.maximum(top - 1, 0), False) - np.maximum(top - 1, 0), 0)
        return search(self.low, starts(top), starts(top + 1), values.astype(self.low.dtype))


def search(ordered: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value between its own ``begin`` and ``end``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    bound, last = end, len(ordered) - 1
    while (open_ := begin < end).any():
        middle = (begin + end) // 2
        less = open_ & (ordered[np.minimum(middle, last)] < values)
        begin = np.where(less, middle + 1, begin)
        end = np.where(open_ & ~less, middle, end)
    return np.where((begin < bound) & (ordered[np.minimum(begin, last)] == values), begin, -1)


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-byte codes and their 256 values: means of equal steps between the extremes."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    low, high = values.min(), values.max()
    codes = np.minimum((values - low) * (256 / max(high - low, 1e-12)), 255).astype(np.uint8)
    return codes, np.bincount(codes, values, 256) / np.maximum(np.bincount(codes, minlength=256), 1)


class Level:
    """Probabilities of words after contexts, both given by 64-bit hashes.

    All contexts share their first ``bits`` bits.  Contexts keep 32 bits more than their
    number needs, and successors 32 bits: about one in four thousand million is mistaken.
    """

    def __init__(self, bits: int, arrays: dict[str, np.ndarray]):
        self.bits, self.arrays = bits, arrays
        self.contexts = EliasFano(arrays["context_low"], arrays["context_high"])
        self.pointers = EliasFano(arrays["pointer_low"], arrays["pointer_high"])

    @classmethod
    def build(cls, bits: int, contexts: np.ndarray, words: np.ndarray, chances: np.ndarray) -> Level:
        """From one entry per context and next word, in any order."""
        size = 32 + len(contexts).bit_length()
        keys, marks = cls._keys(bits, size, contexts), (words >> np.uint64(32)).astype(np.uint32)
        turn = np.lexsort((marks, keys))
        keys, chances = keys[turn], chances[turn]
        heads = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)).astype(bool) | (np.arange(len(keys)) == 0))
        context = EliasFano.encode(keys[heads], 1 << size)
        pointer = EliasFano.encode(np.append(heads, len(keys)).astype(np.uint64), len(keys) + 1)
        codes, values = quantise(np.log(chances))
        sums = np.add.reduceat(chances, heads) if len(heads) else np.zeros(0)
        return cls(bits, {"context_low": context.low, "context_high": context.high, "pointer_low": pointer.low,
                          "pointer_high": pointer.high, "successors": marks[turn], "codes": codes,
                          "values": np.exp(values), "sums": sums.astype(np.float32), "size": np.array([size])})

    @staticmethod
    def _keys(bits: int, size: int, contexts: np.ndarray) -> np.ndarray:
        return (contexts << np.uint64(bits)) >> np.uint64(64 - size)

    def chances(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The probability of each word after its context; for word 0, of all its successors.

        Equal contexts that stand side by side are looked up once.
        """
        a, result = self.arrays, np.zeros(len(words))
        heads = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        place = self.contexts.find(self._keys(self.bits, int(a["size"][0]), contexts[heads]))
        known = np.flatnonzero(place >= 0)
        runs = np.zeros(len(heads), np.int64), np.zeros(len(heads), np.int64)
        for step, run in enumerate(runs):
            run[known] = self.pointers.at(place[known] + step)
        of = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(contexts)))
        whole = np.flatnonzero((words == 0) & (place >= 0)[of])
        result[whole] = a["sums"][place[of[whole]]]
        asked = np.flatnonzero((words != 0) & (place >= 0)[of])
        begin, end = (run[of[asked]] for run in runs)
        found = search(a["successors"], begin, end, (words[asked] >> np.uint64(32)).astype(np.uint32))
        hits = found >= 0
        result[asked[hits]] = a["values"][a["codes"][found[hits]]]
        return result

    def save(self, path: str) -> None:
        head, place = [], 0
        for name, value in self.arrays.items():
            head.append([name, value.dtype.str, len(value), place])
            place += -(-value.nbytes // 64) * 64
        text = json.dumps([self.bits, head]).encode()
        system, path = file_system(path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            out.write((len(text).to_bytes(8, "little") + text).ljust(-(-(8 + len(text)) // 64) * 64, b"\0"))
            for value in self.arrays.values():
                out.write(value.tobytes().ljust(-(-value.nbytes // 64) * 64, b"\0"))

    @classmethod
    def load(cls, path: str) -> Level:
        system, path = file_system(path)
        if isinstance(system, LocalFileSystem):
            system = LocalFileSystem(use_mmap=True)
        with system.open_input_file(path) as source:
            data: pa.Buffer = source.read_buffer()
        size = int.from_bytes(data[:8].to_pybytes(), "little")
        bits, head = json.loads(data[8:8 + size].to_pybytes())
        base = -(-(8 + size) // 64) * 64
        return cls(bits, {name: np.frombuffer(data, kind, count, base + place) for name, kind, count, place in head})
