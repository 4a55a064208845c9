"""An FM-index over word sequences: backward search through a wavelet tree."""

from __future__ import annotations

import numpy as np

from recruitflow.llm.suffixes import sort_suffixes


class WaveletTree:
    """Ranks of any symbol in a sequence, from one bit row per binary digit.

    Each row holds the sequence's next digit, after a stable partition by the digits
    before it; ``zeros`` counts the zero digits before each place.
    """

    def __init__(self, symbols: np.ndarray, digits: int):
        self._rows: list[tuple[int, np.ndarray, int]] = []
        for digit in reversed(range(digits)):
            zero = (symbols >> digit) & 1 == 0
            zeros = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(zero, out=zeros[1:])
            self._rows.append((digit, zeros, int(zeros[-1])))
            symbols = np.concatenate([symbols[zero], symbols[~zero]])

    def ranges(self, symbols: np.ndarray, begin: np.ndarray,
               end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map place ranges to the ranges of each symbol's occurrences in symbol order."""
        for digit, zeros, total in self._rows:
            one = (symbols >> digit) & 1 == 1
            low, high = zeros[begin], zeros[end]
            begin = np.where(one, total + begin - low, low)
            end = np.where(one, total + end - high, high)
        return begin, end


def _order_by_digits(count: int, digits: int) -> np.ndarray:
    """Where the tree's last partition puts symbol 0, 1, ...: least digit decides first."""
    symbols = np.arange(count)
    reversed_digits = np.zeros(count, np.int64)
    for digit in range(digits):
        reversed_digits |= ((symbols >> digit) & 1) << (digits - 1 - digit)
    return np.argsort(reversed_digits)


class FMIndex:
    """Weighted occurrences of word sequences within a group of passages."""

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, depth: int):
        """``symbols`` are dense ids; searches of up to ``depth`` symbols are answered."""
        count = int(symbols.max()) + 1
        digits = max(1, (count - 1).bit_length())
        pairs = (symbols.astype(np.uint64) << np.uint64(32))
        pairs[:-1] |= symbols[1:].astype(np.uint64) + np.uint64(1)
        order = sort_suffixes(pairs, 2, depth)
        self._tree = WaveletTree(symbols[order - 1], digits)
        totals = np.bincount(symbols, minlength=count)
        self._first = np.cumsum(totals) - totals
        by_digits = _order_by_digits(count, digits)
        self._shift = np.empty(count, np.int64)  # from the tree's last row to suffix order
        self._shift[by_digits] = np.cumsum(totals[by_digits]) - totals[by_digits]
        self._shift = self._first - self._shift
        self._totals = totals
        self._weight = np.concatenate([[0], np.cumsum(weights[order])])

    def matching_statistics(self, symbols: np.ndarray, ends: np.ndarray, limit: int) -> np.ndarray:
        """Length, up to ``limit``, of the longest sequence before each end that occurs twice."""
        lengths = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        last = symbols[ends - 1]
        begin = self._first[last]
        end = begin + self._totals[last]
        for step in range(1, limit + 1):
            several = self._weight[end] - self._weight[begin] > 1
            live, begin, end = live[several], begin[several], end[several]
            lengths[live] = step
            if step == limit or not len(live):
                break
            places = ends[live] - 1 - step
            inside = places >= 0
            live, begin, end = live[inside], begin[inside], end[inside]
            word = symbols[places[inside]]
            begin, end = self._tree.ranges(word, begin, end)
            begin, end = begin + self._shift[word], end + self._shift[word]
        return lengths


def repeated_windows(words: np.ndarray, firsts: np.ndarray, weights: np.ndarray,
                     length: int) -> np.ndarray:
    """Mark each start of ``length`` words whose sequence occurs again among the passages.

    ``words`` are word hashes, ``firsts`` bounds the passages, and each passage stands
    for ``weights`` equal ones.
    """
    lengths = np.diff(firsts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(words)) + owner + 1
    symbols = np.zeros(len(words) + len(lengths) + 1, np.int64)  # 0 parts the passages
    symbols[places] = np.unique(words, return_inverse=True)[1] + 1
    weight = np.zeros(len(symbols), np.int64)
    weight[places] = weights[owner]
    starts = np.flatnonzero(np.arange(len(words)) + length <= firsts[owner + 1])
    index = FMIndex(symbols, weight, length)
    found = index.matching_statistics(symbols, places[starts] + length, length)
    repeated = np.zeros(len(words), bool)
    repeated[starts[found >= length]] = True
    return repeated
