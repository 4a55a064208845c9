"""Suffix order and Burrows-Wheeler interval expansion over one block of text."""

from __future__ import annotations

import numpy as np


def sort_suffixes(keys: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Suffix starts ordered by their first ``depth`` symbols, by prefix doubling.

    ``keys`` orders every suffix by its first ``reach`` symbols.  Each step sorts
    only the suffixes that still tie.  Suffixes equal to that depth stay in any order.
    """
    count = len(keys)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    heads = np.ones(count, bool)
    heads[1:] = sorted_keys[1:] != sorted_keys[:-1]
    rank = np.zeros(count + depth * 2 + reach, np.int64)  # past the end: least
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(count), 0)) + 1
    while reach < depth:
        ends = np.append(heads[1:], True)
        tied = np.flatnonzero(~(heads & ends))
        if not len(tied):
            break
        suffixes = order[tied]
        pair = (rank[suffixes] << 32) | rank[suffixes + reach]
        turn = np.argsort(pair)
        suffixes, pair = suffixes[turn], pair[turn]
        order[tied] = suffixes
        new = np.ones(len(tied), bool)
        new[1:] = pair[1:] != pair[:-1]
        heads[tied] = new
        rank[suffixes] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + 1
        reach *= 2
    return order


def _expand(begin: np.ndarray, end: np.ndarray, last: np.ndarray,
            following: np.ndarray, preceding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals of every one-symbol backward extension of the given intervals."""
    single = end - begin == 1
    left, right = [last[begin[single]]], [last[begin[single]] + 1]
    begin, end = begin[~single], end[~single]
    if len(begin):
        sizes = end - begin
        owner = np.repeat(np.arange(len(begin)), sizes)
        places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[owner]
        # First and last place of each preceding symbol in an interval; both lists
        # come in the same order of interval and symbol, so they pair up.
        for edge, out, step in ((preceding[places] < begin[owner], left, 0),
                                (following[places] >= end[owner], right, 1)):
            pair = np.sort((owner[edge] << 32) | last[places[edge]])
            out.append((pair & 0xFFFFFFFF) + step)
    return np.concatenate(left), np.concatenate(right)


def common_prefix_borders(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and where neighbours in it share fewer than ``length`` bytes.

    Works on the Burrows-Wheeler transform alone: intervals of ever longer strings
    are extended backwards, breadth first, so borders appear by increasing common
    prefix, and the search stops at ``length``.  Strings of up to eight bytes are
    compared as machine words, which gives the first intervals.
    """
    count = len(text)
    seed = min(8, length)
    padded = np.zeros(count + 8, np.uint64)
    padded[:count] = text
    keys = np.zeros(count, np.uint64)
    for step in range(seed):
        keys = (keys << np.uint64(8)) | padded[step:step + count]
    order = sort_suffixes(keys, seed, length)
    before = text[order - 1]  # the first suffix is preceded by the text's last byte
    by_symbol = np.argsort(before, kind="stable")
    last = np.empty(count, np.int64)
    last[by_symbol] = np.arange(count)
    following, preceding = np.full(count, count), np.full(count, -1)
    alike = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following[by_symbol[:-1][alike]] = by_symbol[1:][alike]
    preceding[by_symbol[1:][alike]] = by_symbol[:-1][alike]

    keys = keys[order]
    borders = np.zeros(count + 1, bool)
    borders[[0, count]] = True
    borders[1:-1] = keys[1:] != keys[:-1]
    edges = np.flatnonzero(borders)
    begin, end = edges[:-1], edges[1:]
    near = np.ones(len(end), bool)  # the next string differs in its last byte only
    near[:-1] = (keys[end[:-1]] ^ keys[end[:-1] - 1]) < 256
    begin, end = begin[near], end[near]
    for _ in range(seed, length):
        if not len(begin):
            break
        begin, end = _expand(begin, end, last, following, preceding)
        fresh = ~borders[end]
        begin, end = begin[fresh], end[fresh]
        borders[end] = True
    return order, borders


def repeated_windows(text: np.ndarray, firsts: np.ndarray, weights: np.ndarray,
                     length: int) -> np.ndarray:
    """Mark each start of a ``length``-byte string that occurs again within ``text``.

    ``firsts`` bounds the passages; each stands for ``weights`` equal ones.  No
    string crosses a passage's end.
    """
    lengths = np.diff(firsts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    # 0xFF occurs in no UTF-8 text, so it parts the passages.
    parted = np.full(len(text) + len(lengths), 0xFF, np.uint8)
    places = np.arange(len(text)) + owner
    parted[places] = text
    inside = np.zeros(len(parted), bool)
    inside[places] = np.arange(len(text)) + length <= firsts[owner + 1]
    weight = np.zeros(len(parted), np.int64)
    weight[places] = weights[owner]
    order, borders = common_prefix_borders(parted, length)
    heads = np.flatnonzero(borders[:-1])
    total = np.add.reduceat(weight[order], heads)
    several = np.zeros(len(parted), bool)
    several[order] = np.repeat(total > 1, np.diff(np.append(heads, len(parted))))
    return (several & inside)[places]
