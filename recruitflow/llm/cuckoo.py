"""A cuckoo filter: a compact set of hashes that also forgets, with rare false hits."""

from __future__ import annotations

import numpy as np

#: Slots by which a bucket grows, and how often an entry may be moved before buckets grow.
SLOTS, MOVES = 4, 200


class CuckooFilter:
    """Holds a 16-bit mark of each 64-bit hash in one of two buckets.

    ``remove`` may only be called for hashes that were added.  The filter never denies a
    hash that it holds; it confirms another one about once in 8,000 tries.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_size(cls, entries: int) -> CuckooFilter:
        """An empty filter that ``entries`` hashes fill to less than two thirds."""
        buckets = 1 << max(0, (max(entries, 1) * 3 // (2 * SLOTS)).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes, width: int) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, width))

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    @property
    def width(self) -> int:
        return self.slots.shape[1]

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & len(self.slots) - 1)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes).view(np.uint64)
        marks = (hashes >> np.uint64(48)).astype(np.int64) % 65535 + 1
        return (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64), marks

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        buckets, marks = self._places(hashes)
        wanted = marks.astype(np.uint16)[:, None]
        return ((self.slots[buckets] == wanted).any(axis=1)
                | (self.slots[self._other(buckets, marks)] == wanted).any(axis=1))

    def add(self, hashes: np.ndarray) -> None:
        buckets, marks = self._places(hashes)
        rows = self.slots.tolist()
        for bucket, mark in zip(buckets.tolist(), marks.tolist()):
            for move in range(MOVES):
                row = rows[bucket]
                if 0 in row:
                    row[row.index(0)] = mark
                    break
                if move:
                    row[move % len(row)], mark = mark, row[move % len(row)]
                bucket = self._other(bucket, mark)
            else:
                rows = [row + [0] * SLOTS for row in rows]
                rows[bucket][-1] = mark
        self.slots = np.array(rows, np.uint16)

    def remove(self, hashes: np.ndarray) -> None:
        buckets, marks = self._places(hashes)
        slots = self.slots.copy()
        for bucket, mark in zip(buckets.tolist(), marks.tolist()):
            for row in (slots[bucket], slots[self._other(bucket, mark)]):
                held = np.flatnonzero(row == mark)
                if len(held):
                    row[held[0]] = 0
                    break
        self.slots = slots
