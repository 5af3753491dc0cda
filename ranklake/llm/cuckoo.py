"""A cuckoo filter over 16-byte keys: a set that takes insertions and deletions in two bytes a key.

A key's 16-bit tag lies in one of two buckets of four cells.  A membership test
may wrongly say yes (about once in 8,000 tests for each layer), never wrongly no,
as long as only inserted keys are deleted.  When a layer is full, one twice as
large is added.
"""

from __future__ import annotations

import numpy as np

CELLS = 4
FIRST_BUCKETS = 256
MAX_MOVES = 200
MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Built empty, or from the bytes of ``to_bytes``."""

    def __init__(self, data: bytes = b""):
        cells = np.frombuffer(data, np.uint16).copy()
        self.layers = []
        while len(cells):
            n = FIRST_BUCKETS * CELLS << len(self.layers)
            self.layers.append(cells[:n].reshape(-1, CELLS))
            cells = cells[n:]

    def to_bytes(self) -> bytes:
        """The filter's cells, layer after layer."""
        return b"".join(layer.tobytes() for layer in self.layers)

    @staticmethod
    def _tags(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's tag, its hash, and the step between its two buckets."""
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        tags = (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return tags, halves[:, 0], tags.astype(np.uint64) * MIX >> np.uint64(32)

    def insert(self, keys: list[bytes]) -> None:
        """Adds each key once; a key added twice must be deleted twice."""
        for tag, at, step in zip(*[values.tolist() for values in self._tags(keys)]):
            if not self.layers or not self._place(self.layers[-1], tag, at, step):
                self.layers.append(np.zeros((FIRST_BUCKETS << len(self.layers), CELLS), np.uint16))
                self._place(self.layers[-1], tag, at, step)

    @staticmethod
    def _place(layer: np.ndarray, tag: int, at: int, step: int) -> bool:
        last = len(layer) - 1
        moves, bucket = [], at & last
        for turn in range(MAX_MOVES):
            for choice in (bucket, (bucket ^ step) & last):
                free = np.flatnonzero(layer[choice] == 0)
                if len(free):
                    layer[choice, free[0]] = tag
                    return True
            moves.append((choice, turn % CELLS, int(layer[choice, turn % CELLS])))
            layer[choice, turn % CELLS], tag = tag, moves[-1][2]
            step = (tag * int(MIX) & 0xFFFFFFFFFFFFFFFF) >> 32
            bucket = (choice ^ step) & last
        for choice, cell, moved in reversed(moves):  # leaves the layer as it was
            layer[choice, cell] = moved
        return False

    def delete(self, keys: list[bytes]) -> None:
        """Removes keys that were inserted."""
        for tag, at, step in zip(*[values.tolist() for values in self._tags(keys)]):
            for layer in reversed(self.layers):
                last = len(layer) - 1
                found = [(b, c) for b in {at & last, (at ^ step) & last} for c in np.flatnonzero(layer[b] == tag)]
                if found:
                    layer[found[0]] = 0
                    break

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Whether each key may be in the filter."""
        found = np.zeros(len(keys), bool)
        if keys:
            tags, at, step = self._tags(keys)
            for layer in self.layers:
                last = np.uint64(len(layer) - 1)
                for bucket in (at & last, (at ^ step) & last):
                    found |= (layer[bucket] == tags[:, None]).any(axis=1)
        return found
