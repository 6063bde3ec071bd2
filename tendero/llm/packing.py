"""Best-fit-decreasing bin packing with the bins' free space in a balanced tree."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_LEAF = 256


class FreeSpace:
    """Bins ordered by free space: a two-level balanced tree whose leaves split when full."""

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.firsts: list[tuple[int, int]] = [(0, 0)]

    def add(self, space: int, number: int) -> None:
        at = max(bisect_left(self.firsts, (space, number + 1)) - 1, 0)
        leaf = self.leaves[at]
        insort(leaf, (space, number))
        if len(leaf) > _LEAF:
            half = len(leaf) // 2
            self.leaves.insert(at + 1, leaf[half:])
            self.firsts.insert(at + 1, leaf[half])
            del leaf[half:]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(space, bin)`` of the least space of at least ``size``."""
        at = max(bisect_left(self.firsts, (size, -1)) - 1, 0)
        place = bisect_left(self.leaves[at], (size, -1))
        if place == len(self.leaves[at]):
            at, place = at + 1, 0
        return self._take(at, place) if at < len(self.leaves) and self.leaves[at] else None

    def take_emptiest(self) -> tuple[int, int]:
        """Remove and return the bin with the most space."""
        return self._take(len(self.leaves) - 1, -1)

    def _take(self, at: int, place: int) -> tuple[int, int]:
        found = self.leaves[at].pop(place)
        if not self.leaves[at] and len(self.leaves) > 1:
            del self.leaves[at], self.firsts[at]
        return found


def best_fit(sizes: np.ndarray, capacity: int, bins: int | None = None) -> np.ndarray:
    """Bin of each item: largest items first, each into the tightest bin that holds it.

    An item that fits nowhere opens a new bin. With a fixed number of ``bins`` it
    goes to the emptiest one, which then holds more than ``capacity``.
    """
    placed = np.zeros(len(sizes), np.int64)
    free = FreeSpace()
    for number in range(bins or 0):
        free.add(capacity, number)
    opened = bins or 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = free.take_tightest(size)
        if found is None and bins:
            found = free.take_emptiest()
        if found is None:
            found, opened = (capacity, opened), opened + 1
        placed[item] = found[1]
        free.add(found[0] - size, found[1])
    return placed
