"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are interchangeable, and best fit selects the same bin until no more of them
fit. Packing a histogram therefore gives the same result as packing its items individually.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` consecutive items of the same size to one bin."""

    size: int
    count: int
    bin: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OpenBins:
    """Open bins in a treap (randomized binary search tree), ordered by remaining capacity."""

    def __init__(self):
        self._root = None
        self._priorities = random.Random(0)

    def add(self, remaining: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        node = _Node((remaining, bin_id), self._priorities.random())
        left, right = _split(self._root, node.key)
        self._root = _merge(_merge(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(remaining, bin_id)``, or None if none fits."""
        too_full, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            remaining, bin_id = best_fit.key
            _, candidates = _split(candidates, (remaining, bin_id + 1))
        self._root = _merge(too_full, candidates)
        return best_fit.key if best_fit else None


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack ``(size, count)`` items, largest first, opening a bin only when none has room.

    Ties go to the lowest bin id. An item larger than ``capacity`` gets its own bin.
    """
    bins, n_bins, placements = OpenBins(), 0, []
    for size, count in sorted(histogram, reverse=True):
        while count:
            remaining, bin_id = bins.take_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_bins = max(n_bins, bin_id + 1)
            n_placed = min(count, remaining // size)
            placements.append(Placement(size, n_placed, bin_id))
            bins.add(remaining - n_placed * size, bin_id)
            count -= n_placed
    return placements


def find_balanced_capacity(histogram: Sequence[tuple[int, int]], n_bins: int) -> int:
    """Find a capacity close to the average bin load that packs all items into at most ``n_bins``.

    The search starts from the average load after oversized items are assigned their own bins.
    """
    total_size = sum(size * count for size, count in histogram)
    n_shared_bins = n_bins
    for size, count in sorted(histogram, reverse=True):
        if size * n_shared_bins <= total_size:
            break
        total_size = total_size - size * count
        n_shared_bins = n_shared_bins - count

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.bin < n_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    low = high = -(-total_size // n_shared_bins)
    step = 1
    while not is_feasible(high):
        low, high, step = high + 1, high + step, step * 4
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid + 1, high)
    return high
