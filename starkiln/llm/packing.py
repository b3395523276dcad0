"""Best-fit-decreasing bin packing of a histogram of sizes.

Items of one size are interchangeable, and the tightest bin that takes one of them stays the tightest until it is
full. So they are placed in runs, and the work grows with the distinct sizes and the bins, not with the items.
"""

from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Of the items of this `size`, numbered from 0, those from `first` to before `stop` go into `bin`."""

    size: int
    first: int
    stop: int
    bin: int


class _Node(NamedTuple):
    entry: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


class OpenBins:
    """The bins that have room left, in an AVL tree ordered by that room and then by their number."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, room: int, number: int) -> None:
        self._root = _insert(self._root, (room, number))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least room that still holds `size`, and return its room and number."""
        self._root, entry = _pop_best_fit(self._root, size)
        return entry


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack `counts[size]` items of each size, largest first. An item beyond the capacity gets a bin of its own."""
    open_bins, runs, opened = OpenBins(), [], 0
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            room, number = open_bins.take_tightest(size) or (capacity, opened)
            taken = min(
                counts[size] - placed, max(1, room // size) if size else counts[size]
            )
            runs.append(Run(size, placed, placed + taken, number))
            placed = placed + taken
            opened = max(opened, number + 1)
            if room >= taken * size:
                open_bins.add(room - taken * size, number)
    return runs


def find_bin_capacity(counts: Mapping[int, int], bins: int) -> int:
    """A capacity at which the items just fit into this many bins, which fills the bins about equally.

    The search starts at the mean load, leaving out items that need a bin of their own, and doubles its steps.
    """

    def fits(capacity: int) -> bool:
        return all(run.bin < bins for run in best_fit_decreasing(counts, capacity))

    load = sum(size * count for size, count in counts.items())
    shared_bins = bins
    for size in sorted(counts, reverse=True):
        if size * shared_bins <= load:
            break
        load = load - size * counts[size]
        shared_bins = shared_bins - counts[size]
    lowest, step = max(1, -(-load // shared_bins)), 1
    while not fits(lowest + step - 1):
        lowest, step = lowest + step, 2 * step
    return lowest + bisect_left(range(lowest, lowest + step - 1), True, key=fits)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(
    entry: tuple[int, int], left: _Node | None, right: _Node | None
) -> _Node:
    return _Node(entry, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(
    entry: tuple[int, int], left: _Node | None, right: _Node | None
) -> _Node:
    """A node over two subtrees whose heights differ by at most two, rotated so that they differ by at most one."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.entry, left.left, _make_node(entry, inner, right))
        return _make_node(
            inner.entry,
            _make_node(left.entry, left.left, inner.left),
            _make_node(entry, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(right.entry, _make_node(entry, left, inner), right.right)
        return _make_node(
            inner.entry,
            _make_node(entry, left, inner.left),
            _make_node(right.entry, inner.right, right.right),
        )
    return _make_node(entry, left, right)


def _insert(node: _Node | None, entry: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(entry, None, None)
    if entry < node.entry:
        return _rebalance(node.entry, _insert(node.left, entry), node.right)
    return _rebalance(node.entry, node.left, _insert(node.right, entry))


def _pop_best_fit(
    node: _Node | None, size: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    if node is None:
        return None, None
    if node.entry[0] < size:
        right, found = _pop_best_fit(node.right, size)
        return _rebalance(node.entry, node.left, right), found
    left, found = _pop_best_fit(node.left, size)
    if found:
        return _rebalance(node.entry, left, node.right), found
    right, successor = _pop_best_fit(node.right, size)
    return _rebalance(successor, left, right) if successor else left, node.entry
