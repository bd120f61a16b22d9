"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are interchangeable, and the best-fit bin for one remains the best fit until it
cannot hold another. Each step therefore assigns a batch of items, with the same result as assigning
them individually.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

# (item size, item count) pairs.
Histogram = Sequence[tuple[int, int]]

# (remaining capacity, bin id).
OpenBin = tuple[int, int]


class BinAssignment(NamedTuple):
    """An assignment of the next ``items`` items, in decreasing size order, to ``bin``."""

    items: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign items of positive size to bins. An item that exceeds the capacity gets its own bin."""
    open_bins = OpenBinTree()
    assignments = []
    num_bins = 0
    for size, count in sorted(histogram, reverse=True):
        while count:
            free_space, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_assigned = min(count, free_space // size)
            assignments.append(BinAssignment(num_assigned, bin_id))
            count -= num_assigned
            if free_space > num_assigned * size:
                open_bins.add((free_space - num_assigned * size, bin_id))
    return assignments


def find_min_capacity(histogram: Histogram, max_bins: int) -> int:
    """Search for the minimum capacity, within 0.01%, that needs at most ``max_bins`` bins."""
    total_size = sum(size * count for size, count in histogram)
    remaining_bins = max_bins
    # An item larger than the mean bin load gets its own bin; the others share the remaining bins.
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_bins <= total_size or count >= remaining_bins:
            break
        total_size = total_size - size * count
        remaining_bins = remaining_bins - count

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.bin < max_bins
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    high = max(1, -(-total_size // remaining_bins))
    tolerance = max(1, high // 10_000)
    low, step = high - 1, tolerance
    while not is_feasible(high):
        low, high, step = high, high + step, 2 * step
    while high - low > tolerance:
        mid = (high + low) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


@dataclass(frozen=True, slots=True)
class _Node:
    left: Self | None
    room: OpenBin
    right: Self | None
    height: int


class OpenBinTree:
    """An AVL tree of open bins, ordered by remaining capacity and then by bin id."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, open_bin: OpenBin) -> None:
        """Insert an open bin."""
        self._root = _insert(self._root, open_bin)

    def take_tightest(self, size: int) -> OpenBin | None:
        """Remove and return the bin with the least free space that fits ``size``, if any."""
        node, best_fit = self._root, None
        while node:
            fits = node.room[0] >= size
            best_fit, node = (node.room, node.left) if fits else (best_fit, node.right)
        if best_fit:
            self._root = _delete(self._root, best_fit)
        return best_fit


def _insert(node: _Node | None, key: OpenBin) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.room:
        return _rebalance(_insert(node.left, key), node.room, node.right)
    return _rebalance(node.left, node.room, _insert(node.right, key))


def _delete(node: _Node, key: OpenBin) -> _Node | None:
    if key < node.room:
        return _rebalance(_delete(node.left, key), node.room, node.right)
    if key > node.room:
        return _rebalance(node.left, node.room, _delete(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.room, _delete(node.right, successor.room))


def _rebalance(left: _Node | None, key: OpenBin, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left.left, left.room, left.right)
        return _rotate_right(left, key, right)
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right.left, right.room, right.right)
        return _rotate_left(left, key, right)
    return _make_node(left, key, right)


def _rotate_left(left: _Node | None, key: OpenBin, right: _Node) -> _Node:
    return _make_node(_make_node(left, key, right.left), right.room, right.right)


def _rotate_right(left: _Node, key: OpenBin, right: _Node | None) -> _Node:
    return _make_node(left.left, left.room, _make_node(left.right, key, right))


def _make_node(left: _Node | None, key: OpenBin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
