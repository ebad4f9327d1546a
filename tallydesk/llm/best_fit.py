"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one of them remains the best fit until
it has no space for another. Each run of items is therefore placed in one step, with the same result as
placing them individually, and the cost depends on the number of sizes and bins rather than items.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of the items in ``[first, end)``, indexed by descending size, to ``bin``."""

    first: int
    end: int
    bin: int


class _Node(NamedTuple):
    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


class FreeSpaceTree:
    """AVL tree of open bins, ordered by free space and then by bin id."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        self._root = _insert(self._root, (free_space, bin_id))

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``size`` and return its (free space, bin id), or None if no bin fits."""
        self._root, best_fit = _pop_ceiling(self._root, size)
        return best_fit


def pack(histogram: Iterable[tuple[int, int]], capacity: int) -> list[Placement]:
    """Pack items given as (size, count) pairs in descending size order. An oversized item gets its own bin."""
    placements: list[Placement] = []
    end = 0
    for bin_id, count in _iter_packing_steps(histogram, capacity):
        first = (
            placements.pop().first
            if placements and placements[-1].bin == bin_id
            else end
        )
        end += count
        placements.append(Placement(first, end, bin_id))
    return placements


def find_min_capacity(histogram: Sequence[tuple[int, int]], max_bins: int) -> int:
    """Binary search for a capacity close to an even split at which ``pack`` uses at most ``max_bins`` bins."""

    def is_feasible(capacity: int) -> bool:
        return all(
            bin_id < max_bins for bin_id, _ in _iter_packing_steps(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_bins = max_bins
    for size, count in histogram:
        if size * remaining_bins <= remaining_size:
            break
        # An item larger than the average bin load gets its own bin, and the rest share the remaining bins.
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count
    lower_bound = max(-(-remaining_size // remaining_bins), 1) - 1
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step := step // 2:
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _iter_packing_steps(
    histogram: Iterable[tuple[int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, item count) for each packing step."""
    open_bins, num_bins = FreeSpaceTree(), 0
    for size, count in histogram:
        while count:
            free_space, bin_id = open_bins.pop_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_placed = max(min(count, free_space // size), 1)
            if free_space > num_placed * size:
                open_bins.add(free_space - num_placed * size, bin_id)
            count -= num_placed
            yield bin_id, num_placed


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, max(_height(left), _height(right)) + 1)


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) > _height(left.left):
            return _make_node(
                inner.key,
                _make_node(left.key, left.left, inner.left),
                _make_node(key, inner.right, right),
            )
        return _make_node(left.key, left.left, _make_node(key, inner, right))
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) > _height(right.right):
            return _make_node(
                inner.key,
                _make_node(key, left, inner.left),
                _make_node(right.key, inner.right, right.right),
            )
        return _make_node(right.key, _make_node(key, left, inner), right.right)
    return _make_node(key, left, right)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if not node:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, min_space: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest key with at least ``min_space`` free, and return the new tree and that key (or None)."""
    if not node:
        return None, None
    if node.key[0] < min_space:
        right, ceiling_key = _pop_ceiling(node.right, min_space)
        return _rebalance(node.key, node.left, right), ceiling_key
    left, ceiling_key = _pop_ceiling(node.left, min_space)
    if ceiling_key:
        return _rebalance(node.key, left, node.right), ceiling_key
    right, successor = _pop_ceiling(node.right, min_space)
    return (_rebalance(successor, left, right) if successor else left), node.key
