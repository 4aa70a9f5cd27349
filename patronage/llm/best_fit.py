"""Best-fit-decreasing bin packing (Johnson, 1973) within a single task, in O(n log n) time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# (free capacity, bin index)
_Bin = tuple[int, int]


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin index, placing items largest first in the fullest bin with enough free capacity.

    An item that fits in no existing bin opens a new one, even if it exceeds ``capacity``. Once ``max_bins`` is
    reached, it overfills the least loaded bin instead. Ties are broken by lowest item index and lowest bin index.
    """
    assignments = [0] * len(sizes)
    tree = None
    num_bins = 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        tree, best_bin = _pop_best_fit(tree, sizes[item])
        if best_bin is None and num_bins == max_bins:
            tree, best_bin = _pop_best_fit(tree, _max_free_capacity(tree))
        if best_bin is None:
            best_bin = (capacity, num_bins)
            num_bins = num_bins + 1
        free_capacity, assignments[item] = best_bin
        tree = _insert(tree, (free_capacity - sizes[item], assignments[item]))
    return assignments


def balanced_capacity(
    sizes: Sequence[int], num_bins: int, total: int | None = None
) -> int:
    """Return the average load per bin after assigning each item that exceeds it to a dedicated bin.

    If the ``total`` size of all items is given, ``sizes`` only needs to contain the ``num_bins`` largest.
    """
    total = total or sum(sizes)
    for size in sorted(sizes, reverse=True):
        if size * num_bins <= total:
            break
        total, num_bins = total - size, num_bins - 1
    return total // num_bins


@dataclass(slots=True)
class _Node:
    """A node of the AVL tree that orders bins by free capacity."""

    entry: _Bin
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


def _insert(node: _Node | None, entry: _Bin) -> _Node:
    if node is None:
        return _Node(entry)
    if entry < node.entry:
        return _rebalance(node.entry, _insert(node.left, entry), node.right)
    return _rebalance(node.entry, node.left, _insert(node.right, entry))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, _Bin | None]:
    """Remove the fullest bin that fits ``size``. Return the updated tree and that bin (None if no bin fits)."""
    if node is None:
        return None, None
    if node.entry[0] < size:
        right, best_bin = _pop_best_fit(node.right, size)
        return _rebalance(node.entry, node.left, right) if best_bin else node, best_bin
    left, best_bin = _pop_best_fit(node.left, size)
    if best_bin:
        return _rebalance(node.entry, left, node.right), best_bin
    right, successor = _pop_best_fit(node.right, size)
    return _rebalance(successor, left, right) if successor else left, node.entry


def _max_free_capacity(node: _Node) -> int:
    return _max_free_capacity(node.right) if node.right else node.entry[0]


def _rebalance(entry: _Bin, left: _Node | None, right: _Node | None) -> _Node:
    """Join two subtrees under ``entry``, rotating if needed. Their heights must differ by at most two."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.entry, left.left, _make_node(entry, inner, right))
        return _make_node(
            inner.entry,
            _make_node(left.entry, left.left, inner.left),
            _make_node(entry, inner.right, right),
        )
    if balance_factor < -1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(right.entry, _make_node(entry, left, inner), right.right)
        return _make_node(
            inner.entry,
            _make_node(entry, left, inner.left),
            _make_node(right.entry, inner.right, right.right),
        )
    return _make_node(entry, left, right)


def _make_node(entry: _Bin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(entry, left, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
