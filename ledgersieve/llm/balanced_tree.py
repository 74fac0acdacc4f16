"""A balanced search tree with O(log n) ceiling lookup (the smallest key at or above a bound)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any


@dataclass(slots=True)
class _Node:
    key: int
    value: Any
    left: "_Node | None" = None
    right: "_Node | None" = None
    height: int = 1


class AVLTree:
    """An AVL tree that allows duplicate keys. Entries with equal keys are popped in FIFO order."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root."""
        return _height(self._root)

    def add(self, key: int, value: Any) -> None:
        """Store ``value`` under ``key``."""
        self._root = _insert(self._root, _Node(key, value))

    def pop_at_least(self, bound: int) -> Any | None:
        """Remove and return the value with the smallest key >= ``bound``, or ``None`` if there is no such key."""
        self._root, removed = _pop_ceiling(self._root, bound)
        return removed.value if removed else None

    def __iter__(self) -> Iterator[Any]:
        return _in_order(self._root)


def _in_order(node: _Node | None) -> Iterator[Any]:
    if node:
        yield from _in_order(node.left)
        yield node.value
        yield from _in_order(node.right)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _set_children(node: _Node, left: _Node | None, right: _Node | None) -> _Node:
    node.left, node.right, node.height = (
        left,
        right,
        1 + max(_height(left), _height(right)),
    )
    return node


def _rotate_left(node: _Node) -> _Node:
    pivot = node.right
    return _set_children(pivot, _set_children(node, node.left, pivot.left), pivot.right)


def _rotate_right(node: _Node) -> _Node:
    pivot = node.left
    return _set_children(
        pivot, pivot.left, _set_children(node, pivot.right, node.right)
    )


def _rebalance(node: _Node, left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        left = _rotate_left(left) if _height(left.right) > _height(left.left) else left
        return _rotate_right(_set_children(node, left, right))
    if _height(right) > _height(left) + 1:
        right = (
            _rotate_right(right)
            if _height(right.left) > _height(right.right)
            else right
        )
        return _rotate_left(_set_children(node, left, right))
    return _set_children(node, left, right)


def _insert(node: _Node | None, new_node: _Node) -> _Node:
    if node is None:
        return new_node
    if new_node.key < node.key:
        return _rebalance(node, _insert(node.left, new_node), node.right)
    return _rebalance(node, node.left, _insert(node.right, new_node))


def _pop_ceiling(node: _Node | None, bound: int) -> tuple[_Node | None, _Node | None]:
    """Remove the first node with key >= ``bound``. Return the updated subtree and the removed node."""
    if node is None:
        return None, None
    if node.key < bound:
        right, removed = _pop_ceiling(node.right, bound)
        return _rebalance(node, node.left, right), removed
    left, removed = _pop_ceiling(node.left, bound)
    if removed:
        return _rebalance(node, left, node.right), removed
    right, successor = _pop_ceiling(node.right, bound)
    return _rebalance(successor, left, right) if successor else left, node
