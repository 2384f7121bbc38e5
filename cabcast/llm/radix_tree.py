"""An adaptive radix tree (Leis, Kemper and Neumann, 2013), used as a per-task in-memory key index.

Each node branches on one byte and stores its children in the smallest of four layouts that fits them.
Non-branching paths are compressed, so the node count depends on the number of keys, not their length.
"""

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix
from typing import Any


class SortedChildren:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel sorted array of their key bytes."""

    __slots__ = ("capacity", "_bytes", "_nodes")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self._bytes = bytearray()
        self._nodes = []

    def __iter__(self) -> Iterator["Node"]:
        return iter(self._nodes)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[slot] if (slot := self._bytes.find(byte)) >= 0 else None

    def put(self, byte: int, node: "Node") -> bool:
        if (slot := self._bytes.find(byte)) >= 0:
            self._nodes[slot] = node
        elif len(self._nodes) < self.capacity:
            slot = bisect_left(self._bytes, byte)
            self._bytes.insert(slot, byte)
            self._nodes.insert(slot, node)
        return slot >= 0

    def larger(self) -> "SortedChildren | IndexedChildren":
        return SortedChildren(16) if self.capacity < 16 else IndexedChildren()


class IndexedChildren:
    """Node48 layout: up to 48 children, with a 256-byte lookup table from key byte to slot."""

    __slots__ = ("_slots", "_nodes")
    capacity = 48

    def __init__(self):
        self._slots, self._nodes = bytearray(256), [None]

    def __iter__(self) -> Iterator["Node"]:
        return (self._nodes[slot] for slot in self._slots if slot)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[self._slots[byte]]

    def put(self, byte: int, node: "Node") -> bool:
        if self._slots[byte]:
            self._nodes[self._slots[byte]] = node
        elif len(self._nodes) <= self.capacity:
            self._slots[byte] = len(self._nodes)
            self._nodes.append(node)
        return self._slots[byte] > 0

    def larger(self) -> "DirectChildren":
        return DirectChildren()


class DirectChildren:
    """Node256 layout: children indexed directly by key byte."""

    __slots__ = ("_nodes",)
    capacity = 256

    def __init__(self):
        self._nodes = [None] * self.capacity

    def __iter__(self) -> Iterator["Node"]:
        return filter(None, self._nodes)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[byte]

    def put(self, byte: int, node: "Node") -> bool:
        self._nodes[byte] = node
        return True


class Node:
    """The subtree of keys with the prefix ``key[:end]``. ``Node()`` creates the root of an empty tree.

    ``first`` is the first value inserted into the subtree, and ``value`` is the value of the key that ends here.
    """

    __slots__ = ("key", "end", "first", "value", "children")

    def __init__(self, key: bytes = b"", end: int = 0, first: Any = None):
        self.key = key
        self.end = end
        self.first = first
        self.value = None
        self.children = SortedChildren()

    def insert(self, key: bytes, value: Any) -> None:
        """Store ``value`` under ``key``, which may be a prefix of other keys."""
        parent = self
        while (start := parent.end) < len(key):
            node = parent.children.get(key[start])
            if node is None:
                node = parent._adopt(Node(key, len(key), value))
            elif (edge_label := node.key[start : node.end]) != key[start : node.end]:
                split_node = Node(
                    node.key,
                    start + len(commonprefix([edge_label, key[start : node.end]])),
                    node.first,
                )
                split_node._adopt(node)
                node = parent._adopt(split_node)
            parent = node
        parent.value = value

    def _adopt(self, child: "Node") -> "Node":
        if not self.children.put(child.key[self.end], child):
            old_children, self.children = self.children, self.children.larger()
            for node in (*old_children, child):
                self.children.put(node.key[self.end], node)
        return child
