"""Compressed radix tries over byte strings, which find the owner of each distinct string.

Each terminal node keeps the best owner among the equal strings inserted there
and how many there were.  When a trie holds more bytes than allowed, its
largest subtree goes to a scratch file and later strings under it are appended
there; the file is read back as a trie of its own once the rest is done.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator


class Node:
    """An edge label, the nodes below by their first byte, and the owner and count of a string ending here."""

    __slots__ = ("label", "below", "owner", "count", "spilled")

    def __init__(self, label: bytes, owner=None, count: int = 0):
        self.label, self.below, self.owner, self.count, self.spilled = label, {}, owner, count, None


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes ``label`` shares with ``text`` from ``at``, by halving."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def records(file) -> Iterator[tuple[bytes, tuple, int]]:
    """What a scratch file holds, from its start; the file is closed after."""
    file.seek(0)
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


class OwnerTrie:
    """The smallest owner and the number of insertions of each distinct byte string.

    Owners are tuples compared in their own order.  ``memory_bytes`` bounds the
    label bytes kept in memory, except that a single string always fits.
    """

    #: What a node costs beside its label.
    NODE_BYTES = 300

    def __init__(self, memory_bytes: int = 192 << 20, prefix: bytes = b""):
        self.memory_bytes, self.prefix = memory_bytes, prefix
        self.root, self.held, self.spills = Node(b""), 0, []

    def insert(self, text: bytes, owner: tuple, count: int = 1) -> None:
        node, at = self.root, 0
        while True:
            if node.spilled is not None:
                pickle.dump((text[at:], owner, count), node.spilled)
                return
            if at == len(text):
                node.owner = owner if node.owner is None else min(node.owner, owner)
                node.count += count
                return
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], owner, count)
                self.held += len(text) - at + self.NODE_BYTES
                break
            shared = shared_length(child.label, text, at)
            if shared < len(child.label):
                fork = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.below[child.label[0]] = child
                node.below[text[at]] = child = fork
                self.held += self.NODE_BYTES
            node, at = child, at + shared
        while self.held > self.memory_bytes and self.spill():
            pass

    def size(self, node: Node) -> int:
        total, stack = 0, [node]
        while stack:
            top = stack.pop()
            total += len(top.label) + self.NODE_BYTES
            stack.extend(top.below.values())
        return total

    def spill(self) -> bool:
        """Move the largest subtree below the first fork to a scratch file; False if nothing can move."""
        node, path = self.root, b""
        while len(node.below) == 1 and node.owner is None:
            node = next(iter(node.below.values()))
            if node.spilled is not None:
                return False
            path += node.label
        sizes = {key: self.size(child) for key, child in node.below.items() if child.spilled is None}
        if not sizes:
            return False
        chosen = max(sizes, key=sizes.get)
        child = node.below[chosen]
        file = tempfile.TemporaryFile()
        for text, owner, count in self.walk(child, b""):
            pickle.dump((text[len(child.label):], owner, count), file)
        for inner, path_below in self.spilled_below(child):
            for text, owner, count in records(inner):
                pickle.dump((path_below + text, owner, count), file)
            self.spills = [(known, held) for known, held in self.spills if held is not inner]
        self.held -= sizes[chosen] - len(child.label)
        child.below, child.owner, child.count, child.spilled = {}, None, 0, file
        self.spills.append((path + child.label, file))
        return True

    @staticmethod
    def spilled_below(node: Node) -> Iterator[tuple]:
        """The scratch files of subtrees below a node, each with its path from there."""
        stack = [(child, b"") for child in node.below.values()]
        while stack:
            top, above = stack.pop()
            if top.spilled is not None:
                yield top.spilled, above + top.label
            stack.extend((child, above + top.label) for child in top.below.values())

    @staticmethod
    def walk(node: Node, path: bytes) -> Iterator[tuple[bytes, tuple, int]]:
        stack = [(node, path)]
        while stack:
            top, above = stack.pop()
            text = above + top.label
            if top.owner is not None:
                yield text, top.owner, top.count
            stack.extend((child, text) for child in top.below.values())

    def items(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Every distinct string with its owner and count; the trie is used up."""
        for text, owner, count in self.walk(self.root, b""):
            yield self.prefix + text, owner, count
        self.root, self.held = Node(b""), 0
        while self.spills:
            path, file = self.spills.pop()
            inner = OwnerTrie(self.memory_bytes, self.prefix + path)
            for text, owner, count in records(file):
                inner.insert(text, owner, count)
            yield from inner.items()
