"""A trie over letter counts that finds words one edit apart, for many words at once.

Words are arranged by a block, which near words share, and then by how many
letters they have of each letter group.  One inserted, deleted or replaced
letter leaves at most one letter too many and one too few, so a search goes
down the trie with a budget of one each.  The words it reaches are compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemark.llm.text import ragged

#: Letters whose code points agree modulo this number form a group.
GROUPS = 16
#: Searches that go down the trie together, and letters compared at a time.
TOGETHER, COMPARED = 1 << 18, 1 << 23


class Letters(NamedTuple):
    """The code points of many words in one array, with each word's start and size."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return cls(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes, sizes)

    def counts(self) -> np.ndarray:
        """How many letters of each group every word has."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cells = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(self.sizes) * GROUPS)
        return cells.reshape(-1, GROUPS)

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many letters each pair of words has in common at the start and at the end."""
        least = np.minimum(self.sizes[a], self.sizes[b])
        begin = np.cumsum(least) - least
        place = np.arange(least.sum()) - np.repeat(begin, least)
        whole = np.repeat(least, least)

        def differ(shift_a, shift_b):
            return self.codes[ragged(self.starts[a] + shift_a, least)] != self.codes[ragged(self.starts[b] + shift_b, least)]

        first = np.minimum.reduceat(np.where(differ(0, 0), place, whole), begin)
        last = np.maximum.reduceat(np.where(differ(self.sizes[a] - least, self.sizes[b] - least), place, -1), begin)
        return first, least - 1 - last


class CountTrie:
    """The stored words by block and letter counts; each level maps a node and a count to a node."""

    def __init__(self, blocks: np.ndarray, counts: np.ndarray, stored: np.ndarray):
        self.blocks, self.counts = blocks, counts
        self.span = int(counts.max(initial=0)) + 3
        order = np.lexsort((*counts[stored].T[::-1], blocks[stored]))
        self.words = stored[order]
        self.roots, node = np.unique(blocks[self.words], return_inverse=True)
        self.levels = []
        for group in range(counts.shape[1]):
            edges, node = np.unique(self._edge(node, self.words, group), return_inverse=True)
            self.levels.append(edges)
        self.leaf_sizes = np.bincount(node)
        self.leaf_starts = np.cumsum(self.leaf_sizes) - self.leaf_sizes

    def _edge(self, node: np.ndarray, word: np.ndarray, group: int) -> np.ndarray:
        return node * self.span + self.counts[word, group] + 1

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of one of the words and a stored word of its block whose counts are within the budget."""
        node, found = _look_up(self.roots, self.blocks[words])
        budget = np.ones(found.sum(), dtype=bool)
        waiting = [(0, words[found], node[found], budget, budget)]
        while waiting:
            level, *state = waiting.pop()
            if len(state[0]) > TOGETHER:
                half = len(state[0]) // 2
                waiting += [(level, *(x[half:] for x in state)), (level, *(x[:half] for x in state))]
            elif level < len(self.levels):
                waiting.append((level + 1, *self._down(level, *state)))
            else:
                word, node = state[:2]
                sizes = self.leaf_sizes[node]
                yield np.repeat(word, sizes), self.words[ragged(self.leaf_starts[node], sizes)]

    def _down(self, level, word, node, surplus, deficit):
        """One level down: by the word's own count, or by one more or one less while the budget lasts."""
        parts = []
        for step, may in ((0, slice(None)), (1, surplus), (-1, deficit)):
            child, found = _look_up(self.levels[level], self._edge(node[may], word[may], level) + step)
            parts.append((word[may][found], child[found], surplus[may][found] & (step != 1), deficit[may][found] & (step != -1)))
        return (np.concatenate(x) for x in zip(*parts))


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted values are among sorted keys, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def near_pairs(words: list[str], blocks: np.ndarray, stored: np.ndarray, searching: np.ndarray,
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each searching word with every stored word of its block that is one edit away, and how many letters both begin with.

    ``blocks`` numbers each word's block; ``stored`` and ``searching`` are positions of words.
    """
    letters = Letters.of(words)
    for word, other in CountTrie(blocks, letters.counts(), stored).search(searching):
        least = np.minimum(letters.sizes[word], letters.sizes[other])
        part = np.cumsum(least) // COMPARED
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(word)]
        for start, end in zip(cuts, cuts[1:]):
            a, b = word[start:end], other[start:end]
            if not len(a):
                continue
            first, last = letters.ends(a, b)
            longest = np.maximum(letters.sizes[a], letters.sizes[b])
            near = (first + last >= longest - 1) & (first < longest)
            yield a[near], b[near], first[near]
