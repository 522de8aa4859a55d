"""A semi-Markov conditional random field: cuts a sequence into typed segments.

A score is a sum over segments of weights for features of the whole segment,
its type, and the type before it.  Segments of no type are single atoms; the
others have up to ``longest`` atoms.  Dynamic programming finds the best cut
and, for training, the expected features over all cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class SemiMarkov:
    """Weights by feature and type (type 0 is none) and by a type and the next one.

    ``features(sequence, start, end)`` gives the numbers of a segment's features.
    """

    def __init__(self, features: Callable, size: int, types: int, longest: int):
        self.features, self.longest = features, longest
        self.weights, self.turns = np.zeros((size, types)), np.zeros((types, types))

    def segments(self, sequence: Sequence) -> list[list[tuple[int, list[int]]]]:
        """For every end, the starts of the segments that end there with their features."""
        return [[(start, self.features(sequence, start, end)) for start in range(end - 1, max(-1, end - 1 - self.longest), -1)]
                for end in range(1, len(sequence) + 1)]

    def scores(self, start: int, end: int, features: list[int]) -> np.ndarray:
        found = self.weights[features].sum(axis=0)
        if end - start > 1:
            found[0] = -np.inf
        return found

    def best(self, sequence: Sequence) -> list[tuple[int, int, int]]:
        """The typed segments ``(start, end, type)`` of the best cut."""
        reached = [np.array([0.0] + [-np.inf] * (len(self.turns) - 1))]
        back = [None]
        for end, segments in enumerate(self.segments(sequence), 1):
            top, way = np.full(len(self.turns), -np.inf), [None] * len(self.turns)
            for start, features in segments:
                before = reached[start][:, None] + self.turns
                total = before.max(axis=0) + self.scores(start, end, features)
                for kind in np.flatnonzero(total > top):
                    top[kind], way[kind] = total[kind], (start, int(before[:, kind].argmax()))
            reached.append(top)
            back.append(way)
        found, end, kind = [], len(sequence), int(reached[-1].argmax())
        while end:
            start, before = back[end][kind]
            if kind:
                found.append((start, end, kind))
            end, kind = start, before
        return found[::-1]

    def gradient(self, sequence: Sequence, wanted: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The slope of the log-likelihood of the wanted segments: their features less the expected ones."""
        segments = self.segments(sequence)
        forward = [np.array([0.0] + [-np.inf] * (len(self.turns) - 1))]
        scored = []
        for end, starting in enumerate(segments, 1):
            scored.append([(start, features, self.scores(start, end, features)) for start, features in starting])
            forward.append(np.logaddexp.reduce([
                np.logaddexp.reduce(forward[start][:, None] + self.turns, axis=0) + score for start, _, score in scored[-1]]))
        backward = [np.full(len(self.turns), -np.inf) for _ in sequence] + [np.zeros(len(self.turns))]
        total = np.logaddexp.reduce(forward[-1])
        weights, turns = np.zeros_like(self.weights), np.zeros_like(self.turns)
        for end in range(len(sequence), 0, -1):
            for start, features, score in scored[end - 1]:
                after = score + backward[end]
                chance = np.exp(forward[start][:, None] + self.turns + after - total)
                turns -= chance
                np.subtract.at(weights, features, chance.sum(axis=0))
                backward[start] = np.logaddexp(backward[start], np.logaddexp.reduce(self.turns + after, axis=1))
        typed, at, before = {start: (end, kind) for start, end, kind in wanted}, 0, 0
        while at < len(sequence):
            end, kind = typed.get(at, (at + 1, 0))
            np.add.at(weights[:, kind], self.features(sequence, at, end), 1)
            turns[before, kind] += 1
            at, before = end, kind
        return weights, turns

    def fit(self, examples: list[tuple[Sequence, list[tuple[int, int, int]]]], passes: int = 5, rate: float = 0.2,
            seed: int = 0) -> SemiMarkov:
        """Climb the likelihood one example at a time, with steps that shrink for weights that move much."""
        rng = np.random.default_rng(seed)
        moved = np.full_like(self.weights, 1e-6), np.full_like(self.turns, 1e-6)
        for _ in range(passes):
            for number in rng.permutation(len(examples)):
                for value, slope, sum_of in zip((self.weights, self.turns), self.gradient(*examples[number]), moved):
                    sum_of += slope**2
                    value += rate * slope / np.sqrt(sum_of)
        return self
