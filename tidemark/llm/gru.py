"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word of a window enters as a vector for the word beside a vector for its
characters, made up from those of its four-character parts.  Both directions run over the
window, attention weighs the states, and a logistic unit scores their mean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes that belong to a word in lower-cased UTF-8: letters, digits and all beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
#: Rows of the tables of word and character vectors, as powers of two.
WORD_BITS, PART_BITS = 15, 15


class Words(NamedTuple):
    """The words of several texts in a row: table rows of each word and its parts."""

    word: np.ndarray      # row of each word
    part: np.ndarray      # rows of the parts of all words in a row
    parts: np.ndarray     # how many parts each word has
    counts: np.ndarray    # how many words each text has


def read_words(texts: list[str]) -> Words:
    """Cut texts into words and look up the table rows of each word and of its four-byte parts."""
    encoded = [text.lower().encode() for text in texts]
    codes = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0\0\0\0", dtype=np.uint8)
    inside = IN_WORD[codes]
    codes = np.where(inside, codes, 0).astype(np.uint32)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    part = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | np.where(codes[2:-1] > 0, codes[3:], 0) << 24
    parts = np.maximum(end - first - 1, 1)
    ends = np.cumsum(parts)
    at = np.repeat(first - 1 - ends + parts, parts) + np.arange(ends[-1] if len(ends) else 0)
    part = part[at] * np.uint32(2654435761)
    mixed = (part.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    word = np.add.reduceat(mixed, ends - parts) * np.uint64(0xBF58476D1CE4E5B9) if len(ends) else mixed
    texts_end = np.cumsum([len(t) + 1 for t in encoded]) + 1
    return Words((word >> np.uint64(64 - WORD_BITS)).astype(np.int64), (part >> np.uint32(32 - PART_BITS)).astype(np.int64),
                 parts, np.diff(np.searchsorted(first, texts_end), prepend=0))


def windows(counts: np.ndarray, length: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, the size and the text of every window.

    Windows begin every ``stride`` words, and the last one ends with its text;
    a text of fewer words than ``length`` has one shorter window.
    """
    number = np.maximum(0, -(-(counts - length) // stride)) + 1
    text = np.repeat(np.arange(len(counts)), number)
    ends = np.cumsum(number)
    step = np.arange(len(text)) - np.repeat(ends - number, number)
    start = np.minimum(step * stride, np.maximum(counts - length, 0)[text])
    return (np.cumsum(counts) - counts)[text] + start, np.minimum(counts, length)[text], text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The parameters as arrays by name, and how to score windows and learn from them."""

    def __init__(self, length: int, inputs: int = 8, states: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape, scale=None):
            return rng.normal(0, scale or shape[-2] ** -0.5, shape).astype(np.float32)

        self.length, self.states = length, states
        self.values = {
            "word": start(1 << WORD_BITS, inputs, scale=0.1), "part": start(1 << PART_BITS, inputs, scale=0.1),
            "enter": start(2, 2 * inputs, 3 * states), "shift": np.zeros((2, 1, 3 * states), np.float32),
            "stay": start(2, states, 3 * states), "look": start(2 * states, states), "weigh": start(states, 1),
            "out": start(2 * states, 1), "bias": np.zeros(1, np.float32),
        }

    def embed(self, word: np.ndarray, part: np.ndarray, parts: np.ndarray) -> np.ndarray:
        if not len(word):
            return np.zeros((0, 2 * self.values["word"].shape[1]), np.float32)
        spelled = np.add.reduceat(self.values["part"][part], np.cumsum(parts) - parts, axis=0)
        return np.concatenate([self.values["word"][word], spelled / np.sqrt(parts, dtype=np.float32)[:, None]], axis=1)

    def run(self, gates: np.ndarray, at: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """The logit of each window, and what learning needs.

        ``gates`` are the inputs of both directions for each word, ``at`` the
        word at each step of each window, ``there`` whether there is one.
        """
        v, size = self.values, self.states
        steps, state = [], np.zeros((2, at.shape[1], size), np.float32)
        outputs = np.empty((len(at), 2, at.shape[1], size), np.float32)
        for t in range(len(at)):
            back = len(at) - 1 - t
            entered = np.stack([gates[0][at[t]], gates[1][at[back]]])
            on = np.stack([there[t], there[back]])[:, :, None]
            stayed = state @ v["stay"]
            both = sigmoid(entered[..., :2 * size] + stayed[..., :2 * size])
            hold, reset = both[..., :size], both[..., size:]
            new = np.tanh(entered[..., 2 * size:] + reset * stayed[..., 2 * size:])
            if keep:
                steps.append((state, hold, reset, new, stayed[..., 2 * size:], on))
            state = np.where(on, new + hold * (state - new), state)
            outputs[t, 0], outputs[back, 1] = state[0], state[1]
        seen = np.concatenate([outputs[:, 0], outputs[:, 1]], axis=-1)
        looked = np.tanh(seen @ v["look"])
        weight = np.where(there, (looked @ v["weigh"])[..., 0], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, seen)
        return (pooled @ v["out"])[:, 0] + v["bias"], {"steps": steps, "seen": seen, "looked": looked, "weight": weight, "pooled": pooled}

    def logits(self, words: Words, first: np.ndarray, size: np.ndarray, together: int = 8192) -> np.ndarray:
        """The logits of windows in the order of their words; only the words of some windows are embedded at a time."""
        part_start = np.concatenate([[0], np.cumsum(words.parts)])
        found, step = np.empty(len(first), np.float32), np.arange(self.length)[:, None]
        for a in range(0, len(first), together):
            begin, span = first[a:a + together], size[a:a + together]
            low, high = begin[0], (begin + span).max()
            inputs = self.embed(words.word[low:high], words.part[part_start[low]:part_start[high]], words.parts[low:high])
            inputs = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])  # for windows without words
            at = np.minimum(begin - low + step, high - low)
            found[a:a + together] = self.run(inputs @ self.values["enter"] + self.values["shift"], at, step < span)[0]
        return found

    def score(self, words: Words, stride: int) -> np.ndarray:
        """The highest logit of any window of each text."""
        first, size, text = windows(words.counts, self.length, stride)
        logits = self.logits(words, first, size)
        return np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1))) if len(text) else logits

    def learn(self, words: Words, first: np.ndarray, size: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean logistic loss over a batch of windows."""
        v, h = self.values, self.states
        step = np.arange(self.length)[:, None]
        there = step < size
        chosen = (first + step)[there]                       # words of the batch in a row
        at = np.zeros(there.shape, np.int64)
        at[there] = np.arange(len(chosen))
        part_ends = np.cumsum(words.parts)
        parts = words.parts[chosen]
        ends = np.cumsum(parts)
        part = words.part[np.repeat((part_ends - words.parts)[chosen] - ends + parts, parts) + np.arange(ends[-1])]
        inputs = self.embed(words.word[chosen], part, parts)
        logit, kept = self.run(inputs @ v["enter"] + v["shift"], at, there, keep=True)
        slope = ((sigmoid(logit) - wanted) / len(first)).astype(np.float32)[:, None]
        grad = {"out": kept["pooled"].T @ slope, "bias": slope.sum(axis=0)}
        seen, looked, weight = kept["seen"], kept["looked"], kept["weight"]
        pooled = slope @ v["out"].T
        d_seen = weight[..., None] * pooled
        d_weight = np.einsum("tbh,bh->tb", seen, pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grad["weigh"] = np.einsum("tbh,tb->h", looked, d_weight)[:, None]
        d_looked = d_weight[..., None] * v["weigh"][:, 0] * (1 - looked**2)
        grad["look"] = np.einsum("tbi,tbj->ij", seen, d_looked)
        d_seen = d_seen + d_looked @ v["look"].T
        grad["stay"], d_gates = np.zeros_like(v["stay"]), np.zeros((2, len(chosen), 3 * h), np.float32)
        d_state = np.zeros((2, len(first), h), np.float32)
        for t in reversed(range(self.length)):
            back = self.length - 1 - t
            state, hold, reset, new, stayed, on = kept["steps"][t]
            d_state = d_state + np.stack([d_seen[t, :, :h], d_seen[back, :, h:]])
            d_now = np.where(on, d_state, 0)
            d_new = d_now * (1 - hold) * (1 - new**2)
            d_hold = d_now * (state - new) * hold * (1 - hold)
            d_reset = d_new * stayed * reset * (1 - reset)
            d_stayed = np.concatenate([d_hold, d_reset, d_new * reset], axis=-1)
            grad["stay"] += state.transpose(0, 2, 1) @ d_stayed
            d_state = np.where(on, d_now * hold, d_state) + d_stayed @ v["stay"].transpose(0, 2, 1)
            entered = np.concatenate([d_hold, d_reset, d_new], axis=-1)
            for side, time in ((0, t), (1, back)):
                d_gates[side, at[time][there[time]]] = entered[side][there[time]]
        grad["enter"] = inputs.T @ d_gates
        grad["shift"] = d_gates.sum(axis=1, keepdims=True)
        d_inputs = (d_gates @ v["enter"].transpose(0, 2, 1)).sum(axis=0)
        width = v["word"].shape[1]
        spelled = np.repeat(d_inputs[:, width:] / np.sqrt(parts)[:, None], parts, axis=0)
        for name, rows, slopes in (("word", words.word[chosen], d_inputs[:, :width]), ("part", part, spelled)):
            grad[name] = np.stack([np.bincount(rows, slopes[:, k], len(v[name])) for k in range(width)], axis=1)
        return grad


class Adam:
    """Adam steps for a network."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.count = network, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in network.values.items()}
        self.square = {name: np.zeros_like(value) for name, value in network.values.items()}

    def step(self, gradient: dict[str, np.ndarray]) -> None:
        self.count += 1
        rate = self.rate * (1 - 0.999**self.count) ** 0.5 / (1 - 0.9**self.count)
        for name, slope in gradient.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            self.network.values[name] -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
