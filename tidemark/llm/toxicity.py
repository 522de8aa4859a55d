"""Toxicity scores: the worst window of a text, as a recurrent network reads it.

The network is trained on labelled documents.  A label says only that a text is
toxic somewhere, so training first takes random windows and then those windows
that the network itself finds worst.  A logistic curve turns the highest score
of all overlapping windows into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.gru import Adam, Network, Words, read_words, sigmoid, windows
from tidemark.llm.text import map_pieces, pieces, whole_texts

#: Words in a window, and from the start of one to the next.
LENGTH, STRIDE = 24, 12
#: Bytes of text scored at a time.
SCORED_BYTES = 1 << 20


class Scorer(NamedTuple):
    """A trained network with the curve from its highest logit to a probability."""

    network: Network
    slope: float
    shift: float

    def __call__(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.network.score(read_words(texts), STRIDE).astype(np.float64) + self.shift)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame, most: int = 1500) -> list:
    """At most ``most`` labelled documents of each class as ``(text, toxic, share)``, chosen by a hash of the id.

    ``share`` is the number of labelled documents that each row stands for.
    Held-out documents, those without a label and empty texts are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for toxic in (0, 1)]
    # At most 2 * most ids.
    few = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select("doc_id", "text").where("text is not null").join(few, "doc_id").collect()
    return [(r.text, r.toxic, sizes[r.toxic] / min(most, sizes[r.toxic])) for r in sorted(rows)]


def _first_of_each(order: np.ndarray, text: np.ndarray, each: int) -> np.ndarray:
    """The first ``each`` windows of every text in an order that keeps texts together."""
    begin = np.flatnonzero(np.diff(text[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(begin, np.diff(begin, append=len(order))) < each]


def train(rows: list[tuple[str, int, float]], passes: int = 6, each: int = 4, rate: float = 0.01, seed: int = 0) -> Scorer:
    """Train a network on ``(text, toxic, share)`` rows and fit its curve.

    A third of the ``passes`` take random windows of each text, the others its
    ``each`` worst ones.  The curve is fitted to every fifth text, which the network has not seen.
    With labels of one class only, every text gets the same score.
    """
    rng = np.random.default_rng(seed)
    network = Network(LENGTH, seed=seed)
    texts = [(t, y, w) for t, y, w in rows if read_words([t]).counts[0]]
    if len({y for _, y, _ in texts}) < 2:
        return Scorer(network, 0.0, 4.0 if texts and texts[0][1] else -4.0)
    words = read_words([t for t, _, _ in texts])
    toxic, share = (np.array(x, dtype=np.float64) for x in ([y for _, y, _ in texts], [w for _, _, w in texts]))
    first, size, text = windows(words.counts, LENGTH, STRIDE)
    apart = np.arange(len(toxic)) % 5 == 4
    adam = Adam(network, rate)
    for turn in range(passes):
        chosen = _first_of_each(np.lexsort((rng.random(len(text)), text)), text, 2 * each)
        if 3 * turn >= passes:
            worst = _first_of_each(np.lexsort((-network.logits(words, first, size), text)), text, each)
            chosen = np.concatenate([worst, chosen[toxic[text[chosen]] == 0]])
        chosen = rng.permutation(chosen[~apart[text[chosen]]])
        for a in range(0, len(chosen), 256):
            batch = chosen[a:a + 256]
            adam.step(network.learn(words, first[batch], size[batch], toxic[text[batch]]))
    return Scorer(network, *_curve(network.score(words, STRIDE).astype(np.float64)[apart], toxic[apart], share[apart]))


def _curve(score: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """The logistic curve of best fit, by Newton's method with a slight pull to zero."""
    inputs, fit = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)
    for _ in range(50):
        guess = sigmoid(inputs @ fit)
        bend = (inputs * (weight * guess * (1 - guess))[:, None]).T @ inputs + np.eye(2)
        fit += np.clip(np.linalg.solve(bend, inputs.T @ (weight * (wanted - guess)) - fit), -1, 1)
    return float(fit[0]), float(fit[1])


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and the probability that the text is toxic, ``score``; missing texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def work(piece):
        return {"doc_id": piece.column("doc_id"), "score": pa.array(shared.value(piece.column("text").to_pylist()), pa.float64())}

    return map_pieces(whole_texts(docs), work, "doc_id long, score double", limit=SCORED_BYTES)


def drop_toxic(docs: DataFrame, scorer: Scorer, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches):
        for piece in pieces(batches, limit=SCORED_BYTES):
            scores = shared.value([text or "" for text in piece.column("text").to_pylist()])
            yield piece.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
