"""Quality by the nearest labelled texts, compared in a latent-semantic space.

A text is the counts of its three-byte sequences, damped and weighted by how
rare they are among the labelled texts, and its share of words that repeat the
word before them.  The leading singular vectors of the
labelled texts span the latent space.  Every document is compared with all
labelled texts there, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import map_pieces, utf8, whole_texts

#: Numbers that three-byte sequences are hashed to.
BUCKETS = 4096
#: Bytes of one text counted at a time, and of all texts scored at a time.
COUNTED, SCORED = 1 << 20, 1 << 20


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: the damped counts of its three-byte sequences, and its share of repeated words.

    The share is scaled so that a text of nothing but repetition has half its weight there.
    """
    rows = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    repeated = np.zeros(len(texts), dtype=np.float32)
    for number, (row, text) in enumerate(zip(rows, texts)):
        words = text.split()
        repeated[number] = sum(map(eq, words, islice(words, 1, None))) / max(len(words), 1)
        for start in range(0, len(text) - 2, COUNTED):
            part = np.frombuffer(text, np.uint8)[start:start + COUNTED + 2].astype(np.uint32)
            mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
            row += np.bincount(mixed >> 20, minlength=BUCKETS)
    rows = np.log1p(rows)
    return np.column_stack([rows, repeated * np.linalg.norm(rows, axis=1)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Voters(NamedTuple):
    """The way into the latent space, and the labelled texts there with their labels and weights."""

    space: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    share: np.ndarray
    nearest: int

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """The chance of each text to be good; the labelled texts' share of good ones where none is similar."""
        usual = float(np.average(self.good, weights=self.share)) if len(self.good) else 0.5
        if not len(self.good):
            return np.full(len(texts), usual)
        alike = _unit(features(texts) @ self.space) @ self.vectors.T
        count = min(self.nearest, alike.shape[1])
        near = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) * self.share[near]
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.good[near]).sum(axis=1) / np.maximum(total, 1e-300), usual)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = 2000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of at most ``most`` labelled documents of each class, whether each is good, and its weight.

    Documents are chosen by a hash of their id; the weight is the number of
    labelled documents that each stands for.  Held-out documents and those
    without a label or a text are left out.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality").dropDuplicates(["doc_id"])
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    chosen = [known.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    # At most 2 * most ids.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def work(piece):
        packed = [row.tobytes() for row in features(utf8(piece.column("text"))).astype(np.float16)]
        return {"doc_id": piece.column("doc_id"), "quality": piece.column("quality").cast(pa.int32()), "features": packed}

    found = sorted(map_pieces(rows, work, "doc_id long, quality int, features binary", limit=SCORED).collect())
    values = np.frombuffer(b"".join(r.features for r in found), np.float16).astype(np.float32).reshape(-1, BUCKETS + 1)
    good = np.array([r.quality for r in found], dtype=np.float64)
    return values, good, np.array([sizes[r.quality] / min(most, sizes[r.quality]) for r in found])


def fit(values: np.ndarray, good: np.ndarray, share: np.ndarray, rank: int = 64, nearest: int = 15, seed: int = 0) -> Voters:
    """Find the latent space of the labelled features and place the labelled texts in it."""
    rarity = np.log((1 + len(values)) / (1 + np.count_nonzero(values, axis=0))).astype(np.float32) + 1
    rows = _unit(values * rarity)
    basis = np.random.default_rng(seed).standard_normal((values.shape[1], min(rank, max(len(values), 1)))).astype(np.float32)
    for _ in range(8):  # turns the basis towards the leading singular vectors
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    return Voters(rarity[:, None] * basis, _unit(rows @ basis), good, share, nearest)


def score(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and the chance of the text to be good, ``score``; missing texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def work(piece):
        return {"doc_id": piece.column("doc_id"), "score": pa.array(shared.value(utf8(piece.column("text"))), pa.float64())}

    return map_pieces(whole_texts(docs), work, "doc_id long, score double", limit=SCORED)
