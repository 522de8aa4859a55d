"""Ranked lexical search: the documents of a corpus that best match each query text.

Queries are taken in blocks.  For a block, every task counts the queries' terms
in its documents, and Spark sums these counts into the weights of the terms.
Each task then builds impact lists for some documents at a time, and keeps the
best documents of every query over all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.impacts import ImpactLists
from tidemark.llm.text import map_pieces, stored, utf8, whole_texts

#: Letters and digits of ASCII belong to terms, A-Z in lower case, and so does everything beyond ASCII.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
#: Cells of a shard's table of places, one per term and document.
CELLS = 1 << 24
#: Stands for a missing id, which comes last among equal scores.
NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Queries(NamedTuple):
    """A block of queries: their ids, the numbers of all their terms, and each query's terms with repeats."""

    ids: pa.Array
    numbers: dict[bytes, int]
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list, id_type: pa.DataType) -> Queries:
        counts = [Counter(terms_of((text or "").encode())) for _, text in rows]
        # Numbered from 1, so that no known term counts as missing.
        numbers = {term: number for number, term in enumerate(sorted(set().union(*counts)), 1)}
        terms = [(np.array([numbers[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in counts]
        return cls(pa.array([i for i, _ in rows], id_type), numbers, terms)


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all its terms ``size``, and how often it has which of the numbered ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def work(piece):
        known, sizes, found = shared.value.get, [], []
        for text in utf8(piece.column("text")):
            words = terms_of(text)
            sizes.append(len(words))
            found.append(np.fromiter(filter(None, map(known, words)), np.int64))
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        keys, counts = np.unique((row << 32) + np.concatenate(found), return_counts=True)
        offsets = pa.array(np.searchsorted(keys >> 32, np.arange(len(found) + 1)).astype(np.int32))
        lists = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, counts))
        return {"doc_id": piece.column("doc_id"), "size": pa.array(sizes, pa.int64())} | dict(zip(("terms", "counts"), lists))

    return map_pieces(whole_texts(docs), work, "doc_id long, size long, terms array<int>, counts array<int>")


def weights(counted: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each numbered term, and how many documents and how many terms there are in all.

    A term of ``df`` of ``n`` documents weighs ``floor(1000 ln((2n + 2) / (2df + 1)))``.
    """
    documents, length = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row per term
    held = np.zeros(terms + 1, dtype=np.int64)
    for row in found:
        held[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()]
    return np.array(weight, dtype=np.int64), documents, length


def _search(batches, queries: Queries, weight: np.ndarray, documents: int, length: int, wanted: int):
    """The best documents of every query among those of a task."""
    best = [(np.zeros(0, dtype=np.int64),) * 2 for _ in queries.terms]
    shard = max(1, CELLS // len(weight))
    for batch in batches:
        for start in range(0, batch.num_rows, shard):
            part = batch.slice(start, shard)
            ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
            terms, counts = part.column("terms"), part.column("counts")
            document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            term, count = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
            # Python's integers, since the product may pass 64 bits in a very large corpus.
            spread = np.array([75 + 25 * n * documents // max(length, 1) for n in part.column("size").to_pylist()], dtype=np.int64)
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * spread[document]))
            lists = ImpactLists(term, document, impact, len(weight), len(ids))
            for number, (wants, repeats) in enumerate(queries.terms):
                found, scores = lists.best(wants, repeats, wanted, best[number][0])
                scores, owner = np.concatenate([best[number][0], scores]), np.concatenate([best[number][1], ids[found]])
                order = np.lexsort((owner, -scores))[:wanted]
                best[number] = scores[order], owner[order]
    number = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
    scores, owner = (np.concatenate(x) for x in zip(*best))
    yield pa.RecordBatch.from_pydict({
        "query": number, "item_id": queries.ids.take(pa.array(number)),
        "doc_id": pa.array(owner, mask=owner == NO_ID), "score": scores})


def rank(docs: DataFrame, items: DataFrame, wanted: int = 20, block: int = 1000) -> DataFrame:
    """The ``wanted`` best documents of each item with a score above 0: ``item_id, rank, doc_id, score``.

    Equal scores are ranked by ascending ``doc_id``, a missing one last.
    Repeated rows of ``items`` count once; missing texts have no terms, on
    either side.  ``block`` items are searched in one pass over the documents.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for rows in batched(items.select("item_id", "text").distinct().toLocalIterator(), block):
        queries = Queries.of(rows, pa.from_numpy_dtype(np.int64) if kind == "bigint" else None)
        counted = stored(term_counts(docs, queries.numbers), "term-counts")
        shared = spark.sparkContext.broadcast((queries, *weights(counted, len(queries.numbers)), wanted))
        found = counted.mapInArrow(
            lambda batches, shared=shared: _search(batches, *shared.value), f"query long, item_id {kind}, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.union(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select(
            "item_id", "rank", "doc_id", "score"))
    return ranked
