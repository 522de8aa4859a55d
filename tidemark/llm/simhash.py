"""Near-duplicates by SimHash: fingerprints of word shingles that differ in few bits.

Fingerprints are cut into blocks.  Two that differ in at most ``d`` bits agree
in at least two of ``d + 2`` blocks, so distinct fingerprints are joined on
pairs of blocks and their distance is then counted.  Where very many share a
pair of blocks, links are found through single-bit neighbours instead: two
fingerprints differ in at most two bits exactly when some fingerprint is
within one bit of both, and no fingerprint is that near to more than 65.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.text import map_pieces, utf8, whole_texts
from tidemark.session import shared_root

BITS = 64
#: Names a row by its id and its text while near copies are dropped.
KEPT = "__kept_key"
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The SimHash of a text: a bit is set where more than half of its shingle hashes have it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    last = ends[words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at:at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _text_mark() -> Column:
    """A checksum that tells texts under one id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, its 64-bit ``fingerprint`` and a checksum of its text, ``mark``; a text without words has zero."""

    def work(piece):
        found = np.array([fingerprint(text, words, seed) for text in utf8(piece.column("text"))], dtype="<u8")
        return {"doc_id": piece.column("doc_id"), "fingerprint": pa.array(found.view("<i8")), "mark": piece.column("mark")}

    return map_pieces(whole_texts(docs.select("doc_id", "text", _text_mark().alias("mark")), "mark"), work, "doc_id long, fingerprint long, mark long")


def _block_keys(distance: int) -> list:
    """One key per pair of blocks: the bits of both blocks, and which pair it is."""
    blocks = [range(BITS)[i * BITS // (distance + 2):(i + 1) * BITS // (distance + 2)] for i in range(distance + 2)]
    keys = []
    for number, chosen in enumerate(combinations(blocks, 2)):
        mask = sum(1 << bit for block in chosen for bit in block)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def near_links(nodes: DataFrame, distance: int = 2, crowd: int = 64) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``distance`` (0 to 2) bits apart.

    ``nodes`` has an ``id`` for each distinct ``fingerprint``.  Blocks shared by
    more than ``crowd`` fingerprints are linked through single-bit neighbours,
    which connects the same fingerprints with fewer rows.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    keyed = nodes.select("id", "fingerprint", F.explode(F.array(*_block_keys(distance))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(shared, "key").checkpoint()
    few, other = keyed.where(F.col("n") <= crowd), keyed.where(F.col("n") <= crowd)
    pairs = few.alias("x").join(other.alias("y"), F.col("x.key") == F.col("y.key")).where(
        (F.col("x.id") < F.col("y.id"))
        & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= distance))
    many = keyed.where(F.col("n") > crowd).select("id", "fingerprint").distinct()
    flips = F.array(*(F.lit(v) for v in [0, *(1 << b for b in range(BITS - 1)), -(1 << (BITS - 1))]))
    around = many.select("id", "fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), F.struct("id", "fingerprint").alias("member"))
    met = around.groupBy("middle").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    met = met.select(F.explode(_consecutive("members", distance)).alias("link")).select("link.a", "link.b")
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(met).distinct()


def _consecutive(members: str, distance: int):
    """Links among the few fingerprints around one middle.

    At distance two all of them are linked, so a chain is enough; below that
    each pair is checked.
    """
    if distance == 2:
        return F.transform(F.slice(members, 2, BITS + 1), lambda m: F.struct(
            F.col(members)[0]["id"].alias("a"), m["id"].alias("b")))
    return F.flatten(F.transform(members, lambda x: F.transform(
        F.filter(members, lambda y: (x["id"] < y["id"]) & (
            F.bit_count(x["fingerprint"].bitwiseXOR(y["fingerprint"])) <= distance)),
        lambda y: F.struct(x["id"].alias("a"), y["id"].alias("b")))))


def _grouped(docs: DataFrame, words: int, distance: int, seed: int) -> DataFrame:
    """Every document's fingerprint and mark, with the smallest fingerprint, ``root``, and the smallest id of its component."""
    shared_root(docs.sparkSession)  # names the folder for checkpoints
    marked = fingerprints(docs, words, seed).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected(near_links(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), distance))
    nodes = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # The sums give the small sides exchanges of their own, so that Spark can split a large component in the joins.
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id")).select((F.col("root") + F.lit(0)).alias("own"), "component_id")
    found = nodes.join(least, nodes.root == least.own).select((F.col("fingerprint") + F.lit(0)).alias("print"), "root", "component_id")
    return marked.join(found, marked.fingerprint == found.print).drop("print")


def near_copies(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """Every document with its ``fingerprint`` and the smallest ``doc_id`` reachable over links, ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked.  Missing and empty texts share the fingerprint zero; repeated rows
    and rows without an id are linked like any others, and an empty table gives no rows.
    """
    return _grouped(docs, words, distance, seed).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """One row of each component, that with the smallest id, with all its columns.

    A row without an id stays only if its component has no other.  Unrelated
    texts under one ``doc_id`` all stay.
    """
    grouped = _grouped(docs, words, distance, seed)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fingerprint", "mark"))

    def key(doc_id: Column, mark: Column) -> Column:
        return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), mark)

    kept = grouped.groupBy("root").agg(first.alias("first")).select(key(F.col("first.doc_id"), F.col("first.mark")).alias(KEPT))
    return docs.withColumn(KEPT, key(F.col("doc_id"), _text_mark())).join(kept, KEPT, "left_semi").dropDuplicates([KEPT]).drop(KEPT)
