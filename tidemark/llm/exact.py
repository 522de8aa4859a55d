"""Exact duplicates: texts equal but for white space, found in compressed radix tries.

Every task first inserts its own texts into a trie, so that a text copied
across the corpus leaves each task once.  The distinct texts are then
partitioned by length and content hash, and a trie per partition compares the
full byte strings and finds the owner of each.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import PIECE_BYTES, SPACES, map_pieces, pieces, utf8, whole_texts
from tidemark.llm.tries import OwnerTrie

BLANKS = SPACES.encode()
#: Stands for a missing id, which comes last among the owners of a text.
NO_ID = (1 << 63) - 1
#: Names a row by its id and its text while copies are dropped.
OWNER = "__owner_key"
TEXT_ROWS = "size long, hash long, body binary, points long, doc_id long, copies long"


def _squeezed(column: pa.Array) -> list[bytes]:
    return [text.translate(None, BLANKS) for text in utf8(column)]


def _tasks_own(memory_bytes: int):
    def run(batches):
        trie = OwnerTrie(memory_bytes)
        for piece in pieces(batches):
            points = pc.utf8_length(piece.column("text")).to_pylist()
            doc_ids = piece.column("doc_id").fill_null(NO_ID).to_pylist()
            for body, length, doc_id in zip(_squeezed(piece.column("text")), points, doc_ids):
                trie.insert(body, (-length, doc_id))
        rows, held = [], 0
        for body, (length, doc_id), copies in trie.items():
            digest = int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little", signed=True)
            rows.append((len(body), digest, body, -length, doc_id, copies))
            held += len(body)
            if held > PIECE_BYTES:
                yield _batch(rows, ("size", "hash", "body", "points", "doc_id", "copies"))
                rows, held = [], 0
        if rows:
            yield _batch(rows, ("size", "hash", "body", "points", "doc_id", "copies"))

    return run


def _all_tasks(memory_bytes: int):
    def run(batches):
        trie = OwnerTrie(memory_bytes)
        for piece in pieces(batches, "body"):
            for body, points, doc_id, copies in zip(*(piece.column(c).to_pylist() for c in ("body", "points", "doc_id", "copies"))):
                trie.insert(body, (-points, doc_id), copies)
        rows = []
        for body, (_, doc_id), copies in trie.items():
            rows.append((hashlib.sha256(body).hexdigest(), doc_id, copies))
            if len(rows) == 10_000:
                yield _batch(rows, ("text_sha256", "keep_id", "group_size"))
                rows = []
        if rows:
            yield _batch(rows, ("text_sha256", "keep_id", "group_size"))

    return run


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))


def text_owners(docs: DataFrame, memory_bytes: int = 192 << 20) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``.

    The owner is the document with the most code points in its original text,
    then the smallest ``doc_id``, a missing one last.  ``memory_bytes`` bounds each task's trie.
    """
    local = whole_texts(docs).mapInArrow(_tasks_own(memory_bytes), TEXT_ROWS)
    return local.repartition("size", "hash").mapInArrow(
        _all_tasks(memory_bytes), "text_sha256 string, keep_id long, group_size long").withColumn(
        "keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def text_digests(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id`` and the columns to keep, with the SHA-256 of the text without white space."""

    def work(piece):
        digests = [hashlib.sha256(body).hexdigest() for body in _squeezed(piece.column("text"))]
        return {name: piece.column(name) for name in piece.schema.names if name != "text"} | {"text_sha256": digests}

    fields = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_pieces(whole_texts(docs, *keep), work, f"doc_id long{fields}, text_sha256 string")


def mark_copies(docs: DataFrame, memory_bytes: int = 192 << 20) -> DataFrame:
    """Every document with the owner of its text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical without white space; a missing text is
    empty.  Rows that repeat a ``doc_id`` count as copies of each other, and
    all rows of the owner's id are marked kept.  Rows without an id own a text
    only if no other row has it.  An empty table gives no rows.
    """
    owners = text_owners(docs, memory_bytes)
    return text_digests(docs).join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, memory_bytes: int = 192 << 20) -> DataFrame:
    """One row of each distinct text, that of its owner, with all its columns.

    Different texts under one ``doc_id``, or without one, all stay.
    """
    owners = text_owners(docs, memory_bytes).select(
        F.concat_ws(":", F.coalesce(F.col("keep_id").cast("string"), F.lit("None")), "text_sha256").alias(OWNER))

    def run(batches):
        for piece in pieces(batches):
            bodies = _squeezed(piece.column("text").fill_null(""))
            keys = [f"{doc_id}:{hashlib.sha256(body).hexdigest()}" for doc_id, body in zip(piece.column("doc_id").to_pylist(), bodies)]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(keys, pa.string())], names=[*piece.schema.names, OWNER])

    keyed = docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(OWNER, T.StringType())]))
    return keyed.join(owners, OWNER, "left_semi").dropDuplicates([OWNER]).drop(OWNER)
