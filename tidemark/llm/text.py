"""Text rules and Arrow batch helpers shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); Python's
``bytes.split()`` cuts at the same six.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Bytes of text that a task works on at a time.
PIECE_BYTES = 4 << 20


def whole_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns to keep and the text, with a missing text read as empty."""
    return docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of about ``limit`` bytes of ``column``; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        size = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def map_pieces(df: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str,
               column: str = "text", limit: int = PIECE_BYTES) -> DataFrame:
    """Apply ``work`` to runs of rows in the tasks; it returns the output columns by name."""

    def run(batches):
        for piece in pieces(batches, column, limit):
            yield pa.RecordBatch.from_pydict(work(piece))

    return df.mapInArrow(run, schema)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``starts`` and are ``lengths`` long, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Numbers(dict):
    """Numbers each new key in order of first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string of a column."""
    return column.cast(pa.binary()).to_pylist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back, so that later steps don't repeat its work."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def code_points(text: bytes, offsets: list[int]) -> list[int]:
    """The character offsets of byte offsets into a UTF-8 text."""
    if not offsets or text.isascii():
        return offsets
    begins = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(begins)])[offsets].tolist()


def map_spans(docs: DataFrame, find: Callable[[bytes], list[tuple[str, int, int]]]) -> DataFrame:
    """``doc_id`` and the ``spans`` ``(kind, start, end)`` that ``find`` gives as byte offsets, as character offsets.

    Spans keep their order; ends are exclusive.  Missing texts count as empty.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(piece):
        rows = []
        for text in utf8(piece.column("text")):
            found = find(text)
            at = code_points(text, [x for _, start, end in found for x in (start, end)])
            rows.append([{"kind": k, "start": a, "end": b} for (k, _, _), a, b in zip(found, at[::2], at[1::2])])
        return {"doc_id": piece.column("doc_id"), "spans": pa.array(rows, kind)}

    return map_pieces(whole_texts(docs), work, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
