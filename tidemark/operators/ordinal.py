"""Global row numbering, batches and chunks, without a single-task window.

An unpartitioned ``row_number()`` pulls every row into one task.  Instead the
rows are range-partitioned and sorted on the requested total order, tagged
with ``monotonically_increasing_id`` (partition index and position), and pinned
with a reliable checkpoint so the tags are stable under task retries.  The
per-partition row counts (one small row per partition) give each partition's
offset, and the ordinal is offset plus position.  Only the offsets table, whose
size is bounded by the partition count, is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.session import materialize

_TAG = "__tm_tag"
_PART = "__tm_part"
_OFFSET = "__tm_offset"
_POSITION_BITS = 33


@dataclass
class Numbered:
    """Rows with a dense 1-based ordinal, and how many rows there are."""

    df: DataFrame
    total: int


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal") -> Numbered:
    """Number rows from 1 in the given total order (ties keep an arbitrary, fixed order)."""
    spark = df.sparkSession
    tagged = df.orderBy(*order).withColumn(_TAG, F.monotonically_increasing_id())
    tagged = tagged.transform(materialize)
    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    counts = sorted(
        (row[0], row[1]) for row in tagged.groupBy(part.alias(_PART)).count().collect()
    )
    offsets, running = [], 0
    for index, count in counts:
        offsets.append((int(index), running))
        running += int(count)
    offsets_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField(_PART, T.LongType()), T.StructField(_OFFSET, T.LongType())])
    )
    position = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets_df), _PART)
        .withColumn(name, (F.col(_OFFSET) + position + 1).cast(T.LongType()))
        .drop(_TAG, _PART, _OFFSET)
    )
    return Numbered(numbered, running)


def group_number(ordinal: Column | str, size: int) -> Column:
    """``(ordinal - 1) div size + 1``: consecutive runs of ``size`` rows numbered from 1."""
    if size <= 0:
        raise ValueError(f"group size must be positive, got {size}")
    ordinal = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    zero_based = ordinal - 1
    return ((zero_based - F.pmod(zero_based, F.lit(size))) / size + 1).cast(T.IntegerType())


def last_group(total: int, size: int) -> int:
    return -(-total // size)


def assign_batches(numbered: Numbered, size: int = 50, ordinal: str = "ordinal") -> DataFrame:
    """Cut numbered rows into batches of ``size``; only a short last batch is final."""
    last = last_group(numbered.total, size)
    short_last = numbered.total % size != 0
    batch = group_number(ordinal, size)
    return numbered.df.withColumn("batch_id", batch).withColumn(
        "is_final", (F.col("batch_id") == F.lit(last)) & F.lit(short_last)
    )


def assign_chunks(numbered: Numbered, max_rows: int = 10000, ordinal: str = "ordinal") -> DataFrame:
    """Number consecutive runs of at most ``max_rows`` rows from 1."""
    return numbered.df.withColumn("chunk", group_number(ordinal, max_rows))


def preview(df: DataFrame, order: list[Column | str], columns: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in order, selected columns (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n).select(*columns)
