"""Stored watermarks: read with fallback, advance forward only, seed and register feeds.

The state table holds one row per feed (``StateName``), so it is tiny; its
single watermark value is read on the driver and becomes a literal of the
incremental scan, which lets the filter reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stamps import (
    instant_to_micros,
    micros_literal_timestamp,
    parse_iso_instant,
    timestamp_to_iso_millis,
)
from tidemark.operators.merge import insert_missing, upsert
from tidemark.schemas import SYNC_STATE

STATE_COLUMNS = [f.name for f in SYNC_STATE.fields]


@dataclass(frozen=True)
class Watermark:
    """A feed's watermark in epoch microseconds, and whether it came from the state."""

    micros: int
    from_state: bool
    record_id: str | None = None

    @property
    def millis_floor(self) -> int:
        """Greatest whole millisecond at or below the watermark (for bigint stamps)."""
        return self.micros // 1000


def run_time() -> datetime:
    """The time a run starts, used for every row it writes."""
    return datetime.now(timezone.utc)


def read_watermark(state: DataFrame, feed: str, initial: str) -> Watermark:
    """The stored stamp of ``feed``, or ``initial`` if the row is absent or its stamp NULL."""
    row = (
        state.where(F.col("StateName") == feed)
        .agg(
            F.max(F.unix_micros("LastSystemModstamp")).alias("us"),
            F.max_by("LastRecordId", "LastSystemModstamp").alias("rid"),
        )
        .first()
    )
    if row is None or row["us"] is None:
        return Watermark(instant_to_micros(parse_iso_instant(initial)), False)
    return Watermark(int(row["us"]), True, row["rid"])


def watermarks(spark: SparkSession, state: DataFrame, feeds: list[str], initial: str) -> DataFrame:
    """One row per asked feed: ``StateName, watermark, from_state, watermark_text``."""
    asked = spark.createDataFrame([(f,) for f in feeds], "StateName string")
    stored = state.groupBy("StateName").agg(F.max("LastSystemModstamp").alias("stored"))
    fallback = micros_literal_timestamp(instant_to_micros(parse_iso_instant(initial)))
    return (
        asked.join(F.broadcast(stored), "StateName", "left")
        .select(
            "StateName",
            F.coalesce("stored", fallback).alias("watermark"),
            F.col("stored").isNotNull().alias("from_state"),
        )
        .withColumn("watermark_text", timestamp_to_iso_millis("watermark"))
    )


def _state_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SYNC_STATE)


def advance_watermark(state: DataFrame, feed: str, stamp_micros: int | None,
                      record_id: str | None, now: datetime, by_id: bool = False) -> DataFrame:
    """Store ``(stamp, record_id)`` for ``feed`` only if it moves the watermark forward.

    A stored NULL stamp counts as lowest; an absent feed row is inserted.  A
    ``stamp_micros`` of None changes nothing.  With ``by_id`` an equal stamp
    with a greater record id counts as forward too.
    """
    if stamp_micros is None:
        return state.select(*STATE_COLUMNS)
    spark = state.sparkSession
    new = micros_literal_timestamp(stamp_micros)
    candidate = _state_rows(spark, [(feed, record_id, None, now)]).withColumn(
        "LastSystemModstamp", new
    )
    current = state.select(*STATE_COLUMNS)
    ahead = F.col("LastSystemModstamp").isNull() | (F.col("LastSystemModstamp") < new)
    if by_id:
        ahead = ahead | ((F.col("LastSystemModstamp") == new) & (F.coalesce("LastRecordId", F.lit("")) < record_id))
    forward = current.where((F.col("StateName") == feed) & ahead).select("StateName")
    absent = candidate.join(current.select("StateName"), "StateName", "left_anti")
    changes = candidate.join(forward, "StateName", "left_semi").unionByName(absent)
    return upsert(current, changes, "StateName").drop("action")


def seed_watermark(state: DataFrame, feed: str, stamp: str, now: datetime) -> DataFrame:
    """Set ``feed``'s stamp whatever it was (a backfill may move it back), keeping its record id."""
    spark = state.sparkSession
    new = _state_rows(spark, [(feed, None, parse_iso_instant(stamp), now)])
    return upsert(
        state.select(*STATE_COLUMNS), new, "StateName", ["LastSystemModstamp", "LastUpdatedDateTime"]
    ).drop("action")


def register_feeds(state: DataFrame, candidates: list[tuple[str, str]], now: datetime) -> DataFrame:
    """Insert ``(feed, stamp)`` rows only where the feed is absent; existing rows stay."""
    spark = state.sparkSession
    rows = _state_rows(spark, [(name, None, parse_iso_instant(stamp), now) for name, stamp in candidates])
    return insert_missing(state.select(*STATE_COLUMNS), rows, "StateName").drop("action")


def upsert_watermarks(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace record id, stamp and update time of existing feeds; insert the others."""
    return upsert(
        state.select(*STATE_COLUMNS),
        updates.select(*STATE_COLUMNS),
        "StateName",
        ["LastRecordId", "LastSystemModstamp", "LastUpdatedDateTime"],
    ).drop("action")


def high_watermark(df: DataFrame, stamp_micros: Column, record_id: str, by: list[str] = ()) -> DataFrame:
    """Greatest stamp per group and the smallest id carrying it (the first row in order).

    Rows with a NULL stamp are ignored.  Returns ``by..., max_micros, last_id``.
    """
    best = F.min(F.struct((-stamp_micros).alias("neg"), F.col(record_id).alias("rid")))
    out = df.where(stamp_micros.isNotNull()).groupBy(*by).agg(best.alias("__tm_best"))
    return out.select(
        *by, (-F.col("__tm_best.neg")).alias("max_micros"), F.col("__tm_best.rid").alias("last_id")
    )
