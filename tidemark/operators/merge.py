"""Keyed writes computed as joins: newer-wins merge, update-from, upsert, insert-missing.

Each returns the new table plus an ``action`` column (``insert``, ``update`` or
``keep``).  A match is decided by a marker column, never by coalescing values,
because a NULL in the source must overwrite a target value.

Joins of whole rows carry no hints: Spark broadcasts a side that its sizes show
to be small, and otherwise shuffles both sides and splits skewed keys.  Stored
rows that no change can match are set aside first, by :func:`possible_matches`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "__tm_in_target"
_S = "__tm_in_source"

#: Bits of a key filter.  It is broadcast as at most a 64th as many rows of two numbers.
FILTER_BITS = 1 << 26


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apart(key: Column) -> Column:
    """A text key that equals ``key`` but is hashed on its own.

    An aggregate leaves its rows partitioned by its key, and Spark then joins
    without shuffling them again; but it splits a skewed key only between two
    fresh shuffles.  Joining the aggregate on this key makes one.
    """
    return F.concat(key, F.lit(""))


def shuffled(df: DataFrame) -> DataFrame:
    """A side of a join that grows with its feed: both sides are shuffled, and none is sent through the driver."""
    return df.hint("merge")


def possible_matches(rows: DataFrame, others: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The ``rows`` whose ``key`` may be among those of ``others``, found without a shuffle of ``rows``.

    The keys of ``others`` set one of ``bits`` bits each, and a row stays if its
    key's bit is set: all that match do, and of the rest about one in ``bits`` for
    every key of ``others``.  Rows without a key go.  Keys of two different types
    can be equal with different hashes, so then all rows stay.
    """
    if rows.schema[key].dataType != others.schema[key].dataType:
        return rows
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marks = others.where(F.col(key).isNotNull()).select(word.alias("__tm_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__tm_bits"))
    marks = marks.groupBy("__tm_word").agg(F.bit_or("__tm_bits").alias("__tm_bits"))
    is_set = F.call_function("getbit", F.col("__tm_bits"), bit) == 1
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(marks), (word == F.col("__tm_word")) & is_set, "left_semi")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column | str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (NULLs lowest).

    Uses an aggregate with map-side combine, so a hot key never gathers its
    rows in one task.  ``count_as`` adds the number of input rows per key.
    The aggregate sorts its rows, and by a number first: Ids often begin alike,
    and comparing them whole takes longest.
    """
    columns = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[_col(o) for o in order]))
    aggs = [winner.alias("__tm_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(F.xxhash64(*key).alias("__tm_hash"), *key).agg(*aggs)
    select = [F.col(k) for k in key] + [F.col(f"__tm_row.{c}").alias(c) for c in columns]
    if count_as:
        select.append(F.col(count_as))
    return out.select(*select).select(*df.columns, *([count_as] if count_as else []))


def _choose(columns: list[str], take_source: Column) -> list[Column]:
    return [F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]


def merge_newer(target: DataFrame, changes: DataFrame, key: str, stamp: str) -> DataFrame:
    """Insert new keys; replace a stored row only when the change's stamp is strictly newer.

    ``changes`` must hold at most one row per key (see :func:`latest_per_key`).
    Equal, older or NULL stamps on either side keep the stored row, and no row
    is ever removed.
    """
    columns = target.columns
    t = target.alias("t")
    s = changes.select(*columns).withColumn(_S, F.lit(True)).alias("s")
    newer = F.coalesce(F.col(f"t.{stamp}") < F.col(f"s.{stamp}"), F.lit(False))
    take = F.col(f"s.{_S}").isNotNull() & newer
    stored = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "left").select(
        *_choose(columns, take), F.when(take, "update").otherwise("keep").alias("action"))
    # The stored keys among the changes: no more than there are changes.
    seen = target.select(key).join(changes.select(key), key, "left_semi")
    inserted = changes.select(*columns).join(seen, key, "left_anti")
    return stored.unionByName(inserted.withColumn("action", F.lit("insert")))


def newer_changes(stored: DataFrame, changes: DataFrame, key: str, stamp: str, keys: DataFrame | None = None) -> DataFrame:
    """The changes that :func:`merge_newer` would insert or update, with their ``action``.

    Of the stored rows only the key and the stamp are needed, and only of those that a change may match.
    ``keys`` are rows with at least the keys of the changes, for when these take long to compute.
    """
    known = possible_matches(stored.select(key, stamp), changes if keys is None else keys, key).select(apart(F.col(key)).alias("__tm_key"), F.col(stamp).alias("__tm_stamp"), F.lit(True).alias(_T))
    joined = changes.join(known, F.col(key) == F.col("__tm_key"), "left")
    return joined.where(F.col(_T).isNull() | (F.col("__tm_stamp") < F.col(stamp))).select(
        *changes.columns, F.when(F.col(_T).isNull(), "insert").otherwise("update").alias("action"))


def newest_changes(stored: DataFrame, feed: DataFrame, key: str, stamp: str, rows: int | None = None) -> DataFrame:
    """Of each key in ``feed`` the newest row, if it is new or newer than the stored one, with its ``action``.

    As :func:`newer_changes`, for a feed with several rows per key and a table with one: a single aggregate finds the
    newest row and compares it with the stored stamp.  ``stored`` may also hold earlier stamps of a row.
    With ``rows``, the number of rows in ``feed``, stored rows are set aside first only if they outnumber these:
    otherwise finding them takes longer than comparing them.
    """
    known = stored.select(key, stamp).where(F.col(key).isNotNull())
    if rows is None or rows < known.count():
        known = possible_matches(known, feed, key)
    others = [c for c in feed.columns if c not in (key, stamp)]
    rows = feed.select(key, stamp, *others, F.lit(False).alias(_T)).union(
        known.select(key, stamp, *[F.lit(None).cast(feed.schema[c].dataType) for c in others], F.lit(True)))
    # A stored row wins against a change of the same stamp, and without a stamp against all.
    row = F.struct((F.col(_T) & F.col(stamp).isNull()).alias("__tm_held"), stamp, _T, *others)
    newest = rows.groupBy(F.xxhash64(key).alias("__tm_hash"), key).agg(F.max(row).alias("__tm_row"), F.bool_or(_T).alias(_T))
    columns = [F.col(c) if c == key else F.col(f"__tm_row.{c}") for c in feed.columns]
    return newest.where(~F.col(f"__tm_row.{_T}")).select(*columns, F.when(F.col(_T), "update").otherwise("insert").alias("action"))


def update_from(target: DataFrame, source: DataFrame, on: str, columns: list[str],
                order: list[Column | str]) -> DataFrame:
    """Set ``columns`` on every target row whose ``on`` value has a source row; never insert.

    When several source rows share an ``on`` value, the one with the greatest
    ``order`` wins.  One value may hold most rows of the target: the join can
    split it over tasks.
    """
    winners = latest_per_key(source, [on], order).select(apart(F.col(on)).alias(on), *columns).withColumn(_S, F.lit(True))
    joined = target.alias("t").join(winners.alias("s"), F.col(f"t.{on}") == F.col(f"s.{on}"), "left")
    matched = F.col(f"s.{_S}").isNotNull()
    select = [
        (F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in columns else F.col(f"t.{c}")).alias(c)
        for c in target.columns
    ]
    return joined.select(*select, F.when(matched, "update").otherwise("keep").alias("action"))


def upsert(target: DataFrame, source: DataFrame, key: str,
           update_columns: list[str] | None = None) -> DataFrame:
    """Update matched rows unconditionally and insert the rest.

    With ``update_columns``, other columns of a matched row keep their stored
    values.  ``source`` holds at most one row per key.
    """
    columns = target.columns
    update_columns = [c for c in columns if c != key] if update_columns is None else update_columns
    t = target.withColumn(_T, F.lit(True)).alias("t")
    s = source.select(*columns).withColumn(_S, F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_target, in_source = F.col(f"t.{_T}").isNotNull(), F.col(f"s.{_S}").isNotNull()
    select = []
    for c in columns:
        if c == key:
            select.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_columns:
            select.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            select.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    action = F.when(~in_target, "insert").when(in_source, "update").otherwise("keep")
    return joined.select(*select, action.alias("action"))


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert source rows whose key is absent from the target; stored rows stay."""
    new = source.select(*target.columns).join(possible_matches(target.select(key), source, key), key, "left_anti")
    return target.withColumn("action", F.lit("keep")).unionByName(
        new.withColumn("action", F.lit("insert"))
    )
