"""Link sync: merge document-link changes past the stored watermark into the link table.

One run reads the stored watermark, scans the feed for rows changed after it
(rows with a missing or unparseable stamp are read too, so they can be
reported), validates them, numbers the eligible rows in (stamp, Id) order and
cuts them into batches of 50, merges the newest change per link into the table
(the newer stamp wins, nothing is removed), and writes the changed rows, the
audit trail, the run summary and the state.  One commit lets all of them count,
so a run that stops anywhere leaves the old ones and can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stamps import (
    from_epoch_millis_text,
    instant_to_micros,
    parse_iso_instant,
    micros_literal_ntz,
    micros_to_ntz,
    millis_text_valid,
    ntz_to_micros,
    to_iso_millis,
)
from tidemark.operators.merge import latest_per_key, merge_newer, newest_changes
from tidemark.operators.ordinal import Numbered, assign_batches, last_group, preview, with_ordinal
from tidemark.operators.validate import require_fields
from tidemark.operators.watermark import (
    Watermark,
    advance_watermark,
    high_watermark,
    read_watermark,
    run_time,
)
from tidemark.schemas import (
    CONTENT_DOCUMENT_LINK,
    DEFAULT_INITIAL_STAMP,
    LINK_COLUMNS,
    LINK_FEED_NAME,
    SYNC_STATE,
)
from tidemark.sinks.commits import CommitLog
from tidemark.sinks.keyed import KeyedTable
from tidemark.sinks.storage import VersionedTable, glob_names
from tidemark.sources.tables import read_table
from tidemark.session import materialize, run_folder

BATCH_SIZE = 50
LINK_TEXT_FIELDS = ["Id", "ContentDocumentId"]

SUCCESS = "Success (Batched)"
SUCCESS_FINAL = "Success (Batched - Final)"
FAILED = "Failed (Batched)"
FAILED_FINAL = "Failed (Batched - Final)"
MISSING_DATA = "Not Attempted (Missing Data)"
PROCESSING_ERROR = "Failed (Processing Error)"


def prepare_link_feed(feed: DataFrame) -> DataFrame:
    """Add ``stamp`` (UTC ``timestamp_ntz`` or NULL), ``stamp_valid``, ``missing``, ``reason``, ``usable``.

    A stamp is valid when its trimmed text is a finite number of epoch
    milliseconds in years 1-9999.  A row is usable when Id and
    ContentDocumentId are non-empty and its stamp is valid.
    """
    checked = require_fields(
        feed, LINK_TEXT_FIELDS, ["SystemModstamp"], order=["Id", "ContentDocumentId", "SystemModstamp"]
    )
    return (
        # As an array of one, a stamp is parsed once, however many filters and columns use it.
        checked.withColumn("stamp", F.explode(F.array(from_epoch_millis_text("SystemModstamp"))))
        .withColumn("stamp_valid", F.col("stamp").isNotNull())
        .withColumn("usable", ~F.col("missing") & F.col("stamp_valid"))
    )


def as_link_rows(prepared: DataFrame) -> DataFrame:
    """The seven link columns with the parsed stamp as ``SystemModstamp``."""
    return prepared.select(
        *[F.col("stamp").alias(c) if c == "SystemModstamp" else F.col(c) for c in LINK_COLUMNS]
    )


def usable_links(prepared: DataFrame) -> DataFrame:
    return as_link_rows(prepared.where("usable"))


def link_table_as_of(prepared: DataFrame, until: Column, inclusive: bool = True) -> DataFrame:
    """Per Id, the usable row with the greatest stamp at (or before) ``until``."""
    rows = usable_links(prepared)
    cut = F.col("SystemModstamp") <= until if inclusive else F.col("SystemModstamp") < until
    return latest_per_key(rows.where(cut), ["Id"], ["SystemModstamp"])


def link_changes(prepared: DataFrame, watermark: Watermark) -> DataFrame:
    """Usable rows strictly after the watermark, repeats kept."""
    return usable_links(prepared).where(F.col("SystemModstamp") > micros_literal_ntz(watermark.micros))


def read_rows(prepared: DataFrame, watermark: Watermark) -> DataFrame:
    """Rows a run reads: valid stamp after the watermark, or a NULL or invalid stamp."""
    after = F.col("stamp") > micros_literal_ntz(watermark.micros)
    return prepared.where(F.coalesce(after, F.lit(True)))


def number_changes(changes: DataFrame) -> Numbered:
    """Eligible rows numbered from 1 in (stamp, Id) order."""
    return with_ordinal(changes, [F.col("SystemModstamp"), F.col("Id")])


def batch_watermarks(batched: DataFrame) -> DataFrame:
    """Per batch: rows, greatest stamp, smallest Id carrying it, its text, and finality."""
    marks = high_watermark(batched, ntz_to_micros("SystemModstamp"), "Id", ["batch_id"])
    sizes = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("is_final").alias("is_final"),
        F.max("SystemModstamp").alias("max_stamp"),
    )
    return sizes.join(marks, "batch_id").select(
        "batch_id", "rows", "max_stamp", "last_id",
        to_iso_millis("max_stamp").alias("max_stamp_text"), "is_final",
    )


def label_link_outcomes(read: DataFrame, batched: DataFrame, refused: Column | None = None) -> DataFrame:
    """Status, batch and batch watermark of every read row (the run's audit trail).

    Batches that meet the condition ``refused`` have failed and have no watermark.
    """
    refused = F.lit(False) if refused is None else refused
    per_batch = Window.partitionBy("batch_id")
    eligible = batched.select(
        "Id",
        F.col("raw_stamp").alias("SystemModstamp"),
        F.when(refused & F.col("is_final"), F.lit(FAILED_FINAL)).when(refused, F.lit(FAILED))
        .when(F.col("is_final"), F.lit(SUCCESS_FINAL)).otherwise(F.lit(SUCCESS)).alias("SqlUpdateStatus"),
        "batch_id",
        F.when(~refused, to_iso_millis(F.max("SystemModstamp").over(per_batch))).alias("LastSystemModstampInBatch"),
        F.lit(None).cast("string").alias("ProcessingError"),
        "ordinal",
    )
    not_eligible = read.where(~F.col("usable")).select(
        "Id",
        "SystemModstamp",
        F.when(F.col("missing"), F.lit(MISSING_DATA)).otherwise(F.lit(PROCESSING_ERROR)).alias("SqlUpdateStatus"),
        F.lit(None).cast("int").alias("batch_id"),
        F.lit(None).cast("string").alias("LastSystemModstampInBatch"),
        F.when(F.col("missing"), F.col("reason"))
        .otherwise(
            F.concat(
                F.lit("Invalid SystemModstamp '"), F.col("SystemModstamp"),
                F.lit("': not epoch milliseconds in years 1-9999."),
            )
        )
        .alias("ProcessingError"),
        F.lit(None).cast("long").alias("ordinal"),
    )
    return eligible.unionByName(not_eligible)


def link_summary(outcomes: DataFrame, affected: int) -> DataFrame:
    """Rows read, missing, failed and attempted, and ``affected``, the table rows inserted or updated."""
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("SqlUpdateStatus") == MISSING_DATA).alias("rows_missing"),
        F.count_if(F.col("SqlUpdateStatus") == PROCESSING_ERROR).alias("rows_failed"),
        F.count_if(F.col("SqlUpdateStatus").isin(SUCCESS, SUCCESS_FINAL)).alias("rows_attempted"),
    )
    return counts.withColumn("rows_affected", F.lit(affected).cast("long"))


@dataclass
class LinkStores:
    """Where a link sync keeps its table, state, audit trail and summaries."""

    table: KeyedTable
    state: VersionedTable
    outcomes: VersionedTable
    summary: VersionedTable
    commits: CommitLog

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> LinkStores:
        outcome_schema = T.StructType(
            [
                T.StructField("Id", T.StringType()),
                T.StructField("SystemModstamp", T.StringType()),
                T.StructField("SqlUpdateStatus", T.StringType()),
                T.StructField("batch_id", T.IntegerType()),
                T.StructField("LastSystemModstampInBatch", T.StringType()),
                T.StructField("ProcessingError", T.StringType()),
                T.StructField("ordinal", T.LongType()),
                T.StructField("micro_batch", T.LongType()),
            ]
        )
        summary_schema = T.StructType(
            [T.StructField(n, T.LongType()) for n in
             ["rows_read", "rows_missing", "rows_failed", "rows_attempted", "rows_affected"]]
        )
        tables = {
            "link_table": KeyedTable(spark, f"{root}/link_table", CONTENT_DOCUMENT_LINK, "Id"),
            "sync_state": VersionedTable(spark, f"{root}/sync_state", SYNC_STATE),
            "link_outcomes": VersionedTable(spark, f"{root}/link_outcomes", outcome_schema),
            "link_summary": VersionedTable(spark, f"{root}/link_summary", summary_schema),
        }
        return cls(*tables.values(), CommitLog(spark, f"{root}/link_commits", tables))


@dataclass
class LinkSyncResult:
    merged: DataFrame
    state: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    batches: DataFrame
    watermark: Watermark


def sync_links(spark: SparkSession, feed: DataFrame, stores: LinkStores,
               initial: str = DEFAULT_INITIAL_STAMP, batch_size: int = BATCH_SIZE,
               commit: bool = True, now: datetime | None = None,
               watermark: Watermark | None = None, refused: Column | None = None,
               micro_batch: int | None = None, cursor: tuple[int, str] | None = None) -> LinkSyncResult:
    """Run one link sync of ``feed`` (the seven feed columns, stamp as text) against ``stores``.

    ``commit=False`` stops before the commit: the result can be read, and the
    stores stay as they were.  A given ``watermark`` replaces the stored one as
    the lower bound of the scan (a stream keeps the bound it started from, so
    late rows of later micro-batches still count).  A given ``cursor``, a stamp in
    microseconds and an Id, is stored instead of the greatest stamp.

    ``refused`` is a condition on ``batch_id`` for batches that the table can't
    take: they change nothing, are labelled as failed, and hold the watermark
    below their stamps.  If the table write itself fails, all batches are
    labelled so before the error goes on.  Outcomes carry the ``micro_batch``.
    """
    with stores.commits.run(commit=commit):
        return _sync_links(feed, stores, initial, batch_size, now or run_time(), watermark, refused, micro_batch, cursor)


def _sync_links(feed: DataFrame, stores: LinkStores, initial: str, batch_size: int, now: datetime,
                watermark: Watermark | None, refused: Column | None, micro_batch: int | None,
                cursor: tuple[int, str] | None) -> LinkSyncResult:
    state = stores.state.read()
    if watermark is None:
        watermark = read_watermark(state, LINK_FEED_NAME, initial)
    prepared = prepare_link_feed(feed)
    read = read_rows(prepared, watermark)
    raw = read.where("usable").select(
        *[F.col("stamp").alias(c) if c == "SystemModstamp" else F.col(c) for c in LINK_COLUMNS],
        F.col("SystemModstamp").alias("raw_stamp"),
    )
    numbered = number_changes(raw)
    batched = assign_batches(numbered, batch_size)
    committed = batched if refused is None else batched.where(~refused)

    def write_outcomes(refused: Column | None) -> DataFrame:
        labelled = label_link_outcomes(read, batched, refused).withColumn("micro_batch", F.lit(micro_batch).cast("long"))
        stores.outcomes.write(labelled)
        return stores.outcomes.read().drop("micro_batch")

    try:
        stored = stores.table.read_with_past(["Id", "SystemModstamp"], stores.table.buckets_of(committed))
        affected = stores.table.apply(newest_changes(stored, committed.select(*LINK_COLUMNS), "Id", "SystemModstamp", numbered.total))
    except Exception:
        stores.commits.reopen()
        write_outcomes(F.lit(True))
        stores.commits.commit()
        raise
    outcomes = write_outcomes(refused)
    stores.summary.write(link_summary(outcomes, affected))

    if cursor is not None:
        stores.state.write(advance_watermark(state, LINK_FEED_NAME, *cursor, now, by_id=True))
    else:
        below = committed
        if refused is not None:
            least = batched.where(refused).agg(F.min(ntz_to_micros("SystemModstamp"))).first()[0]
            below = committed if least is None else committed.where(ntz_to_micros("SystemModstamp") < least)
        mark = high_watermark(below, ntz_to_micros("SystemModstamp"), "Id").first()
        if mark is not None and mark["max_micros"] is not None:
            stores.state.write(advance_watermark(state, LINK_FEED_NAME, int(mark["max_micros"]), mark["last_id"], now))
    return LinkSyncResult(stores.table.read_actions(), stores.state.read(), outcomes, stores.summary.read(),
                          batch_watermarks(batched), watermark)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.  Each builds the stored link table from the
# feed history at or below the stored watermark, as an initial load would.
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "document_links"), read_table(spark, tables_dir, "sync_state")


def bootstrap_link_stores(spark: SparkSession, feed: DataFrame, state: DataFrame, root: str,
                          initial: str = DEFAULT_INITIAL_STAMP) -> LinkStores:
    """Stores under ``root`` holding the given state and the link table as of its watermark."""
    stores = LinkStores.under(spark, root)
    begin_links(stores, feed, state, initial)
    stores.commits.commit()
    return stores


def begin_links(stores: LinkStores, feed: DataFrame, state: DataFrame, initial: str = DEFAULT_INITIAL_STAMP) -> None:
    """Fill new stores with the given state and the link table as of its watermark."""
    stores.state.write(state)
    watermark = read_watermark(state, LINK_FEED_NAME, initial)
    stores.table.write(link_table_as_of(prepare_link_feed(feed), micros_literal_ntz(watermark.micros)))


def run_link_sync(spark: SparkSession, tables_dir: str, commit: bool = True) -> tuple[LinkStores, LinkSyncResult]:
    feed, state = _inputs(spark, tables_dir)
    stores = bootstrap_link_stores(spark, feed, state, run_folder(spark, "link-sync"))
    return stores, sync_links(spark, feed, stores, commit=commit)


def link_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final link table with the action each Id took (insert, update or keep)."""
    _, result = run_link_sync(spark, tables_dir)
    return result.merged


def link_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail: status, batch and batch watermark of every row the sync reads."""
    stores, _ = run_link_sync(spark, tables_dir)
    return stores.outcomes.read().drop("ordinal", "micro_batch")


def link_sync_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of a link sync."""
    _, result = run_link_sync(spark, tables_dir)
    return result.summary


def advance_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync state after a committed link sync."""
    _, result = run_link_sync(spark, tables_dir)
    return result.state


def outcome_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five eligible outcome rows in consumption order."""
    stores, _ = run_link_sync(spark, tables_dir)
    outcomes = stores.outcomes.read().where(F.col("SqlUpdateStatus").isin(SUCCESS, SUCCESS_FINAL))
    return preview(outcomes, ["ordinal"], ["ordinal", "Id", "SqlUpdateStatus", "LastSystemModstampInBatch"])


def link_merge_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the changes of a finished sync into its own result again; every row keeps."""
    feed, state = _inputs(spark, tables_dir)
    stores, result = run_link_sync(spark, tables_dir)
    changes = latest_per_key(link_changes(prepare_link_feed(feed), result.watermark), ["Id"], ["SystemModstamp"])
    return merge_newer(stores.table.read(), changes, "Id", "SystemModstamp")


def link_sync_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sync interrupted before its commit, then run again; the table is as if run once."""
    feed, _ = _inputs(spark, tables_dir)
    stores, first = run_link_sync(spark, tables_dir, commit=False)
    second = sync_links(spark, feed, stores)
    if second.watermark != first.watermark:
        raise RuntimeError("an interrupted run must leave the stored watermark unchanged")
    return stores.table.read()


def link_merge_action_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many final-table Ids the next sync inserts, updates and keeps."""
    merged = link_sync_job(spark, tables_dir)
    return merged.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))


def _stored_watermark(spark: SparkSession, tables_dir: str) -> Watermark:
    return read_watermark(read_table(spark, tables_dir, "sync_state"), LINK_FEED_NAME, DEFAULT_INITIAL_STAMP)


def link_incremental_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a valid stamp strictly after the stored link watermark, stamp converted."""
    feed = read_table(spark, tables_dir, "document_links")
    prepared = prepare_link_feed(feed)
    return as_link_rows(
        prepared.where(F.col("stamp") > micros_literal_ntz(_stored_watermark(spark, tables_dir).micros))
    )


def link_required_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with whether a required field is missing and why."""
    feed = read_table(spark, tables_dir, "document_links")
    checked = require_fields(feed, LINK_TEXT_FIELDS, ["SystemModstamp"], order=["Id", "ContentDocumentId", "SystemModstamp"])
    return checked.select("Id", "SystemModstamp", "missing", "reason")


def link_stamp_from_millis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stamp text of the feed, whether it is valid, and its UTC time."""
    stamps = read_table(spark, tables_dir, "document_links").select("SystemModstamp").where(
        F.col("SystemModstamp").isNotNull()
    ).distinct()
    return stamps.select(
        "SystemModstamp",
        millis_text_valid("SystemModstamp").alias("ok"),
        from_epoch_millis_text("SystemModstamp").alias("stamp"),
    )


def link_source_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link Id: its newest usable change and how many usable changes it has."""
    rows = usable_links(prepare_link_feed(read_table(spark, tables_dir, "document_links")))
    return latest_per_key(rows, ["Id"], ["SystemModstamp"], count_as="n_changes")


AS_OF = "2025-01-01T00:00:00Z"


def link_table_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table as it stood at 2025-01-01T00:00:00, rebuilt from the whole feed."""
    prepared = prepare_link_feed(read_table(spark, tables_dir, "document_links"))
    return link_table_as_of(prepared, micros_literal_ntz(instant_to_micros(parse_iso_instant(AS_OF))))


def link_merge_newer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the changes from 2025-01-01 on into the table as it stood before then."""
    prepared = prepare_link_feed(read_table(spark, tables_dir, "document_links"))
    cut = micros_literal_ntz(instant_to_micros(parse_iso_instant(AS_OF)))
    target = link_table_as_of(prepared, cut, inclusive=False)
    source = latest_per_key(usable_links(prepared).where(F.col("SystemModstamp") >= cut), ["Id"], ["SystemModstamp"])
    return merge_newer(target, source, "Id", "SystemModstamp")


def link_stamp_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamps shared by usable rows of two or more distinct links."""
    rows = usable_links(prepare_link_feed(read_table(spark, tables_dir, "document_links")))
    per_id = rows.groupBy("SystemModstamp", "Id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(F.col("SystemModstamp").alias("stamp"))
        .agg(
            F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows"),
            F.min("Id").alias("first_id"), F.max("Id").alias("last_id"),
        )
        .where(F.col("ids") >= 2)
    )


def link_superseded_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes after the watermark that a later change of the same link overrides."""
    prepared = prepare_link_feed(read_table(spark, tables_dir, "document_links"))
    changes = link_changes(prepared, _stored_watermark(spark, tables_dir))
    distinct = changes.groupBy("Id", "SystemModstamp").agg(F.count(F.lit(1)).alias("n"))
    newest = distinct.groupBy("Id").agg(F.max("SystemModstamp").alias("superseded_by"))
    return distinct.join(newest, "Id").where(F.col("SystemModstamp") < F.col("superseded_by")).select(
        "Id", "SystemModstamp", "superseded_by"
    )


def _batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare_link_feed(read_table(spark, tables_dir, "document_links"))
    changes = link_changes(prepared, _stored_watermark(spark, tables_dir))
    return assign_batches(number_changes(changes), BATCH_SIZE)


def link_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible row with its ordinal, batch of 50 and whether the batch is the short last one."""
    return _batched(spark, tables_dir).select("ordinal", "Id", "SystemModstamp", "batch_id", "is_final")


def link_batch_watermarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch of 50: rows, greatest stamp and the smallest Id carrying it."""
    return batch_watermarks(_batched(spark, tables_dir))


RESUME_AFTER_BATCH = 3


def link_sync_cursor_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a run resumed from the (stamp, Id) cursor after batch 3 reads."""
    batched = _batched(spark, tables_dir)
    stop = batched.where(F.col("batch_id") <= RESUME_AFTER_BATCH).agg(
        F.max(F.struct("SystemModstamp", "Id")).alias("cursor")
    ).first()["cursor"]
    if stop is None:
        return batched.select("ordinal", "Id", "SystemModstamp")
    stamp_us = ntz_to_micros("SystemModstamp")
    cursor_us = instant_to_micros(stop["SystemModstamp"].replace(tzinfo=timezone.utc))
    after = (stamp_us > F.lit(cursor_us)) | ((stamp_us == F.lit(cursor_us)) & (F.col("Id") > F.lit(stop["Id"])))
    return batched.where(after).select("ordinal", "Id", "SystemModstamp")


def sync_links_daily(spark: SparkSession, feed: DataFrame, stores: LinkStores,
                     initial: str = DEFAULT_INITIAL_STAMP) -> DataFrame:
    """Sync one UTC day of changes per run, carrying table and watermark forward.

    A run reads the usable rows of the next day that has any above the
    watermark; midnight belongs to the day it begins.  It merges them, writes
    the table, and then writes the state with the greatest stamp read.
    Returns one row per run: ``run_day, rows_read, watermark_after``.
    """
    state = stores.state.read()
    watermark = read_watermark(state, LINK_FEED_NAME, initial)
    pending = link_changes(prepare_link_feed(feed), watermark).withColumn("__day", F.to_date("SystemModstamp")).transform(materialize)
    sizes = pending.groupBy("__day").agg(F.count(F.lit(1)).alias("n"))
    marks = high_watermark(pending, ntz_to_micros("SystemModstamp"), "Id", ["__day"])
    runs = []
    # At most one row per calendar day.
    for day in sizes.join(marks, "__day").orderBy("__day").collect():
        changes = pending.where(F.col("__day") == F.lit(day["__day"])).select(*LINK_COLUMNS)
        with stores.commits.run():
            stored = stores.table.read_with_past(["Id", "SystemModstamp"], stores.table.buckets_of(changes))
            stores.table.apply(newest_changes(stored, changes, "Id", "SystemModstamp"))
            stores.state.write(advance_watermark(
                stores.state.read(), LINK_FEED_NAME, int(day["max_micros"]), day["last_id"], run_time()))
        runs.append((day["__day"], int(day["n"]), int(day["max_micros"])))
    return spark.createDataFrame(runs, "run_day date, rows_read long, us long").select(
        "run_day", "rows_read", micros_to_ntz(F.col("us")).alias("watermark_after"))


def link_sync_daily_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily link syncs from the stored watermark until the feed is consumed."""
    feed, state = _inputs(spark, tables_dir)
    stores = bootstrap_link_stores(spark, feed, state, run_folder(spark, "link-daily"))
    return sync_links_daily(spark, feed, stores)


def link_sync_failed_batches(spark: SparkSession, feed: DataFrame, state: DataFrame, refused: Column) -> DataFrame:
    """Sync links while some batches can't be committed, then sync again without failures.

    Returns the eligible rows of the first run with their status, and whether
    the second run reads them again.
    """
    stores = bootstrap_link_stores(spark, feed, state, run_folder(spark, "link-failures"))
    first = sync_links(spark, feed, stores, refused=refused)
    held = read_watermark(first.state, LINK_FEED_NAME, DEFAULT_INITIAL_STAMP)
    sync_links(spark, feed, stores)
    stamp = from_epoch_millis_text("SystemModstamp")
    return first.outcomes.where("ordinal is not null").select(
        "ordinal", "Id", stamp.alias("SystemModstamp"), "batch_id", "SqlUpdateStatus", "LastSystemModstampInBatch",
        (stamp > micros_literal_ntz(held.micros)).alias("reread"))


def sync_links_by_cursor(spark: SparkSession, feed: DataFrame, stores: LinkStores, ends: list[tuple[int, str]]) -> DataFrame:
    """Run one sync up to each ``(stamp in microseconds, Id)``, each from the cursor that the one before stored.

    A run reads what comes after its cursor in the order of stamp and Id, so
    links that share a stamp may lie on both sides.  Returns the table with the
    ``run`` that last changed each row, 0 if none did.
    """
    prepared = prepare_link_feed(feed)
    changed = spark.createDataFrame([], "Id string, run int")
    for run, (end, last_id) in enumerate(ends, 1):
        cursor = read_watermark(stores.state.read(), LINK_FEED_NAME, DEFAULT_INITIAL_STAMP)
        begin, until = micros_literal_ntz(cursor.micros), micros_literal_ntz(end)
        after = F.col("stamp") > begin
        if cursor.record_id is not None:
            after = after | ((F.col("stamp") == begin) & (F.col("Id") > cursor.record_id))
        until = (F.col("stamp") < until) | ((F.col("stamp") == until) & (F.col("Id") <= last_id))
        part = prepared.where(F.col("usable") & after & until).select(*LINK_COLUMNS)
        sync_links(spark, part, stores, watermark=Watermark(cursor.micros - 1, cursor.from_state), cursor=(end, last_id))
        changed = changed.union(stores.table.last_changes().select("Id", F.lit(run)))
    last = changed.groupBy("Id").agg(F.max("run").alias("run"))
    return stores.table.read().join(last, "Id", "left").withColumn("run", F.coalesce("run", F.lit(0)))


CURSOR_RUNS = 4


def link_sync_cursor_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the links in four runs that each resume from the stored stamp and Id."""
    feed, state = _inputs(spark, tables_dir)
    batched = _batched(spark, tables_dir)
    batches = batched.agg(F.max("batch_id")).first()[0] or 0
    last = [-(-k * batches // CURSOR_RUNS) for k in range(1, CURSOR_RUNS + 1)]
    rows = batched.where(F.col("batch_id").isin(last)).groupBy("batch_id").agg(
        F.max(F.struct(ntz_to_micros("SystemModstamp").alias("micros"), "Id")).alias("end")).collect()
    ends = {r["batch_id"]: (r["end"]["micros"], r["end"]["Id"]) for r in rows}
    stores = bootstrap_link_stores(spark, feed, state, run_folder(spark, "link-cursor"))
    return sync_links_by_cursor(spark, feed, stores, [ends[n] for n in last if n])


def sync_by_buckets(spark: SparkSession, feed: DataFrame, stores: LinkStores, last: Column) -> DataFrame:
    """Sync all batches but those that meet the condition ``last``, then these, and see which buckets that wrote.

    Returns the final table with the ``action`` of the second run, each row's
    ``bucket``, and whether the second run left files in it.
    """
    def folders() -> set[str]:
        return set(glob_names(spark, f"{stores.table.root}/v*/bucket=*"))

    sync_links(spark, feed, stores, refused=last)
    before = folders()
    merged = sync_links(spark, feed, stores).merged
    written = {int(folder.rpartition("=")[2]) for folder in folders() - before}  # at most the number of buckets
    bucket = stores.table.bucket(F.col("Id"))
    return merged.select("Id", "action", bucket.cast("string").alias("bucket"), bucket.isin(written).alias("rewritten"))


def link_sync_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which buckets of the link table the last batch of changes writes."""
    feed, state = _inputs(spark, tables_dir)
    # The last batch follows from the number of changes; they need not be put in order for it.
    last = last_group(link_changes(prepare_link_feed(feed), _stored_watermark(spark, tables_dir)).count(), BATCH_SIZE)
    stores = bootstrap_link_stores(spark, feed, state, run_folder(spark, "link-buckets"))
    return sync_by_buckets(spark, feed, stores, F.col("batch_id") == last)


def access_periods(prepared: DataFrame) -> DataFrame:
    """From when to when each record had access to each document, by the history of all links between them.

    A link gives access from a change that doesn't delete it to its next change.
    Periods that overlap or touch are one; ``access_to`` is NULL while it lasts.
    """
    # Copies of a change, and links of many records to one document, are reduced before any window.
    changes = latest_per_key(usable_links(prepared), ["Id", "SystemModstamp"], ["LinkedEntityId"])
    until = F.lead("SystemModstamp").over(Window.partitionBy("Id").orderBy("SystemModstamp"))
    periods = changes.withColumn("until", until).where(~F.col("IsDeleted"))
    pair = Window.partitionBy("LinkedEntityId", "ContentDocumentId").orderBy("SystemModstamp", "until")
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    forever = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    ends = periods.withColumn("until", F.coalesce("until", forever))
    begins = F.coalesce(F.col("SystemModstamp") > F.max("until").over(before), F.lit(True))
    numbered = ends.withColumn("begins", begins).withColumn("period", F.count_if(F.col("begins")).over(pair.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("LinkedEntityId", "ContentDocumentId", "period").agg(
        F.min("SystemModstamp").alias("access_from"), F.max("until").alias("until")).select(
        "LinkedEntityId", "ContentDocumentId", "access_from", F.nullif(F.col("until"), forever).alias("access_to"))


def document_access_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when every record had access to every document."""
    return access_periods(prepare_link_feed(read_table(spark, tables_dir, "document_links")))
