"""Jobs on the sync state: read, register, seed, upsert, set up, and measure the backlog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stamps import instant_to_micros, ntz_to_micros, parse_iso_instant
from tidemark.operators.watermark import (
    STATE_COLUMNS,
    high_watermark,
    read_watermark,
    register_feeds,
    run_time,
    seed_watermark,
    upsert_watermarks,
    watermarks,
)
from tidemark.plans.links import prepare_link_feed, usable_links
from tidemark.schemas import (
    CONTACT,
    CONTENT_DOCUMENT_LINK,
    CONTENT_VERSION,
    DEFAULT_INITIAL_STAMP,
    LINK_FEED_NAME,
    SEED_WATERMARKS,
    SYNC_STATE,
    VERSION_FEED_NAME,
)
from tidemark.sinks.tables import ensure_table
from tidemark.sources.tables import read_table
from tidemark.session import materialize, run_folder

ASKED_FEEDS = [VERSION_FEED_NAME, LINK_FEED_NAME, "LegacyNoteSync", "ContactSync"]


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sync_state").select(*STATE_COLUMNS)


def read_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark of each asked feed, from the state or the 2024-01-01 fallback."""
    return watermarks(spark, _state(spark, tables_dir), ASKED_FEEDS, DEFAULT_INITIAL_STAMP)


REGISTER_CANDIDATES = [
    (VERSION_FEED_NAME, "2025-06-15T04:00:00Z"),
    (LINK_FEED_NAME, "2024-01-01T04:00:00Z"),
    ("ContactSync", "2024-01-01T04:00:00Z"),
]


def sync_state_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register three feeds only where absent; a second registration changes nothing."""
    now = run_time()
    once = register_feeds(_state(spark, tables_dir), REGISTER_CANDIDATES, now).transform(materialize)
    twice = register_feeds(once, REGISTER_CANDIDATES, now)
    if twice.exceptAll(once).limit(1).count() or once.exceptAll(twice).limit(1).count():
        raise RuntimeError("registering feeds twice changed the state")
    return once


BACKFILL_STAMP = "2024-06-01T00:00:00Z"


def seed_watermark_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the version feed's stamp back for a backfill and count what is pending again."""
    seeded = seed_watermark(_state(spark, tables_dir), VERSION_FEED_NAME, BACKFILL_STAMP, run_time())
    stamp_ms = instant_to_micros(parse_iso_instant(BACKFILL_STAMP)) // 1000
    pending = read_table(spark, tables_dir, "content_versions").where(F.col("SystemModstamp") > F.lit(stamp_ms)).count()
    return seeded.withColumn(
        "pending_rows",
        F.when(F.col("StateName") == VERSION_FEED_NAME, F.lit(pending)).cast("long"),
    )


def sync_state_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the links' and the versions' newest stamps: update existing feeds, insert new ones."""
    now = run_time()
    links = usable_links(prepare_link_feed(read_table(spark, tables_dir, "document_links")))
    link_mark = high_watermark(links, ntz_to_micros("SystemModstamp"), "Id").select(
        F.lit(LINK_FEED_NAME).alias("StateName"), F.col("last_id").alias("LastRecordId"),
        F.timestamp_micros("max_micros").alias("LastSystemModstamp"),
    )
    versions = read_table(spark, tables_dir, "content_versions")
    note_mark = high_watermark(versions, F.col("SystemModstamp") * 1000, "Id").select(
        F.lit("ContentNoteSync").alias("StateName"), F.col("last_id").alias("LastRecordId"),
        F.timestamp_micros("max_micros").alias("LastSystemModstamp"),
    )
    updates = link_mark.unionByName(note_mark).withColumn("LastUpdatedDateTime", F.lit(now).cast("timestamp"))
    return upsert_watermarks(_state(spark, tables_dir), updates)


SETUP_TABLES = [
    ("ContentVersion", CONTENT_VERSION),
    ("ContentDocumentLink", CONTENT_DOCUMENT_LINK),
    ("SyncState", SYNC_STATE),
    ("Contact", CONTACT),
]


def setup_sync_tables(spark: SparkSession, database: str, location: str) -> dict[str, list[str]]:
    """Create the four sync tables in ``database`` if absent; returns the columns added per table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return {
        name: ensure_table(spark, f"{database}.{name}", schema, f"{location}/{name}")
        for name, schema in SETUP_TABLES
    }


def sync_tables_setup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the sync tables exist, then register the seed watermarks where absent."""
    location = run_folder(spark, "setup")
    database = f"tidemark_{uuid.uuid4().hex[:12]}"
    setup_sync_tables(spark, database, location)
    if any(setup_sync_tables(spark, database, location).values()):
        raise RuntimeError("a repeated table setup added columns")
    now = run_time()
    state = register_feeds(_state(spark, tables_dir), SEED_WATERMARKS, now).transform(materialize)
    again = register_feeds(state, SEED_WATERMARKS, now)
    if again.exceptAll(state).limit(1).count():
        raise RuntimeError("a repeated registration changed the state")
    state.write.insertInto(f"{database}.SyncState")
    registered = spark.table(f"{database}.SyncState").select(*STATE_COLUMNS).transform(materialize)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return registered


def sync_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows and Ids past its watermark, and the oldest and newest pending stamps."""
    state = _state(spark, tables_dir)
    link_w = read_watermark(state, LINK_FEED_NAME, DEFAULT_INITIAL_STAMP)
    version_w = read_watermark(state, VERSION_FEED_NAME, DEFAULT_INITIAL_STAMP)
    links = prepare_link_feed(read_table(spark, tables_dir, "document_links"))
    link_rows = links.where(F.col("stamp_valid")).select("Id", ntz_to_micros("stamp").alias("us")).where(
        F.col("us") > F.lit(link_w.micros)
    )
    versions = read_table(spark, tables_dir, "content_versions")
    version_rows = versions.where(F.col("SystemModstamp") > F.lit(version_w.millis_floor)).select(
        "Id", (F.col("SystemModstamp") * 1000).alias("us")
    )
    pending = link_rows.withColumn("StateName", F.lit(LINK_FEED_NAME)).unionByName(
        version_rows.withColumn("StateName", F.lit(VERSION_FEED_NAME))
    )
    stats = pending.groupBy("StateName").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.count_distinct("Id").alias("pending_ids"),
        F.min("us").alias("lo"), F.max("us").alias("hi"),
    )
    feeds = spark.createDataFrame(
        [(LINK_FEED_NAME, link_w.micros), (VERSION_FEED_NAME, version_w.micros)], "StateName string, w long"
    )
    return feeds.join(stats, "StateName", "left").select(
        "StateName",
        F.timestamp_micros("w").alias("watermark"),
        F.coalesce("pending_rows", F.lit(0)).cast("long").alias("pending_rows"),
        F.coalesce("pending_ids", F.lit(0)).cast("long").alias("pending_ids"),
        F.timestamp_micros("lo").alias("oldest_pending"),
        F.timestamp_micros("hi").alias("newest_pending"),
    )

