"""File sync: mirror the file of each changed version into an object store.

One run reads the stored version watermark, scans the version feed for rows
changed after it (rows without a stamp are read too, to be reported), skips
rows missing a download URL or document, fetches each remaining file, writes
it under its safe object name, and writes the stored URL back onto every
version row of the document (the newest stored change of a document wins).
The watermark advances only to stamps below the earliest failed download, so
failed rows are read again by the next run.  One commit lets the changed rows,
the audit trail and the state count together.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import account_url, blob_name, blob_url
from tidemark.functions.stamps import legacy_round_millis, millis_to_ntz, to_iso_millis
from tidemark.operators.merge import latest_per_key, shuffled, update_from
from tidemark.operators.ordinal import assign_batches, with_ordinal
from tidemark.operators.validate import require_fields
from tidemark.operators.watermark import (
    Watermark,
    advance_watermark,
    read_watermark,
    run_time,
)
from tidemark.schemas import (
    CONTENT_VERSION,
    DEFAULT_INITIAL_STAMP,
    SYNC_STATE,
    VERSION_FEED,
    VERSION_FEED_NAME,
)
from tidemark.sinks.blobs import UNSAFE_NAME_ERROR, BrokenDownload, filesystem_of, object_digests, store_one, write_blobs
from tidemark.sinks.commits import CommitLog
from tidemark.sinks.keyed import KeyedTable
from tidemark.sinks.storage import VersionedTable, make_dirs, qualify
from tidemark.sources.feeds import incremental_scan
from tidemark.sources.payloads import Fetcher, fetch_one, fetch_recorded
from tidemark.sources.tables import read_table
from tidemark.session import materialize, run_folder, task_count

BATCH_SIZE = 50
ACCOUNT = "acct"
CONTAINER = "files"

SUCCESS = "Success (Batched)"
SUCCESS_FINAL = "Success (Batched - Final)"
FAILED = "Failed (Batched)"
FAILED_FINAL = "Failed (Batched - Final)"
MISSING_DATA = "Not Attempted (Missing Data)"
DOWNLOAD_FAILED = "Not Attempted (Download Failed)"
PROCESSING_FAILED = "Not Attempted (Processing Failed)"

VERSION_TEXT_FIELDS = ["VersionDataUrl", "ContentDocumentId"]

FEED_COLUMNS = [f.name for f in VERSION_FEED.fields]


def version_read_rows(feed: DataFrame, watermark: Watermark) -> DataFrame:
    """Rows a run reads (stamp after the watermark, or NULL), with ``missing`` and ``reason``.

    The stamp test is a comparison of the raw bigint column with a literal, so
    it is pushed into the Parquet scan.
    """
    after = F.col("SystemModstamp") > F.lit(watermark.millis_floor)
    read = feed.where(after | F.col("SystemModstamp").isNull())
    return require_fields(read, VERSION_TEXT_FIELDS, ["SystemModstamp"])


def version_changes(feed: DataFrame, watermark: Watermark) -> DataFrame:
    """Feed rows strictly after the watermark (NULL stamps excluded), repeats kept."""
    return incremental_scan(feed, "SystemModstamp", F.lit(watermark.millis_floor))


def with_blob_names(df: DataFrame, account: str = ACCOUNT, container: str = CONTAINER) -> DataFrame:
    name = blob_name("Id", "Title", "FileExtension")
    return df.withColumn("blob_name", name).withColumn(
        "blob_url", blob_url(account_url(account), container, F.col("blob_name"))
    )


def version_table_from_feed(feed: DataFrame) -> DataFrame:
    """The version table: per Id its newest feed row (NULL stamps lowest), URL not yet set."""
    latest = latest_per_key(feed.select(*FEED_COLUMNS), ["Id"], ["SystemModstamp"])
    return latest.select(
        *[millis_to_ntz("SystemModstamp").alias(c) if c == "SystemModstamp" else F.col(c) for c in FEED_COLUMNS],
        F.lit(None).cast("string").alias("AzureBlobUrl"),
    )


def fetch_eligible(read: DataFrame, payloads: DataFrame, with_content: bool) -> DataFrame:
    """Eligible read rows with the outcome of fetching their file."""
    eligible = read.where(~F.col("missing"))
    return fetch_recorded(eligible, "VersionDataUrl", payloads, with_content=with_content)


def store_files(status: DataFrame, payloads: DataFrame, root: str, container: str = CONTAINER,
                marks: KeyedTable | None = None) -> DataFrame:
    """Write the file of each successfully fetched change; returns the materialised manifest.

    Changes sharing an object name are written once, from the newest change
    (greatest stamp, then URL), so the object's bytes are deterministic.  The
    choice is made on metadata alone; the bytes are then read next to the
    winners and written by the same tasks.  ``marks`` holds the change that each
    object was last written from: an older one leaves the object alone.
    """
    winners = latest_per_key(
        status.where(F.col("DownloadError").isNull()).select("blob_name", "SystemModstamp", "VersionDataUrl"),
        ["blob_name"], ["SystemModstamp", "VersionDataUrl"],
    )
    if marks is not None:
        winners = winners.transform(materialize)
        current = newest_marks(winners, marks, ["SystemModstamp", "VersionDataUrl"])
        winners = current.join(shuffled(winners), winners.columns, "left_semi").transform(materialize)
    body = F.coalesce(F.col("Content"), F.lit(b"").cast("binary")).alias("Content")
    with_bytes = payloads.select("VersionDataUrl", body).join(shuffled(winners.select("blob_name", "VersionDataUrl")), "VersionDataUrl")
    manifest = write_blobs(with_bytes, "blob_name", "Content", root, container).transform(materialize)
    if marks is not None:
        write_marks(winners.join(shuffled(manifest.where("WriteError is null")), "blob_name", "left_semi"), marks)
    return manifest


#: Files that a task copies at the same time.
TRANSFERS = 8


def download_files(eligible: DataFrame, fetcher: Fetcher, root: str, container: str = CONTAINER,
                   marks: KeyedTable | None = None, transfers: int = TRANSFERS) -> DataFrame:
    """Fetch each change's file and store it in the same task; returns the changes with the outcome of both.

    Changes that share an object name meet in one task, newest first, and the
    newest that could be fetched is stored, so no file content leaves its task.
    A task copies up to ``transfers`` files at a time, so a slow one doesn't
    hold up the others; a file that the fetcher opens is copied piece by piece.
    Adds ``DownloadError``, ``WriteError``, and ``size_bytes`` for the change
    that was stored.  ``marks`` holds the change that each object was last
    written from: an older one leaves the object alone.
    """
    outdated = F.lit(False)
    if marks is not None:
        held = marks.rows_of(eligible).select("blob_name", F.struct("SystemModstamp", "VersionDataUrl").alias("held"))
        eligible = eligible.join(shuffled(held), "blob_name", "left")
        outdated = F.coalesce(F.struct("SystemModstamp", "VersionDataUrl") < F.col("held"), F.lit(False))
    eligible = eligible.withColumn("outdated", outdated).drop("held")
    root = qualify(eligible.sparkSession, root)
    make_dirs(eligible.sparkSession, f"{root.rstrip('/')}/{container}")
    outcome = [T.StructField("DownloadError", T.StringType()), T.StructField("WriteError", T.StringType()),
               T.StructField("size_bytes", T.LongType())]

    def run(batches):
        from concurrent.futures import ThreadPoolExecutor
        from itertools import groupby

        import pyarrow as pa

        fs, base = filesystem_of(root)
        folder = f"{base.rstrip('/')}/{container}"
        last = (None, False)  # the name that the batch before ended with, and whether it is stored

        def transfer(name, changes, stored):
            """The outcome of every change of one object, newest first, and whether one is stored now."""
            rows = []
            for _, url, old in changes:
                _, content, error = fetch_one(fetcher, url)
                problem, size = None, None
                try:
                    if error is None and not stored and not old:
                        problem, size = store_one(fs, folder, name, content or b"")
                        stored = problem is None
                except BrokenDownload as broken:
                    error = str(broken)
                finally:
                    if hasattr(content, "close"):
                        content.close()
                rows.append((error, problem, size))
            return rows, stored

        with ThreadPoolExecutor(transfers) as pool:
            for batch in batches:
                changes = zip(*(batch.column(c).to_pylist() for c in ("blob_name", "VersionDataUrl", "outdated")))
                groups = [(name, list(group)) for name, group in groupby(changes, key=lambda change: change[0])]
                done = list(pool.map(lambda g: transfer(*g, stored=last[1] and g[0] == last[0]), groups))
                if groups:
                    last = (groups[-1][0], done[-1][1])
                columns = list(zip(*(row for rows, _ in done for row in rows))) or [(), (), ()]
                added = [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *(f.name for f in outcome)])

    newest_first = [F.col("blob_name"), F.col("SystemModstamp").desc(), F.col("VersionDataUrl").desc()]
    dealt = eligible.repartition(task_count(eligible.sparkSession), "blob_name").sortWithinPartitions(*newest_first)
    status = dealt.mapInArrow(run, T.StructType([*eligible.schema.fields, *outcome])).drop("outdated").transform(materialize)
    if marks is not None:
        write_marks(status.where("size_bytes is not null"), marks)
    return status


def batch_stored(fetched: DataFrame, manifest: DataFrame, batch_size: int = BATCH_SIZE) -> tuple[DataFrame, DataFrame]:
    """The fetched changes with whether each is ``stored``, and the stored ones, repeats kept, in their batches."""
    written = manifest.select("blob_name", "WriteError")
    attempted = fetched.join(shuffled(written), "blob_name", "left").withColumn(
        "stored", F.col("DownloadError").isNull() & F.col("WriteError").isNull()
    )
    stored_rows = attempted.where("stored").select(
        "Id", "ContentDocumentId", "SystemModstamp", "blob_name", "blob_url"
    )
    return attempted, assign_batches(with_ordinal(stored_rows, [F.col("SystemModstamp"), F.col("Id")]), batch_size)


def label_version_outcomes(read: DataFrame, attempted: DataFrame, stored: DataFrame, refused: Column | None = None) -> DataFrame:
    """Audit trail of every read row.

    Batches that meet the condition ``refused`` have failed and have no
    watermark; their files are stored all the same.
    """
    refused = F.lit(False) if refused is None else refused
    per_batch = Window.partitionBy("batch_id")
    success = stored.select(
        "Id", "SystemModstamp", F.col("blob_url").alias("AzureBlobUrl"),
        F.lit(None).cast("string").alias("DownloadError"),
        F.when(refused & F.col("is_final"), F.lit(FAILED_FINAL)).when(refused, F.lit(FAILED))
        .when(F.col("is_final"), F.lit(SUCCESS_FINAL)).otherwise(F.lit(SUCCESS)).alias("SqlUpdateStatus"),
        "batch_id",
        F.when(~refused, to_iso_millis(millis_to_ntz(F.max("SystemModstamp").over(per_batch)))).alias("LastSystemModstampInBatch"),
    )
    unstored = attempted.where(~F.col("stored")).select(
        "Id", "SystemModstamp", F.lit(None).cast("string").alias("AzureBlobUrl"),
        F.coalesce("DownloadError", "WriteError").alias("DownloadError"),
        F.when(F.col("DownloadError").isNotNull(), F.lit(DOWNLOAD_FAILED))
        .otherwise(F.lit(PROCESSING_FAILED)).alias("SqlUpdateStatus"),
        F.lit(None).cast("int").alias("batch_id"),
        F.lit(None).cast("string").alias("LastSystemModstampInBatch"),
    )
    skipped = read.where("missing").select(
        "Id", "SystemModstamp", F.lit(None).cast("string").alias("AzureBlobUrl"),
        F.col("reason").alias("DownloadError"), F.lit(MISSING_DATA).alias("SqlUpdateStatus"),
        F.lit(None).cast("int").alias("batch_id"),
        F.lit(None).cast("string").alias("LastSystemModstampInBatch"),
    )
    return success.unionByName(unstored).unionByName(skipped)


def retryable() -> Column:
    """True for an outcome that another run may mend: a failed download, write or batch, but not an unsafe name."""
    return F.col("SqlUpdateStatus").isin(DOWNLOAD_FAILED, FAILED, FAILED_FINAL) | (
        (F.col("SqlUpdateStatus") == PROCESSING_FAILED) & ~F.col("DownloadError").startswith(UNSAFE_NAME_ERROR)
    )


def held_back_watermark(fetched_outcomes: DataFrame, stored: DataFrame,
                        waiting: DataFrame | None = None) -> tuple[int | None, str | None, int | None]:
    """The stamp to store: greatest stored stamp below the earliest retryable failure.

    Failed downloads and failed writes are retried by the next run, so the
    watermark stays below them; a name that can never be stored is reported
    but does not hold the feed back.  ``waiting`` are earlier failures that this
    run left for later.

    Returns ``(stamp_ms, record_id, earliest_failure_ms)``; the stamp is None
    when nothing qualifies.
    """
    failures = fetched_outcomes.where(retryable()).select("SystemModstamp")
    if waiting is not None:
        failures = failures.unionByName(waiting.select("SystemModstamp"))
    failure = failures.agg(F.min("SystemModstamp").alias("f")).first()["f"]
    candidates = stored if failure is None else stored.where(F.col("SystemModstamp") < F.lit(failure))
    best = candidates.agg(F.min(F.struct((-F.col("SystemModstamp")).alias("neg"), F.col("Id").alias("rid"))).alias("b")).first()["b"]
    if best is None:
        return None, None, failure
    return -int(best["neg"]), best["rid"], failure


def file_summary(outcomes: DataFrame, affected: int) -> DataFrame:
    """Rows read, skipped, failed and uploaded, and ``affected``, the version rows that took a URL."""
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("SqlUpdateStatus") == MISSING_DATA).alias("missing_data"),
        F.count_if(F.col("SqlUpdateStatus").isin(DOWNLOAD_FAILED, PROCESSING_FAILED)).alias("download_failed"),
        F.count_if(F.col("SqlUpdateStatus").isin(SUCCESS, SUCCESS_FINAL, FAILED, FAILED_FINAL)).alias("files_uploaded"),
    )
    return counts.withColumn("rows_affected", F.lit(affected).cast("long"))


DOCUMENT_MARKS = T.StructType(
    [
        T.StructField("ContentDocumentId", T.StringType()),
        T.StructField("AzureBlobUrl", T.StringType()),
        T.StructField("SystemModstamp", T.LongType()),
        T.StructField("Id", T.StringType()),
    ]
)
OBJECT_MARKS = T.StructType(
    [
        T.StructField("blob_name", T.StringType()),
        T.StructField("SystemModstamp", T.LongType()),
        T.StructField("VersionDataUrl", T.StringType()),
    ]
)
#: What a file sync needs of a feed row, and keeps of a row to try again.
FILE_COLUMNS = ["Id", "ContentDocumentId", "Title", "FileExtension", "VersionDataUrl", "SystemModstamp"]
#: What tells one change from another.
CHANGE = ["Id", "SystemModstamp"]


def newest_marks(rows: DataFrame, marks: KeyedTable, order: list[str]) -> DataFrame:
    """Per key of ``rows``, the newest of its row and its mark."""
    known = marks.rows_of(rows)
    return latest_per_key(known.unionByName(rows.select(*known.columns)), [marks.key], order)


def write_marks(rows: DataFrame, marks: KeyedTable) -> None:
    """Set the marks of the keys of ``rows``, which has one row per key."""
    marks.apply(rows.select(*marks.schema.names, F.lit("update").alias("action")))


@dataclass(frozen=True)
class Waits:
    """How long a failed change waits for its next try: ``first``, then twice as long each time, up to ``most``."""

    first: timedelta = timedelta(minutes=5)
    most: timedelta = timedelta(days=1)

    def after(self, tries: Column, now: datetime) -> Column:
        """When a change that failed ``tries`` times, last at ``now``, is due again."""
        seconds = F.least(self.first.total_seconds() * F.pow(F.lit(2.0), tries - 1), F.lit(self.most.total_seconds()))
        return F.timestamp_seconds(F.lit(now.timestamp()) + seconds)


@dataclass
class FileProgress:
    """What a stream of file syncs remembers from one micro-batch to the next.

    ``documents`` and ``objects`` hold the change that each document's URL and
    each object's bytes come from, and ``failures`` the changes to try again with
    their last error, how often they were tried and when they are due.  Without
    ``waits`` every run tries all of them.
    """

    documents: KeyedTable
    objects: KeyedTable
    failures: VersionedTable
    waits: Waits | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str, waits: Waits | None = None) -> FileProgress:
        return cls(
            KeyedTable(spark, f"{root}_documents", DOCUMENT_MARKS, "ContentDocumentId"),
            KeyedTable(spark, f"{root}_objects", OBJECT_MARKS, "blob_name"),
            VersionedTable(spark, f"{root}_failures", T.StructType(
                [*(f for f in VERSION_FEED.fields if f.name in FILE_COLUMNS), T.StructField("DownloadError", T.StringType()),
                 T.StructField("tries", T.IntegerType()), T.StructField("next_try", T.TimestampType())])),
            waits,
        )

    def tables(self) -> dict[str, VersionedTable]:
        return {"document_marks": self.documents, "object_marks": self.objects, "file_failures": self.failures}

    def open_changes(self, feed: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
        """The failures to try now and those that wait; a change that ``feed`` brings again is in neither."""
        rows = self.failures.read().join(shuffled(feed), CHANGE, "left_anti")
        due = F.lit(True) if self.waits is None else F.coalesce(F.col("next_try") <= F.timestamp_seconds(F.lit(now.timestamp())), F.lit(True))
        return rows.where(due), rows.where(~due)

    def remember(self, tried: DataFrame, outcomes: DataFrame, waiting: DataFrame, now: datetime) -> None:
        """Keep the changes that failed in this run, and those that still wait."""
        failed = outcomes.where(retryable()).groupBy(*CHANGE).agg(F.max("DownloadError").alias("DownloadError"))
        before = self.failures.read().groupBy(*CHANGE).agg(F.max("tries").alias("before"))
        tries = (F.coalesce("before", F.lit(0)) + 1).cast("int")
        again = F.lit(None).cast("timestamp") if self.waits is None else self.waits.after(F.col("tries"), now)
        rows = tried.select(*FILE_COLUMNS).distinct().join(shuffled(failed), CHANGE).join(shuffled(before), CHANGE, "left")
        rows = rows.withColumn("tries", tries).withColumn("next_try", again).drop("before")
        self.failures.write(rows.unionByName(waiting))


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("SystemModstamp", T.LongType()),
        T.StructField("AzureBlobUrl", T.StringType()),
        T.StructField("DownloadError", T.StringType()),
        T.StructField("SqlUpdateStatus", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("LastSystemModstampInBatch", T.StringType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)


@dataclass
class FileStores:
    """Where a file sync keeps its version table, state, objects and audit trail."""

    table: KeyedTable
    state: VersionedTable
    outcomes: VersionedTable
    commits: CommitLog
    object_root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> FileStores:
        tables = {
            "content_version": KeyedTable(spark, f"{root}/content_version", CONTENT_VERSION, "ContentDocumentId", "Id"),
            "sync_state": VersionedTable(spark, f"{root}/sync_state", SYNC_STATE),
            "version_outcomes": VersionedTable(spark, f"{root}/version_outcomes", OUTCOME_SCHEMA),
        }
        return cls(*tables.values(), CommitLog(spark, f"{root}/file_commits", tables), f"{root}/objects")


@dataclass
class FileSyncResult:
    updated: DataFrame
    state: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    manifest: DataFrame
    stored: DataFrame
    watermark: Watermark
    earliest_failure_ms: int | None


def sync_files(spark: SparkSession, feed: DataFrame, payloads: DataFrame | Fetcher, stores: FileStores,
               initial: str = DEFAULT_INITIAL_STAMP, batch_size: int = BATCH_SIZE,
               account: str = ACCOUNT, container: str = CONTAINER,
               now: datetime | None = None, watermark: Watermark | None = None,
               progress: FileProgress | None = None, micro_batch: int | None = None,
               refused: Column | None = None) -> FileSyncResult:
    """Run one file sync of the version ``feed`` (42 columns, stamp in epoch ms).

    ``payloads`` are recorded responses, or a function that fetches a URL and
    runs on the executors.  A given ``watermark`` replaces the stored one as the
    scan's lower bound.

    With ``progress``, URLs and objects only ever move to a newer change, and
    failed changes are tried again, once they are due, and hold the watermark back
    until they succeed.  So runs over slices of the feed, in any order and even repeated,
    end as one run over all of it.

    ``refused`` is a condition on ``batch_id`` for batches whose URLs the table
    can't take: their files are stored, but they set no URL, are labelled as
    failed and hold the watermark below their stamps.  If the table write itself
    fails, all batches are labelled so before the error goes on.
    """
    if progress is not None:
        stores.commits.include(progress.tables())
    with stores.commits.run():
        return _sync_files(feed, payloads, stores, initial, batch_size, account, container, now or run_time(),
                           watermark, progress, micro_batch, refused)


def _sync_files(feed: DataFrame, payloads: DataFrame | Fetcher, stores: FileStores, initial: str, batch_size: int,
                account: str, container: str, now: datetime, watermark: Watermark | None,
                progress: FileProgress | None, micro_batch: int | None, refused: Column | None) -> FileSyncResult:
    state = stores.state.read()
    if watermark is None:
        watermark = read_watermark(state, VERSION_FEED_NAME, initial)
    feed, waiting = feed.select(*FILE_COLUMNS), None
    if progress is not None:
        due, waiting = progress.open_changes(feed, now)
        feed = feed.unionByName(due.select(*FILE_COLUMNS))
    read = with_blob_names(version_read_rows(feed, watermark), account, container)
    if callable(payloads):
        status = download_files(read.where(~F.col("missing")), payloads, stores.object_root, container,
                                progress.objects if progress else None)
        manifest = status.where("size_bytes is not null or WriteError is not null").select("blob_name", "size_bytes", "WriteError")
        status = status.drop("size_bytes", "WriteError")
    else:
        status = fetch_eligible(read, payloads, with_content=False).transform(materialize)
        manifest = store_files(status, payloads, stores.object_root, container, progress.objects if progress else None)
    attempted, stored = batch_stored(status, manifest, batch_size)
    committed = stored if refused is None else stored.where(~refused)

    def write_outcomes(refused: Column | None) -> DataFrame:
        labelled = label_version_outcomes(read, attempted, stored, refused)
        stores.outcomes.write(labelled.withColumn("micro_batch", F.lit(micro_batch).cast("long")))
        return stores.outcomes.read().drop("micro_batch")

    try:
        source = committed.select("ContentDocumentId", F.col("blob_url").alias("AzureBlobUrl"), "SystemModstamp", "Id")
        if progress is not None:
            newest = latest_per_key(source, ["ContentDocumentId"], ["SystemModstamp", "Id"]).transform(materialize)
            source = newest_marks(newest, progress.documents, ["SystemModstamp", "Id"]).transform(materialize)
        target = stores.table.rows_of(source)
        affected = stores.table.apply(
            update_from(shuffled(target), source, "ContentDocumentId", ["AzureBlobUrl"], ["SystemModstamp", "Id"]).where("action = 'update'"))
        if progress is not None:
            write_marks(source, progress.documents)
    except Exception:
        stores.commits.reopen()
        write_outcomes(F.lit(True))
        stores.commits.commit()
        raise
    outcomes = write_outcomes(refused)

    stamp_ms, record_id, failure = held_back_watermark(outcomes, committed, waiting)
    if progress is not None:
        progress.remember(read, outcomes, waiting, now)
    if stamp_ms is not None:
        stores.state.write(advance_watermark(state, VERSION_FEED_NAME, stamp_ms * 1000, record_id, now))
    return FileSyncResult(stores.table.read_actions(), stores.state.read(), outcomes, file_summary(outcomes, affected),
                          manifest, committed, watermark, failure)


def open_failures(progress: FileProgress) -> DataFrame:
    """The changes that a stream of file syncs still has to download, each with its last error.

    ``failing_since`` is the earliest change among them that asks for the same file.
    """
    rows = progress.failures.read()
    since = rows.groupBy(F.col("VersionDataUrl").alias("url")).agg(F.min("SystemModstamp").alias("since"))
    failed = rows.where(F.col("DownloadError").startswith("Download failed"))
    return failed.join(since, F.col("VersionDataUrl") == F.col("url")).select(
        "Id", "SystemModstamp", "ContentDocumentId", "VersionDataUrl", "DownloadError", F.timestamp_millis("since").alias("failing_since"))


def retry_schedule(progress: FileProgress) -> DataFrame:
    """Every change that failed at its last try, how often it was tried, and when it is due again."""
    return progress.failures.read().select("Id", "SystemModstamp", "VersionDataUrl", "DownloadError", "tries", "next_try")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "content_versions"),
        read_table(spark, tables_dir, "version_payloads"),
        read_table(spark, tables_dir, "sync_state"),
    )


def bootstrap_file_stores(spark: SparkSession, feed: DataFrame, state: DataFrame, root: str) -> FileStores:
    """Stores under ``root`` holding the given state and the version table built from the feed."""
    stores = FileStores.under(spark, root)
    stores.state.write(state)
    stores.table.write(version_table_from_feed(feed))
    stores.commits.commit()
    return stores


def run_file_sync(spark: SparkSession, tables_dir: str) -> tuple[FileStores, FileSyncResult]:
    feed, payloads, state = _inputs(spark, tables_dir)
    stores = bootstrap_file_stores(spark, feed, state, run_folder(spark, "file-sync"))
    return stores, sync_files(spark, feed, payloads, stores)


def file_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version row with its document and stored URL, and whether the sync set it."""
    _, result = run_file_sync(spark, tables_dir)
    return result.updated.select("Id", "ContentDocumentId", "AzureBlobUrl", "action")


def version_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail: status, URL, error and batch watermark of every read version row."""
    _, result = run_file_sync(spark, tables_dir)
    return result.outcomes


def file_sync_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of a file sync."""
    _, result = run_file_sync(spark, tables_dir)
    return result.summary


def version_blob_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the objects a file sync writes: name, URL and stored size."""
    _, result = run_file_sync(spark, tables_dir)
    return result.manifest.where(F.col("WriteError").isNull()).select(
        "blob_name", blob_url(account_url(ACCOUNT), CONTAINER, F.col("blob_name")).alias("blob_url"), "size_bytes"
    )


def _stored_watermark(spark: SparkSession, tables_dir: str) -> Watermark:
    return read_watermark(read_table(spark, tables_dir, "sync_state"), VERSION_FEED_NAME, DEFAULT_INITIAL_STAMP)


def watermark_failure_holdback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the file-sync watermark may advance without passing a failed download."""
    from tidemark.functions.stamps import micros_literal_timestamp

    feed, payloads, state = _inputs(spark, tables_dir)
    watermark = _stored_watermark(spark, tables_dir)
    read = version_read_rows(feed, watermark)
    status = fetch_eligible(read, payloads, with_content=False)
    failure = status.where(F.col("DownloadError").isNotNull()).agg(F.min("SystemModstamp")).first()[0]
    stored = status.where(F.col("DownloadError").isNull())
    candidates = stored if failure is None else stored.where(F.col("SystemModstamp") < F.lit(failure))
    best = candidates.agg(F.max("SystemModstamp").alias("m")).first()["m"]
    new_us, new_id = watermark.micros, watermark.record_id
    if best is not None and best * 1000 > watermark.micros:
        new_us = best * 1000
        new_id = candidates.where(F.col("SystemModstamp") == F.lit(best)).agg(F.min("Id")).first()[0]
    return spark.range(1).select(
        F.lit(VERSION_FEED_NAME).alias("StateName"),
        micros_literal_timestamp(watermark.micros).alias("old_stamp"),
        (micros_literal_timestamp(failure * 1000) if failure is not None else F.lit(None).cast("timestamp")).alias("earliest_failure"),
        micros_literal_timestamp(new_us).alias("new_stamp"),
        F.lit(new_id).cast("string").alias("new_record_id"),
    )


def version_payload_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible changed version with its fetched bytes or the error of the fetch."""
    feed, payloads, _ = _inputs(spark, tables_dir)
    read = version_read_rows(feed, _stored_watermark(spark, tables_dir))
    return fetch_eligible(read, payloads, with_content=True).select(
        "Id", "VersionDataUrl", "SystemModstamp", "Content", "DownloadError"
    )


def version_url_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with a stored change: stored change rows and version rows its URL reaches."""
    feed, payloads, _ = _inputs(spark, tables_dir)
    read = version_read_rows(feed, _stored_watermark(spark, tables_dir))
    stored = fetch_eligible(read, payloads, with_content=False).where(F.col("DownloadError").isNull())
    per_doc = stored.groupBy("ContentDocumentId").agg(F.count(F.lit(1)).alias("stored_changes"))
    rows = version_table_from_feed(feed).groupBy("ContentDocumentId").agg(F.count(F.lit(1)).alias("rows_updated"))
    return per_doc.join(rows, "ContentDocumentId", "left").select(
        "ContentDocumentId", "stored_changes", F.coalesce("rows_updated", F.lit(0)).cast("long").alias("rows_updated")
    )


def version_url_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version row takes the URL of its document's newest fetchable version."""
    feed, payloads, _ = _inputs(spark, tables_dir)
    ok = payloads.where(F.col("HttpStatus") == 200).select("VersionDataUrl")
    source = (
        feed.where(F.col("SystemModstamp").isNotNull() & (F.col("ContentDocumentId") != ""))
        .join(ok, "VersionDataUrl", "left_semi")
        .select(
            "ContentDocumentId", "SystemModstamp", "Id",
            blob_url(account_url(ACCOUNT), CONTAINER, F.col("Id")).alias("AzureBlobUrl"),
        )
    )
    target = version_table_from_feed(feed)
    updated = update_from(target, source.select("ContentDocumentId", "AzureBlobUrl", F.col("SystemModstamp"), "Id"),
                          "ContentDocumentId", ["AzureBlobUrl"], ["SystemModstamp", "Id"])
    return updated.select("Id", "ContentDocumentId", "AzureBlobUrl", "action")


def document_latest_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the version with the greatest stamp (then Id) and its count of versions."""
    feed = read_table(spark, tables_dir, "content_versions")
    rows = feed.where(F.col("SystemModstamp").isNotNull() & (F.col("ContentDocumentId") != ""))
    return rows.groupBy("ContentDocumentId").agg(
        F.max(F.struct("SystemModstamp", "Id")).alias("w"), F.count_distinct("Id").alias("versions")
    ).select("ContentDocumentId", F.col("w.Id").alias("Id"), F.col("w.SystemModstamp").alias("SystemModstamp"), "versions")


def version_blob_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe object name and URL of each distinct (Id, Title, FileExtension)."""
    feed = read_table(spark, tables_dir, "content_versions")
    distinct = feed.where(F.col("Id") != "").select("Id", "Title", "FileExtension").distinct()
    return with_blob_names(distinct)


def version_change_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes after the watermark numbered in consumption order (stamp, then Id)."""
    feed = read_table(spark, tables_dir, "content_versions")
    changes = version_changes(feed, _stored_watermark(spark, tables_dir)).select("Id", "SystemModstamp")
    return with_ordinal(changes, [F.col("SystemModstamp"), F.col("Id")]).df.select("ordinal", "Id", "SystemModstamp")


def version_incremental_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes after the watermark with the columns the file sync needs."""
    feed = read_table(spark, tables_dir, "content_versions")
    return version_changes(feed, _stored_watermark(spark, tables_dir)).select(
        "Id", "ContentDocumentId", "Title", "FileExtension", "VersionDataUrl", "SystemModstamp"
    )


def version_required_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version feed row with whether a required field is missing and why."""
    feed = read_table(spark, tables_dir, "content_versions")
    return require_fields(feed, VERSION_TEXT_FIELDS, ["SystemModstamp"]).select(
        "Id", "SystemModstamp", "missing", "reason"
    )


def watermark_iso_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct version stamp as UTC millisecond text."""
    feed = read_table(spark, tables_dir, "content_versions")
    stamps = feed.select("SystemModstamp").where(F.col("SystemModstamp").isNotNull()).distinct()
    return stamps.select("SystemModstamp", to_iso_millis(millis_to_ntz("SystemModstamp")).alias("iso_text"))


def watermark_legacy_rounding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct version stamp rounded to the legacy 1/300-second steps."""
    feed = read_table(spark, tables_dir, "content_versions")
    stamps = feed.select("SystemModstamp").where(F.col("SystemModstamp").isNotNull()).distinct()
    rounded = stamps.withColumn("rounded", legacy_round_millis("SystemModstamp"))
    return rounded.withColumn("shift", (F.col("rounded") - F.col("SystemModstamp")).cast("int"))



def file_sync_overlapping_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two syncs that both start from the same stored watermark, one after the other.

    The second run re-reads every change the first one stored: object names
    are deterministic and writes overwrite, the URL write-back picks the same
    newest change per document, and the state only moves forward, so the
    overlap repeats work but changes no result.  Returns each version row's
    URL after the first and after the second run, and whether they agree.
    """
    feed, payloads, state = _inputs(spark, tables_dir)
    stores = bootstrap_file_stores(spark, feed, state, run_folder(spark, "file-overlap"))
    start = read_watermark(stores.state.read(), VERSION_FEED_NAME, DEFAULT_INITIAL_STAMP)
    first = sync_files(spark, feed, payloads, stores, watermark=start)
    after_first = stores.table.read().select("Id", F.col("AzureBlobUrl").alias("first_run_url"))
    second = sync_files(spark, feed, payloads, stores, watermark=start)
    first_stamp = first.state.where(F.col("StateName") == VERSION_FEED_NAME).first()["LastSystemModstamp"]
    second_stamp = second.state.where(F.col("StateName") == VERSION_FEED_NAME).first()["LastSystemModstamp"]
    if first_stamp is not None and (second_stamp is None or second_stamp < first_stamp):
        raise RuntimeError("the overlapping run moved the stored watermark backward")
    final = stores.table.read().select("Id", "ContentDocumentId", "AzureBlobUrl")
    return final.join(after_first, "Id", "left").withColumn(
        "runs_agree", F.col("AzureBlobUrl").eqNullSafe(F.col("first_run_url"))
    )


def version_payload_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose declared size differs from the length of the bytes stored for them."""
    feed, payloads, _ = _inputs(spark, tables_dir)
    versions = latest_per_key(feed.select("Id", "SystemModstamp", "VersionDataUrl", "ContentSize"), ["Id"], ["SystemModstamp"])
    lengths = payloads.where((F.col("HttpStatus") == 200) & F.col("Content").isNotNull()).select(
        "VersionDataUrl", F.octet_length("Content").cast("long").alias("stored_bytes"))
    return versions.join(lengths, "VersionDataUrl").where(~F.col("ContentSize").eqNullSafe(F.col("stored_bytes"))).select(
        "Id", "VersionDataUrl", "ContentSize", "stored_bytes", (F.col("stored_bytes") - F.col("ContentSize")).alias("difference"))


def changed_versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows that changed metadata gives the version table, known URLs kept, each with its ``action``.

    ``changes`` are feed rows; of each Id the one with the greatest stamp counts.
    A version that now belongs to another document is also deleted under the old one.
    """
    newest = latest_per_key(changes.select(*FEED_COLUMNS), ["Id"], ["SystemModstamp"]).withColumn(
        "SystemModstamp", millis_to_ntz("SystemModstamp"))
    known = table.select("Id", F.col("ContentDocumentId").alias("__old"), "AzureBlobUrl", F.lit(True).alias("__stored"))
    joined = newest.join(known, "Id", "left")
    columns = [*FEED_COLUMNS, "AzureBlobUrl"]
    moved = joined.where(F.col("__stored") & ~F.col("__old").eqNullSafe(F.col("ContentDocumentId")))
    return joined.select(*columns, F.when(F.col("__stored"), "update").otherwise("insert").alias("action")).unionByName(
        moved.withColumn("ContentDocumentId", F.col("__old")).select(*columns, F.lit("delete").alias("action")))


def sync_versions(spark: SparkSession, feed: DataFrame, payloads: DataFrame | Fetcher, stores: FileStores,
                  initial: str = DEFAULT_INITIAL_STAMP) -> tuple[DataFrame, FileSyncResult]:
    """Merge the changed metadata into the version table, then mirror files and write their URLs, in one run.

    Returns the final table with the ``action`` that the metadata took, and the
    result of the file sync.
    """
    with stores.commits.run():
        watermark = read_watermark(stores.state.read(), VERSION_FEED_NAME, initial)
        stores.table.apply(changed_versions(stores.table.read(), version_changes(feed, watermark)))
        actions = stores.table.read_actions().select("Id", "action")
        result = sync_files(spark, feed, payloads, stores, initial)
        return stores.table.read().join(actions, "Id"), result


def begin_versions(stores: FileStores, feed: DataFrame, state: DataFrame) -> None:
    """Fill new stores with the given state and the versions up to its watermark, each with an earlier URL."""
    watermark = read_watermark(state, VERSION_FEED_NAME, DEFAULT_INITIAL_STAMP)
    stores.state.write(state)
    stores.table.write(version_table_from_feed(feed.where(F.col("SystemModstamp") <= watermark.millis_floor)).withColumn(
        "AzureBlobUrl", blob_url(account_url(ACCOUNT), CONTAINER, F.col("Id"))))


def sync_version_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version table after a sync of metadata and files, with the action that the metadata took."""
    feed, payloads, state = _inputs(spark, tables_dir)
    stores = FileStores.under(spark, run_folder(spark, "version-table"))
    begin_versions(stores, feed, state)
    stores.commits.commit()
    return sync_versions(spark, feed, payloads, stores)[0]


def version_table_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole version table after a sync: changed metadata merged, known URLs kept, new ones written."""
    return sync_version_table(spark, tables_dir).select(*FEED_COLUMNS, "AzureBlobUrl", "action")


def stored_objects(spark: SparkSession, stores: FileStores, changes: DataFrame, container: str = CONTAINER) -> DataFrame:
    """Every stored object with the change it holds, its size and MD5, and whether that is the feed's checksum.

    ``changes`` are the fetched changes with their ``blob_name``; an object holds the newest of its name.
    """
    holds = latest_per_key(changes.select("blob_name", "Id", "SystemModstamp", "Checksum"), ["blob_name"], ["SystemModstamp"])
    objects = object_digests(holds, stores.object_root, container)
    return objects.join(shuffled(holds), "blob_name").select(
        "blob_name", "Id", "SystemModstamp", "size_bytes", "md5", (F.col("md5") == F.lower("Checksum")).alias("intact"))


def file_sync_failed_batches(spark: SparkSession, feed: DataFrame, payloads: DataFrame, state: DataFrame, refused: Column) -> DataFrame:
    """Sync files while some batches of URLs can't be committed, then sync again without failures.

    Returns the outcomes of the first run, and whether the second run reads each row again.
    """
    stores = bootstrap_file_stores(spark, feed, state, run_folder(spark, "file-failures"))
    first = sync_files(spark, feed, payloads, stores, refused=refused)
    held = read_watermark(first.state, VERSION_FEED_NAME, DEFAULT_INITIAL_STAMP)
    sync_files(spark, feed, payloads, stores)
    return first.outcomes.withColumn("reread", F.col("SystemModstamp") > held.millis_floor)


def leftover_files(table: DataFrame, objects: DataFrame, changes: DataFrame, account: str = ACCOUNT, container: str = CONTAINER) -> DataFrame:
    """Stored objects (``blob_name``, ``size_bytes``) that no row of the version table leads to.

    ``last_change`` is the newest of the stored ``changes`` with that name.
    """
    url = blob_url(account_url(account), container, F.col("blob_name"))
    used = table.select(F.col("AzureBlobUrl").alias("__url")).where("__url is not null").distinct()
    last = changes.groupBy("blob_name").agg(F.timestamp_millis(F.max("SystemModstamp")).alias("last_change"))
    return objects.join(used, url == F.col("__url"), "left_anti").join(last, "blob_name").select("blob_name", "size_bytes", "last_change")


def file_store_leftovers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored files of a file sync that no version row leads to, and the space they take."""
    feed, payloads, _ = _inputs(spark, tables_dir)
    stores, result = run_file_sync(spark, tables_dir)
    stored = with_blob_names(feed.select(*FILE_COLUMNS)).join(result.stored.select("Id", "SystemModstamp"), ["Id", "SystemModstamp"], "left_semi")
    full = stored.join(payloads.where("Content is not null").select("VersionDataUrl"), "VersionDataUrl", "left_semi")
    return leftover_files(stores.table.read(), result.manifest.where("WriteError is null"), full)
