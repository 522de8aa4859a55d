"""Link and file syncs over a change feed read as a stream.

The feed is a folder of files that keeps receiving new ones.  Each micro-batch
runs the batch sync's rules against the table the previous micro-batch left,
and the stream's checkpoint records which files were consumed, so a restarted
stream continues where it stopped.  A micro-batch replayed after a crash
re-merges rows that are no newer than the stored ones, which changes nothing.
File syncs also remember which change each URL and object comes from and which
changes failed, so late, repeated and failed ones end as in one batch run.

The lower bound of the scan is the stored watermark at the stream's first
start, kept beside the checkpoint: the stored watermark moves forward with
each micro-batch, and a late row arriving afterwards must still be merged.
No ``withWatermark`` is needed, since the newer-stamp-wins merge already
absorbs late and repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.watermark import Watermark, read_watermark, run_time
from tidemark.plans.files import FileProgress, FileStores, FileSyncResult, Waits, sync_files
from tidemark.plans.links import LinkStores, sync_links
from tidemark.schemas import DEFAULT_INITIAL_STAMP, LINK_FEED, LINK_FEED_NAME, VERSION_FEED, VERSION_FEED_NAME
from tidemark.sinks.storage import VersionedTable, version_of_file
from tidemark.sources.payloads import Fetcher

_BASE_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("micros", T.LongType()),
     T.StructField("from_state", T.BooleanType())]
)


def start_bound(spark: SparkSession, checkpoint: str, state: DataFrame, feed: str, initial: str) -> Watermark:
    """The scan bound of a stream: read once at its first start, then reused on every restart."""
    base = VersionedTable(spark, f"{checkpoint.rstrip('/')}_bound", _BASE_SCHEMA)
    if base.current_version() is None:
        mark = read_watermark(state, feed, initial)
        base.write(spark.createDataFrame([(feed, mark.micros, mark.from_state)], _BASE_SCHEMA))
    row = base.read().first()
    return Watermark(int(row["micros"]), bool(row["from_state"]))


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    """The feed folder as a stream with a fixed schema; optionally a few files per micro-batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def sync_links_stream(spark: SparkSession, stream: DataFrame, stores: LinkStores, checkpoint: str,
                      initial: str = DEFAULT_INITIAL_STAMP, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the streaming link sync; returns the ``StreamingQuery``.

    With ``available_now`` the query consumes what is there and stops (an
    hourly job); otherwise it keeps running on ``processing_time``.
    """
    bound = start_bound(spark, checkpoint, stores.state.read(), LINK_FEED_NAME, initial)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sync_links(spark, batch.select(*[f.name for f in LINK_FEED.fields]), stores, watermark=bound, micro_batch=batch_id)

    stores.table.keep_versions = 2
    return _run(stream, handle, checkpoint, available_now, processing_time)


def stream_progress(spark: SparkSession, stores: FileStores, waits: Waits | None = None) -> FileProgress:
    """What the stream of file syncs over these stores remembers."""
    progress = FileProgress.under(spark, f"{stores.object_root}_progress", waits)
    stores.commits.include(progress.tables())
    return progress


def sync_files_stream(spark: SparkSession, stream: DataFrame, payloads: DataFrame | Fetcher, stores: FileStores,
                      checkpoint: str, initial: str = DEFAULT_INITIAL_STAMP, available_now: bool = True,
                      processing_time: str | None = None, waits: Waits | None = None,
                      clock: Callable[[], datetime] = run_time):
    """Start the streaming file sync; returns the ``StreamingQuery``.

    A failed change is tried again in every micro-batch or, with ``waits``, in
    the first one after it is due by the ``clock``.
    """
    bound = start_bound(spark, checkpoint, stores.state.read(), VERSION_FEED_NAME, initial)
    progress = stream_progress(spark, stores, waits)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sync_files(spark, batch.select(*[f.name for f in VERSION_FEED.fields]), payloads, stores, now=clock(),
                   watermark=bound, progress=progress, micro_batch=batch_id)

    for table in (stores.table, progress.documents, progress.objects):
        table.keep_versions = 2
    return _run(stream, handle, checkpoint, available_now, processing_time)


def retry_files(spark: SparkSession, payloads: DataFrame | Fetcher, stores: FileStores, checkpoint: str,
                initial: str = DEFAULT_INITIAL_STAMP, waits: Waits | None = None, now: datetime | None = None) -> FileSyncResult:
    """Try the failed changes of a stopped stream that are due, though no new ones have arrived.

    A stream has no micro-batch without new files.  The stores have one writer,
    so call this between two starts of the stream.
    """
    bound = start_bound(spark, checkpoint, stores.state.read(), VERSION_FEED_NAME, initial)
    return sync_files(spark, spark.createDataFrame([], VERSION_FEED), payloads, stores, now=now, watermark=bound,
                      progress=stream_progress(spark, stores, waits))


def stream_outcomes(outcomes: VersionedTable) -> DataFrame:
    """Every micro-batch's audit rows; of a micro-batch that ran again, only those of its last run."""
    if not outcomes.versions():
        return outcomes.read()
    rows = outcomes.spark.read.schema(outcomes.schema).parquet(f"{outcomes.root}/v*")
    rows = rows.withColumn("version", version_of_file(2))
    last = rows.groupBy("micro_batch").agg(F.max("version").alias("version"))
    # One row per micro-batch.
    return rows.join(last, ["micro_batch", "version"]).drop("version").select(*outcomes.schema.names)
