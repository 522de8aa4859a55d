from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.plans import files
from tidemark.plans.files import FileProgress, Waits, bootstrap_file_stores, retry_schedule, sync_files
from tidemark.schemas import SYNC_STATE, VERSION_FEED
from tidemark.session import run_folder
from tidemark.sinks.blobs import read_blobs
from tidemark.streaming.syncs import retry_files, start_bound

START = 1_735_700_000_000


def versions(spark, rows):
    """Made-up feed rows ``(Id, document, seconds after the start, URL, title)``."""
    schema = "Id string, ContentDocumentId string, s long, VersionDataUrl string, Title string"
    df = spark.createDataFrame(rows, schema).withColumn("SystemModstamp", F.lit(START) + F.col("s") * 1000)
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in VERSION_FEED.fields))


def answers(spark, urls):
    return spark.createDataFrame([(u, 200, u.encode()) for u in urls], "VersionDataUrl string, HttpStatus int, Content binary")


class Mirror:
    """One set of stores, synced slice by slice."""

    def __init__(self, spark, feed, state=(), waits=None):
        self.spark = spark
        self.stores = bootstrap_file_stores(spark, feed, spark.createDataFrame(list(state), SYNC_STATE), run_folder(spark, "progress-test"))
        self.progress = FileProgress.under(spark, f"{self.stores.object_root}_progress", waits)

    def sync(self, rows, urls, fetcher=None, now=None):
        return sync_files(self.spark, versions(self.spark, rows), fetcher or answers(self.spark, urls), self.stores,
                          watermark=files.Watermark(START * 1000, False), progress=self.progress, now=now)

    def ends(self):
        """URL per version, bytes per object, and the stored stamp in seconds after the start."""
        urls = {r.Id: r.AzureBlobUrl for r in self.stores.table.read().collect()}
        objects = {r.blob_name: bytes(r.content).decode() for r in read_blobs(self.spark, self.stores.object_root, files.CONTAINER).collect()}
        stamp = self.stores.state.read().select(F.max(F.unix_millis("LastSystemModstamp"))).first()[0]
        return urls, objects, (stamp - START) // 1000 if stamp else None


ROWS = [("v1", "d1", 1, "u1", "a"), ("v2", "d1", 2, "u2", "b"), ("v1", "d1", 3, "u3", "a"), ("v3", "d2", 4, "u4", "c")]
URLS = ["u1", "u2", "u3", "u4"]


@pytest.fixture(scope="module")
def whole(spark):
    mirror = Mirror(spark, versions(spark, ROWS))
    mirror.sync(ROWS, URLS)
    return mirror.ends()


def test_an_older_change_that_comes_last_changes_nothing(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS))
    for row in reversed(ROWS):
        mirror.sync([row], URLS)
    assert mirror.ends()[:2] == whole[:2]


def test_an_older_download_that_comes_last_changes_nothing(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS))
    for row in reversed(ROWS):
        mirror.sync([row], URLS, lambda url: (200, url.encode()))
    assert mirror.ends()[:2] == whole[:2]


def test_a_failed_download_is_tried_again_and_holds_the_watermark(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS))
    mirror.sync(ROWS[:3], ["u1", "u3"])
    assert mirror.ends()[2] == 1
    mirror.sync(ROWS[3:], ["u1", "u3", "u4"])
    assert mirror.ends()[2] in (1, None)
    mirror.sync([], URLS)
    assert mirror.ends()[:2] == whole[:2] and mirror.progress.failures.read().count() == 0


def test_a_failed_download_waits_longer_each_time_and_is_never_lost(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS), waits=Waits(timedelta(hours=1), timedelta(hours=3)))
    asked, begin = [], datetime(2025, 1, 1, tzinfo=timezone.utc)

    def fetch(url):
        # Made-up endpoint: one URL is down.
        return (503, None) if url == "u2" else (200, url.encode())

    for hour in (0, 1, 2, 3, 5):
        mirror.sync(ROWS if hour == 0 else [], [], fetch, begin + timedelta(hours=hour))
        [row] = retry_schedule(mirror.progress).withColumn("due", F.unix_seconds("next_try")).collect()
        asked.append((row.Id, row.tries, (row.due - begin.timestamp()) / 3600))
    assert asked == [("v2", 1, 1), ("v2", 2, 3), ("v2", 2, 3), ("v2", 3, 6), ("v2", 3, 6)] and mirror.ends()[2] == 1
    mirror.sync([], URLS, now=begin + timedelta(hours=6))
    assert mirror.ends()[:2] == whole[:2] and retry_schedule(mirror.progress).count() == 0


def test_a_late_change_that_failed_is_tried_without_new_ones(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS))
    checkpoint = f"{mirror.stores.object_root}_checkpoint"
    start_bound(spark, checkpoint, mirror.stores.state.read(), files.VERSION_FEED_NAME, files.DEFAULT_INITIAL_STAMP)
    mirror.sync(ROWS[3:], URLS)
    mirror.sync(ROWS[:3], ["u1", "u3"])
    retry_files(spark, answers(spark, URLS), mirror.stores, checkpoint)
    assert mirror.ends()[:2] == whole[:2]


@pytest.mark.parametrize("step", ["write_marks", "update_from", "held_back_watermark"])
def test_a_run_that_stops_anywhere_can_be_repeated(spark, whole, monkeypatch, step):
    mirror = Mirror(spark, versions(spark, ROWS))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files, step, stop)
        with pytest.raises(RuntimeError):
            mirror.sync(ROWS, URLS)
    mirror.sync(ROWS, URLS)
    assert mirror.ends() == whole


def test_live_downloads_store_the_newest_file_and_keep_errors(spark, whole):
    mirror = Mirror(spark, versions(spark, ROWS))

    def fetch(url):
        # Made-up endpoint: one URL is gone, the others answer with their own name.
        return (404, None) if url == "u4" else (200, url.encode())

    result = sync_files(spark, versions(spark, ROWS), fetch, mirror.stores, watermark=files.Watermark(START * 1000, False))
    errors = {r.Id: r.DownloadError for r in result.outcomes.where("DownloadError is not null").collect()}
    assert errors == {"v3": "Download failed: HTTP 404 from u4"}
    urls, objects, stamp = mirror.ends()
    assert stamp == 3 and {k: v for k, v in whole[1].items() if "u4" not in v} == objects
    assert {k: v for k, v in urls.items() if k != "v3"} == {k: v for k, v in whole[0].items() if k != "v3"} and urls["v3"] is None
