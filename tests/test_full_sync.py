import io

import pytest
from pyspark.sql import functions as F

from tidemark.plans import files, links
from tidemark.plans.files import FileProgress, begin_versions, open_failures, sync_files
from tidemark.plans.full import AllStores, sync_all
from tidemark.plans.links import access_periods, begin_links, prepare_link_feed, sync_by_buckets
from tidemark.schemas import LINK_FEED_NAME, SYNC_STATE, VERSION_FEED_NAME
from tidemark.session import run_folder
from tidemark.sinks.blobs import object_digests

from test_file_progress import ROWS as VERSION_ROWS
from test_file_progress import START, URLS, answers, versions
from test_link_runs import ROWS as LINK_ROWS
from test_link_runs import feed, millis, stores


@pytest.fixture
def inputs(spark):
    state = spark.createDataFrame([], SYNC_STATE)
    return feed(spark, LINK_ROWS), versions(spark, VERSION_ROWS), answers(spark, URLS), state


def begun(spark, inputs):
    held = AllStores.under(spark, run_folder(spark, "full-test"))
    begin_links(held.links, inputs[0].where("false"), inputs[3])
    begin_versions(held.files, inputs[1].where("false"), inputs[3])
    held.commits.commit()
    return held


def seen(held):
    return (sorted((r.Id, r.Visibility) for r in held.links.table.read().collect()),
            sorted((r.Id, r.AzureBlobUrl) for r in held.files.table.read().collect()),
            sorted((r.StateName, r.LastSystemModstamp) for r in held.links.state.read().collect()),
            held.links.outcomes.read().count(), held.files.outcomes.read().count())


@pytest.mark.parametrize("part, step", [("links", "table"), ("files", "outcomes"), (None, "commits")])
def test_a_run_over_all_feeds_counts_as_a_whole(spark, inputs, monkeypatch, part, step):
    held = begun(spark, inputs)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(getattr(getattr(held, part) if part else held, step), {"table": "apply", "outcomes": "write", "commits": "commit"}[step], stop)
        with pytest.raises(KeyboardInterrupt):
            sync_all(spark, *inputs[:3], held)
    assert seen(held) == ([], [], [], 0, 0)
    results = sync_all(spark, *inputs[:3], held)
    assert {feed: {r.action for r in rows.collect()} for feed, rows in results.items()} == {LINK_FEED_NAME: {"insert"}, VERSION_FEED_NAME: {"insert"}}
    link_rows, version_rows, marks, *counts = seen(held)
    assert link_rows == [("a", "2"), ("b", "2"), ("c", "1"), ("old", "1")] and [i for i, _ in version_rows] == ["v1", "v2", "v3"]
    assert all(url for _, url in version_rows) and [name for name, _ in marks] == sorted([LINK_FEED_NAME, VERSION_FEED_NAME])
    assert counts == [len(LINK_ROWS), len(VERSION_ROWS)]


def file_stores(spark, inputs):
    return files.bootstrap_file_stores(spark, inputs[1], inputs[3], run_folder(spark, "file-batches-test"))


def test_refused_url_batches_keep_their_files_and_come_again(spark, inputs):
    held = file_stores(spark, inputs)
    first = sync_files(spark, *inputs[1:3], held, batch_size=1, refused=F.col("batch_id") == 3)
    got = {r.SystemModstamp - START: (r.SqlUpdateStatus, bool(r.AzureBlobUrl), r.LastSystemModstampInBatch is None) for r in first.outcomes.collect()}
    assert got[3000] == (files.FAILED, True, True) and got[4000] == (files.SUCCESS, True, False)
    assert {r.Id: r.AzureBlobUrl and r.AzureBlobUrl[-6:] for r in held.table.read().collect()} == {"v1": "_b.bin", "v2": "_b.bin", "v3": "_c.bin"}
    assert first.state.select(F.max(F.unix_millis("LastSystemModstamp"))).first()[0] == START + 2000
    sync_files(spark, *inputs[1:3], held)
    assert {r.Id: r.AzureBlobUrl[-6:] for r in held.table.read().collect()} == {"v1": "_a.bin", "v2": "_a.bin", "v3": "_c.bin"}


def test_a_failed_url_write_leaves_failed_outcomes(spark, inputs, monkeypatch):
    held = file_stores(spark, inputs)

    def broken(*args):
        raise OSError("no space")

    monkeypatch.setattr(held.table, "apply", broken)
    with pytest.raises(OSError, match="no space"):
        sync_files(spark, *inputs[1:3], held, batch_size=3)
    assert sorted(r.SqlUpdateStatus for r in held.outcomes.read().collect()) == [files.FAILED_FINAL] + [files.FAILED] * 3
    assert held.state.read().count() == 0 and held.table.read().where("AzureBlobUrl is not null").count() == 0


def test_open_failures_name_the_first_change_that_asks_for_a_file(spark, inputs):
    held = file_stores(spark, inputs)
    progress = FileProgress.under(spark, f"{held.object_root}_progress")
    rows = [("v1", "d1", 5, "u9", "a"), ("v1", "d1", 7, "u9", "b"), ("v2", "d1", 6, "u2", "c")]
    for row in reversed(rows):
        sync_files(spark, versions(spark, [row, row]), inputs[2], held, progress=progress, watermark=files.Watermark(START * 1000, False))
    got = sorted((r.SystemModstamp - START, r.since - START) for r in open_failures(progress).withColumn("since", F.unix_millis("failing_since")).collect())
    assert got == [(5000, 5000), (7000, 5000)]
    sync_files(spark, versions(spark, []), answers(spark, ["u9"]), held, progress=progress, watermark=files.Watermark(START * 1000, False))
    assert open_failures(progress).count() == 0


def test_open_files_are_copied_piece_by_piece_and_broken_ones_leave_nothing(spark, inputs):
    held = file_stores(spark, inputs)

    def fetch(url):
        class Broken(io.BytesIO):
            def read(self, size=-1):
                raise ConnectionError("gone")

        # Made-up endpoint: one file is long, one breaks off.
        return 200, {"u1": io.BytesIO(b"x" * (5 << 20)), "u3": Broken(b"y")}.get(url, url.encode())

    result = sync_files(spark, inputs[1], fetch, held)
    assert {r.Id: r.DownloadError for r in result.outcomes.where("DownloadError is not null").collect()} == {"v1": "Download failed: ConnectionError: gone"}
    assert {r.blob_name: r.size_bytes for r in object_digests(result.manifest.where("size_bytes is not null"), held.object_root, files.CONTAINER).collect()} == {
        "v1_a.bin": 5 << 20, "v2_b.bin": 2, "v3_c.bin": 2}


def test_only_buckets_with_changes_are_written(spark):
    rows = [(f"l{i}", "d", i, "1") for i in range(60)] + [("l3", "d", 70, "2"), ("new", "d", 71, "1")]
    changes = feed(spark, rows)
    got = sync_by_buckets(spark, changes, stores(spark, changes), F.col("batch_id") == 2).collect()
    changed = {r.bucket for r in got if r.action != "keep"}
    assert len(got) == 61 and {r.bucket for r in got if r.rewritten} == changed and len({r.bucket for r in got}) > len(changed)


def test_access_periods_match_a_look_at_every_time(spark):
    rows = [("a", "d", 1, "1"), ("a", "d", 4, "x"), ("b", "d", 4, "1"), ("b", "d", 6, "x"), ("c", "d", 8, "1"), ("c", "d", 8, "1"),
            ("e", "f", 2, "1"), ("e", "d", 3, "1"), ("e", "d", 5, "x"), ("g", "f", 9, "x")]
    deleted = feed(spark, rows).withColumn("IsDeleted", F.col("Visibility") == "x")
    got = [(r.ContentDocumentId, r.access_from, r.access_to) for r in access_periods(prepare_link_feed(deleted)).collect()]
    for hour in range(12):
        at = F.lit(int(millis(hour)) * 1000)
        table = links.link_table_as_of(prepare_link_feed(deleted), F.timestamp_micros(at).cast("timestamp_ntz"))
        want = {r.ContentDocumentId for r in table.where("not IsDeleted").collect()}
        now = spark.range(1).select(F.timestamp_micros(at).cast("timestamp_ntz")).first()[0]
        assert {doc for doc, start, end in got if start <= now and (end is None or end > now)} == want
    assert len(got) == 3
