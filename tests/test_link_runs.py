import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ordinal import preview
from tidemark.operators.watermark import Watermark
from tidemark.operators.validate import  require_fields
from tidemark.plans import links
from tidemark.plans.links import bootstrap_link_stores, sync_links
from tidemark.schemas import  SYNC_STATE
from tidemark.session import run_folder

START = dt.datetime(2025, 1, 1)


def millis(hours):
    return str(int((START + dt.timedelta(hours=hours)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000))


def feed(spark, rows):
    """Made-up link changes ``(Id, document, hours after the start or a text, visibility)``."""
    made = [(i, "e", doc, False, millis(at) if isinstance(at, int) else at, "V", seen) for i, doc, at, seen in rows]
    return spark.createDataFrame(made, "Id string, LinkedEntityId string, ContentDocumentId string, IsDeleted boolean, "
                                       "SystemModstamp string, ShareType string, Visibility string")


def stores(spark, changes):
    state = spark.createDataFrame([(links.LINK_FEED_NAME, None, START, START)], SYNC_STATE)
    return bootstrap_link_stores(spark, changes, state, run_folder(spark, "link-runs-test"))


ROWS = [("a", "d", 1, "1"), ("b", "d", 2, "1"), ("a", "d", 3, "2"), ("c", "d", 24, "1"), ("b", "d", 30, "2"),
        ("", "d", 5, "1"), ("x", None, 5, "1"), ("y", "d", "n/a", "1"), ("z", "d", None, "1"), ("old", "d", -5, "1")]


def table(held):
    return {r.Id: r.Visibility for r in held.table.read().collect()}


def state_hours(held):
    row = held.state.read().first()
    return (row.LastSystemModstamp - START).total_seconds() / 3600, row.LastRecordId


def test_outcomes_and_summary_of_a_run(spark):
    changes = feed(spark, ROWS)
    held = stores(spark, changes)
    result = sync_links(spark, changes, held, batch_size=2)
    got = sorted((r.ordinal or 99, r.Id, r.SqlUpdateStatus, r.batch_id, r.LastSystemModstampInBatch) for r in result.outcomes.collect())
    assert got == [
        (1, "a", "Success (Batched)", 1, "2025-01-01T02:00:00.000Z"), (2, "b", "Success (Batched)", 1, "2025-01-01T02:00:00.000Z"),
        (3, "a", "Success (Batched)", 2, "2025-01-02T00:00:00.000Z"), (4, "c", "Success (Batched)", 2, "2025-01-02T00:00:00.000Z"),
        (5, "b", "Success (Batched - Final)", 3, "2025-01-02T06:00:00.000Z"),
        (99, "", links.MISSING_DATA, None, None), (99, "x", links.MISSING_DATA, None, None),
        (99, "y", links.PROCESSING_ERROR, None, None), (99, "z", links.MISSING_DATA, None, None)]
    assert tuple(result.summary.first()) == (9, 3, 1, 5, 3)
    assert table(held) == {"old": "1", "a": "2", "b": "2", "c": "1"}
    assert [r.Id for r in preview(result.outcomes.where("ordinal is not null"), ["ordinal"], ["Id"], 3).collect()] == ["a", "b", "a"]


def test_refused_batches_change_nothing_and_come_again(spark):
    changes = feed(spark, ROWS)
    held = stores(spark, changes)
    result = sync_links(spark, changes, held, batch_size=2, refused=F.col("batch_id") == 2)
    statuses = {(r.batch_id, r.SqlUpdateStatus, r.LastSystemModstampInBatch is None) for r in result.outcomes.where("ordinal is not null").collect()}
    assert statuses == {(1, "Success (Batched)", False), (2, "Failed (Batched)", True), (3, "Success (Batched - Final)", False)}
    assert table(held) == {"old": "1", "a": "1", "b": "2"} and state_hours(held) == (2.0, "b")
    sync_links(spark, changes, held, batch_size=2)
    assert table(held) == {"old": "1", "a": "2", "b": "2", "c": "1"} and state_hours(held)[0] == 30.0


def test_a_failed_table_write_leaves_failed_outcomes(spark, monkeypatch):
    changes = feed(spark, ROWS)
    held = stores(spark, changes)

    def broken(*args):
        raise OSError("no space")

    monkeypatch.setattr(held.table, "apply", broken)
    with pytest.raises(OSError, match="no space"):
        sync_links(spark, changes, held, batch_size=2)
    statuses = {r.SqlUpdateStatus for r in held.outcomes.read().where("ordinal is not null").collect()}
    assert statuses == {"Failed (Batched)", "Failed (Batched - Final)"}
    assert state_hours(held)[0] == 0 and table(held) == {"old": "1"}


def test_one_run_per_day_ends_as_one_sync(spark):
    changes = feed(spark, ROWS)
    held = stores(spark, changes)
    runs = sorted(map(tuple, links.sync_links_daily(spark, changes, held).collect()))
    hours = [START + dt.timedelta(hours=h) for h in (3, 30)]
    assert runs == [(dt.date(2025, 1, 1), 3, hours[0]), (dt.date(2025, 1, 2), 2, hours[1])]
    assert table(held) == {"old": "1", "a": "2", "b": "2", "c": "1"}


def test_runs_resume_among_links_that_share_a_stamp(spark):
    rows = [("a", "d", 1, "1"), ("b", "d", 1, "1"), ("b", "d", 1, "1"), ("c", "d", 1, "1"), ("a", "d", 2, "2")]
    changes = feed(spark, rows)
    held = stores(spark, changes)
    ends = [(int(millis(1)) * 1000, "b"), (int(millis(1)) * 1000, "c"), (int(millis(2)) * 1000, "a")]
    got = {r.Id: (r.Visibility, r.run) for r in links.sync_links_by_cursor(spark, changes, held, ends).collect()}
    assert got == {"a": ("2", 3), "b": ("1", 1), "c": ("1", 2)} and state_hours(held) == (2.0, "a")


def test_required_fields_name_every_reason(spark):
    df = spark.createDataFrame([("i", "d", 1), ("", None, 1), ("i", " ", None)], "Id string, Doc string, s long")
    got = [(r.missing, r.reason) for r in require_fields(df, ["Id", "Doc"], ["s"]).collect()]
    assert [m for m, _ in got] == [False, True, True] and got[0][1] is None
    assert "Id" in got[1][1] and "Doc" in got[1][1] and "Doc" not in got[2][1] and "s" in got[2][1]


def test_a_stamp_is_parsed_once_for_all_filters_and_columns(spark, capsys):
    texts = ["1735689600000", " 1735689600000 ", "1735689600000.5", "1.7356896e12", "253402300800000", "-1000", "12\n", "n/a", None]
    changes = feed(spark, [(f"{i}", "d", text, "1") for i, text in enumerate(texts)])
    prepared = links.prepare_link_feed(changes)
    half = dt.timedelta(microseconds=500)
    assert {int(r.Id): r.stamp for r in prepared.collect()} == {
        0: START, 1: START, 2: START + half, 3: START, 4: None, 5: dt.datetime(1969, 12, 31, 23, 59, 59), 6: None, 7: None, 8: None}
    capsys.readouterr()
    links.read_rows(prepared, Watermark(0, True)).where("usable").select("Id", "stamp").explain()
    assert capsys.readouterr().out.count("timestampadd") == 1


def test_the_last_batch_is_found_without_putting_the_changes_in_order(spark, small, monkeypatch):
    number, numbered = links.number_changes, []
    monkeypatch.setattr(links, "number_changes", lambda changes: numbered.append(changes) or number(changes))
    rows = links.link_sync_buckets_job(spark, small).collect()
    assert len(numbered) == 2  # once in each of the two syncs
    assert 1 <= sum(r.action != "keep" for r in rows) <= links.BATCH_SIZE
    assert {r.bucket for r in rows if r.rewritten} == {r.bucket for r in rows if r.action != "keep"}
