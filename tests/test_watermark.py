import datetime as dt

from tidemark.functions.stamps import instant_to_micros
from tidemark.operators.watermark import (
    advance_watermark,
    read_watermark,
    register_feeds,
    seed_watermark,
)
from tidemark.schemas import SYNC_STATE

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)


def state(spark):
    # Made-up state rows for the test.
    return spark.createDataFrame([
        ("A", "r1", dt.datetime(2024, 6, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)),
        ("B", None, None, dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ], SYNC_STATE)


def rows(df):
    return {r["StateName"]: (r["LastRecordId"], r["LastSystemModstamp"]) for r in df.collect()}


def test_fallback_when_row_absent_or_stamp_null(spark):
    s = state(spark)
    assert read_watermark(s, "A", "2024-01-01T00:00:00Z").from_state
    for feed in ("B", "Z"):
        mark = read_watermark(s, feed, "2024-01-01T00:00:00Z")
        assert not mark.from_state
        assert mark.micros == instant_to_micros(dt.datetime(2024, 1, 1, tzinfo=UTC))


def test_advance_only_moves_forward(spark):
    s = state(spark)
    later = instant_to_micros(dt.datetime(2024, 7, 1, tzinfo=UTC))
    earlier = instant_to_micros(dt.datetime(2024, 5, 1, tzinfo=UTC))
    assert rows(advance_watermark(s, "A", later, "r2", NOW))["A"][0] == "r2"
    assert rows(advance_watermark(s, "A", earlier, "r0", NOW))["A"][0] == "r1"
    assert rows(advance_watermark(s, "B", earlier, "b1", NOW))["B"][0] == "b1"
    assert rows(advance_watermark(s, "C", earlier, "c1", NOW))["C"][0] == "c1"


def test_seed_moves_back_and_keeps_the_record_id(spark):
    out = rows(seed_watermark(state(spark), "A", "2024-01-01T00:00:00Z", NOW))
    assert out["A"][0] == "r1"
    assert out["A"][1].replace(tzinfo=None) == dt.datetime(2024, 1, 1)


def test_register_only_where_absent_and_repeat_is_a_no_op(spark):
    candidates = [("A", "2030-01-01T00:00:00Z"), ("C", "2024-01-01T04:00:00Z")]
    once = register_feeds(state(spark), candidates, NOW)
    twice = register_feeds(once, candidates, NOW)
    assert rows(once) == rows(twice)
    assert rows(once)["A"][0] == "r1" and rows(once)["A"][1].year == 2024
    assert set(rows(once)) == {"A", "B", "C"}
