import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.stamps import to_utc
from tidemark.schemas import CONTACT, CONTENT_DOCUMENT_LINK, SYNC_STATE
from tidemark.sinks.tables import ensure_table
from tidemark.sources.payloads import fetch_recorded, fetch_with


def test_callable_fetcher_keeps_errors_per_row(spark):
    def fake_fetcher(url):
        # Made-up endpoint for the test: answers by the end of the URL.
        if url.endswith("ok"):
            return 200, url.encode()
        if url.endswith("gone"):
            return 404, None
        raise ConnectionError("no route")

    df = spark.createDataFrame([("u/ok",), ("u/gone",), ("u/down",), (None,)], "url string")
    out = {r["url"]: (r["HttpStatus"], r["Content"], r["DownloadError"]) for r in fetch_with(df, "url", fake_fetcher).collect()}
    assert out["u/ok"] == (200, bytearray(b"u/ok"), None)
    assert out["u/gone"][0] == 404 and "HTTP 404" in out["u/gone"][2]
    assert out["u/down"][1] is None and "ConnectionError" in out["u/down"][2]
    assert out[None][2].startswith("Download failed")


def test_ensure_table_creates_then_only_adds_missing_columns(spark):
    location = tempfile.mkdtemp(prefix="tidemark-tables-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tidemark_setup_test LOCATION '{location}'")
    name = "tidemark_setup_test.links"
    narrow = CONTENT_DOCUMENT_LINK.fields[:3]
    from pyspark.sql import types as T

    assert ensure_table(spark, name, T.StructType(narrow), f"{location}/links") == ["Id", "LinkedEntityId", "ContentDocumentId"]
    spark.createDataFrame([("l1", "e1", "d1")], T.StructType(narrow)).write.insertInto(name)
    added = ensure_table(spark, name, CONTENT_DOCUMENT_LINK, f"{location}/links")
    assert added == [f.name for f in CONTENT_DOCUMENT_LINK.fields[3:]]
    assert ensure_table(spark, name, CONTENT_DOCUMENT_LINK, f"{location}/links") == []
    row = spark.table(name).first()
    assert row["Id"] == "l1" and row["Visibility"] is None
    assert ensure_table(spark, "tidemark_setup_test.state", SYNC_STATE, f"{location}/state")
    assert len(CONTACT.fields) == 187


def test_to_utc_with_and_without_legacy_rounding(spark):
    df = spark.createDataFrame([("2024-06-15T06:00:00.001+02:00",), ("2024-06-15T04:00:00.999Z",), ("nope",)], "s string")
    plain = [r[0] for r in df.select(to_utc("s")).collect()]
    assert plain[0] == dt.datetime(2024, 6, 15, 4, 0, 0, 1000) and plain[2] is None
    rounded = [r[0] for r in df.select(to_utc(F.col("s"), legacy_rounding=True)).collect()]
    assert rounded[0] == dt.datetime(2024, 6, 15, 4, 0, 0)
    assert rounded[1] == dt.datetime(2024, 6, 15, 4, 0, 1)


def test_recorded_responses_are_joined_without_the_driver(spark, capsys):
    rows = spark.createDataFrame([("a", "u"), ("b", "x")], "Id string, url string")
    answers = spark.createDataFrame([("u", 200, b"1")], "url string, HttpStatus int, Content binary")
    fetched = fetch_recorded(rows, "url", answers)
    assert {r.Id: r.DownloadError is None for r in fetched.collect()} == {"a": True, "b": False}
    capsys.readouterr()
    fetched.explain()
    assert "Broadcast" not in capsys.readouterr().out
