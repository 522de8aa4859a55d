import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import names, stamps


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def evaluate(spark, values, fn, kind="string"):
    rows = one_column(spark, values, kind).select("v", fn(F.col("v")).alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_epoch_millis_text(spark):
    out = evaluate(spark, ["1718424000123", " 1718424000123.0 ", "1.7e+12", "1718424000123.4567",
                           "n/a", "-", "", "99999999999999999999", "1.7e+12x"], stamps.from_epoch_millis_text)
    assert out["1718424000123"] == dt.datetime(2024, 6, 15, 4, 0, 0, 123000)
    assert out[" 1718424000123.0 "] == dt.datetime(2024, 6, 15, 4, 0, 0, 123000)
    assert out["1.7e+12"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert out["1718424000123.4567"] == dt.datetime(2024, 6, 15, 4, 0, 0, 123456)
    assert all(out[k] is None for k in ["n/a", "-", "", "99999999999999999999", "1.7e+12x"])


def test_iso_millis_text(spark):
    df = spark.createDataFrame([(1718424000123,)], "ms long")
    text = df.select(stamps.to_iso_millis(stamps.millis_to_ntz("ms"))).first()[0]
    assert text == "2024-06-15T04:00:00.123Z"


def test_iso_text_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("1718424000123",)], "s string")
        text = df.select(stamps.to_iso_millis(stamps.from_epoch_millis_text("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert text == "2024-06-15T04:00:00.123Z"


@pytest.mark.parametrize("m,expected", [(1, 0), (2, 3), (5, 7), (8, 7), (999, 1000)])
def test_legacy_rounding(spark, m, expected):
    base = 1718424000000
    df = spark.createDataFrame([(base + m,)], "ms long")
    assert df.select(stamps.legacy_round_millis("ms")).first()[0] == base + expected


BLOB_CASES = [
    ("v1", "Q1 Report (final)", "pdf", "v1_Q1_Report_final.pdf"),
    ("v2", None, None, "v2_v2.bin"),
    ("v3", "???", "txt", "v3_.txt"),
    ("v4", "a.pdf", "pdf", "v4_a.pdf.pdf"),
    ("v5", "Résumé / 2024", "doc", "v5_Résumé__2024.doc"),
    ("v6", "../x", "", "v6_..x.bin"),
]


def test_blob_names(spark):
    df = spark.createDataFrame([c[:3] for c in BLOB_CASES], "Id string, Title string, Ext string")
    rows = df.select("Id", names.blob_name("Id", "Title", "Ext").alias("n")).collect()
    assert {r["Id"]: r["n"] for r in rows} == {c[0]: c[3] for c in BLOB_CASES}


def test_chunk_file_names(spark):
    df = spark.createDataFrame([(1,), (7,), (999,), (1000,)], "n int")
    got = [r[0] for r in df.select(names.chunk_file_name("x", F.col("n"))).collect()]
    assert got == ["x_chunk_001.csv", "x_chunk_007.csv", "x_chunk_999.csv", "x_chunk_1000.csv"]


def test_utf16_length_counts_astral_characters_twice(spark):
    # Made-up text for the test: two plain letters and one emoji.
    df = spark.createDataFrame([("ab\U0001F600",)], "s string")
    assert df.select(names.utf16_length("s")).first()[0] == 4
