"""Rows without an id, texts that share one, and columns with clashing names in the steps that keep documents."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact, mixing, simhash

ROWS = [(1, "one text"), (1, "another thing entirely"), (None, "one text"), (None, "no id at all here"), (None, "no  id at all here"),
        (None, "a third one without"), (2, "one  text"), (3, None), (4, ""), (5, "five"), (5, "five")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("text_sha256", F.lit("x")).withColumn("mark", F.lit(1)).repartition(4)


def kept(rows):
    return sorted((" ".join((r.text or "").split()), -1 if r.doc_id is None else r.doc_id) for r in rows.collect())


WANTED = [("", 3), ("a third one without", -1), ("another thing entirely", 1), ("five", 5), ("no id at all here", -1)]


def test_one_row_of_each_text_stays(docs):
    rows = exact.drop_copies(docs)
    assert rows.columns == docs.columns and kept(rows) == sorted([*WANTED, ("one text", 2)])
    marked = exact.mark_copies(docs).collect()
    assert len(marked) == len(ROWS)
    assert {(r.doc_id, r.keep_id) for r in marked if r.group_size == 3} == {(1, 2), (2, 2), (None, 2)}


def test_one_row_of_each_group_of_near_copies_stays(docs):
    rows = simhash.drop_near_copies(docs)
    assert rows.columns == docs.columns and kept(rows) == sorted([*WANTED, ("one text", 1)])
    assert simhash.near_copies(docs).where("component_id is null").count() == 3


def test_mixing_takes_any_other_columns(docs):
    extra = {c: F.lit(c) for c in ("lang", "source", "last_epoch", "cut", "row", "leaf_domain", "epoch", "a.b")}
    domain = F.lit("d")
    rows = docs.withColumns(extra)
    plan = mixing.plan(rows, domain, {}, share=1.0, most_epochs=1)
    taken = mixing.take(rows, plan, domain)
    assert taken.columns == [c for c in rows.columns if c != "epoch"] + ["domain", "epoch"]
    assert {(r.last_epoch, r.cut, r["a.b"], r.epoch) for r in taken.collect()} == {("last_epoch", "cut", "a.b", 0)}
