import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import insert_missing, latest_per_key, merge_newer, newer_changes, newest_changes, possible_matches, update_from, upsert
from tidemark.operators.validate import constraint_flags

SCHEMA = "Id string, stamp int, value string, deleted boolean"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df):
    return {r["Id"]: (r["stamp"], r["value"], r["deleted"], r["action"]) for r in df.collect()}


def run_merge(spark, target, changes):
    dedup = latest_per_key(table(spark, changes), ["Id"], ["stamp"])
    return as_dict(merge_newer(table(spark, target), dedup, "Id", "stamp"))


def test_newer_stamp_wins_edge_cases(spark):
    target = [("a", 10, "a", False), ("b", 10, "a", False), ("c", 10, "a", False), ("d", 10, "a", False),
              ("e", None, "a", False), ("f", 10, "a", False), ("g", 10, "a", False), ("h", 10, "a", False)]
    changes = [("n", 10, "b", False), ("a", 11, "b", False), ("b", 11, None, False), ("c", 10, "b", False),
               ("d", 9, "b", False), ("e", 11, "b", False), ("g", 11, "a", True), ("h", 11, "b", False),
               ("h", 12, "c", False)]
    expected = {
        "n": (10, "b", False, "insert"), "a": (11, "b", False, "update"), "b": (11, None, False, "update"),
        "c": (10, "a", False, "keep"), "d": (10, "a", False, "keep"), "e": (None, "a", False, "keep"),
        "f": (10, "a", False, "keep"), "g": (11, "a", True, "update"), "h": (12, "c", False, "update"),
    }
    assert run_merge(spark, target, changes) == expected


def largest_share(spark, joined):
    """The largest share of the rows that one task of a result holds."""
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skew_settings(spark):
    """Settings under which a small table already counts as skewed, and nothing is small enough to broadcast."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_document_with_most_versions_is_split_over_tasks(spark, skew_settings):
    target = spark.range(0, 40_000, 1, 8).selectExpr("concat('v', id) Id", "if(id % 10 < 8, 'hot', concat('d', id)) doc", "cast(null as string) url")
    source = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 10 < 8, 'hot', concat('d', id)) doc", "'u' url", "id stamp")
    out = update_from(target, source, "doc", ["url"], ["stamp"])
    assert out.where("url = 'u'").count() == 40_000
    assert largest_share(spark, out) < 0.5


def test_rows_without_a_key_are_spread_over_tasks(spark, skew_settings):
    rows = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 10 < 8, null, concat('c', id)) Id")
    known = rows.where("Id like '%8'").limit(50)
    flagged = constraint_flags(rows, T.StructType([T.StructField("Id", T.StringType())]), "Id", known)
    assert flagged.where("null_key").count() == 32_000 and flagged.where("existing_key").count() == 50
    assert largest_share(spark, flagged) < 0.5


rows = st.lists(
    st.tuples(st.sampled_from("abcde"), st.integers(0, 5), st.sampled_from(["x", "y", None]), st.booleans()),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(target_rows=rows, change_rows=rows)
def test_replaying_a_merge_changes_nothing(spark, target_rows, change_rows):
    target = latest_per_key(table(spark, target_rows), ["Id"], ["stamp", "value"])
    changes = latest_per_key(table(spark, change_rows), ["Id"], ["stamp", "value"])
    once = merge_newer(target, changes, "Id", "stamp").drop("action")
    twice = merge_newer(once, changes, "Id", "stamp")
    assert twice.where(F.col("action") != "keep").count() == 0
    assert sorted(map(tuple, twice.drop("action").collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@settings(max_examples=10, deadline=None)
@given(change_rows=rows, cut=st.integers(0, 12))
def test_any_split_into_runs_gives_the_same_table(spark, change_rows, cut):
    empty = table(spark, [])
    whole = merge_newer(empty, latest_per_key(table(spark, change_rows), ["Id"], ["stamp", "value"]), "Id", "stamp")
    first = merge_newer(empty, latest_per_key(table(spark, change_rows[:cut]), ["Id"], ["stamp", "value"]), "Id", "stamp")
    second = merge_newer(first.drop("action"), latest_per_key(table(spark, change_rows[cut:]), ["Id"], ["stamp", "value"]), "Id", "stamp")
    left = {r["Id"]: r["stamp"] for r in whole.collect()}
    right = {r["Id"]: r["stamp"] for r in second.collect()}
    assert left == right


def test_update_from_sets_every_matching_row_and_never_inserts(spark):
    target = spark.createDataFrame([("v1", "d1", None), ("v2", "d1", None), ("v3", "d2", None)],
                                   "Id string, doc string, url string")
    source = spark.createDataFrame([("d1", "u1", 1, "v1"), ("d9", "u9", 1, "v9")],
                                   "doc string, url string, stamp int, Id string")
    out = {r["Id"]: (r["url"], r["action"]) for r in
           update_from(target, source, "doc", ["url"], ["stamp", "Id"]).collect()}
    assert out == {"v1": ("u1", "update"), "v2": ("u1", "update"), "v3": (None, "keep")}


def test_upsert_and_insert_missing(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, s int, v string")
    source = spark.createDataFrame([("a", 5, "z"), ("c", 3, "w")], "k string, s int, v string")
    up = {r["k"]: (r["s"], r["v"], r["action"]) for r in upsert(target, source, "k", ["s"]).collect()}
    assert up == {"a": (5, "x", "update"), "b": (2, "y", "keep"), "c": (3, "w", "insert")}
    ins = {r["k"]: (r["s"], r["action"]) for r in insert_missing(target, source, "k").collect()}
    assert ins == {"a": (1, "keep"), "b": (2, "keep"), "c": (3, "insert")}


def test_latest_per_key_puts_null_order_lowest(spark):
    df = spark.createDataFrame([("a", None, "n"), ("a", 1, "one")], "k string, s int, v string")
    assert latest_per_key(df, ["k"], ["s"]).first()["v"] == "one"


def test_possible_matches_keeps_all_matches_and_few_others(spark):
    stored = spark.range(20_000).selectExpr("concat('k', id) Id", "id n").union(spark.createDataFrame([(None, 1)], "Id string, n long"))
    changes = spark.createDataFrame([(f"k{i}",) for i in range(0, 40_000, 100)] * 2 + [(None,)], "Id string")
    wanted = {f"k{i}" for i in range(0, 20_000, 100)}
    for bits, most in ((1 << 26, 5), (1 << 12, 4_000), (64, 20_000)):
        got = {r.Id for r in possible_matches(stored, changes, "Id", bits).collect()}
        assert wanted <= got and len(got - wanted) <= most and None not in got
    assert possible_matches(stored, changes.limit(0), "Id").count() == 0


def test_possible_matches_leaves_keys_of_other_types_alone(spark):
    stored, source = spark.createDataFrame([(5, 1)], "k int, s int"), spark.createDataFrame([(5, 2), (6, 2)], "k long, s int")
    assert possible_matches(stored, source, "k").count() == 1
    assert sorted((r.k, r.s, r.action) for r in insert_missing(stored, source, "k").collect()) == [(5, 1, "keep"), (6, 2, "insert")]


def test_few_changes_shuffle_few_stored_rows(spark, skew_settings):
    stored = spark.range(0, 50_000, 1, 4).selectExpr("concat('k', id) Id", "1 stamp").checkpoint()
    changes = spark.createDataFrame([("k7", 2), ("k8", 1), ("new", 1)], "Id string, stamp int").checkpoint()
    found = newer_changes(stored, changes, "Id", "stamp")
    assert {(r.Id, r.action) for r in found.collect()} == {("k7", "update"), ("new", "insert")}
    plan = found._jdf.queryExecution().executedPlan()
    written, nodes = [], [plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            written.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert written and max(written) < 20


def test_newer_changes_take_their_keys_from_other_rows(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 5), ("z", 1)], "Id string, at int")
    feed = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 1), ("d", 1)], "Id string, at int")
    changes = latest_per_key(feed.where("Id != 'd'"), ["Id"], ["at"])
    found = newer_changes(stored, changes, "Id", "at", feed)
    assert {tuple(r) for r in found.collect()} == {("a", 2, "update"), ("c", 1, "insert")}


def test_newest_changes_agree_with_a_merge(spark):
    stored = [("a", 1, "old", False), ("b", 5, "old", False), ("c", 3, "old", False), ("d", None, "old", False), ("z", 1, "old", False)]
    feed = [("a", 2, "x", False), ("a", 4, "y", True), ("b", 4, "x", False), ("c", 3, "x", False), ("d", 9, "x", False),
            ("e", None, "x", False), ("f", 1, "x", False), ("f", 2, None, False), (None, 1, "x", False)]
    found = newest_changes(table(spark, stored), table(spark, feed), "Id", "stamp")
    assert as_dict(found) == {k: v for k, v in run_merge(spark, stored, feed).items() if v[3] != "keep"}
    assert as_dict(found) == {"a": (4, "y", True, "update"), "e": (None, "x", False, "insert"), "f": (2, None, False, "insert"), None: (1, "x", False, "insert")}
    # Earlier stamps of a stored row change nothing.
    past = table(spark, stored + [("b", 2, "older", False)])
    assert as_dict(newest_changes(past, table(spark, feed), "Id", "stamp")) == as_dict(found)


def test_stored_keys_are_filtered_only_if_they_outnumber_the_changes(spark):
    stored = [(f"k{i}", 1, "old", False) for i in range(5)] + [(None, 1, "old", False)]
    feed = [("k1", 2, "x", False), ("k2", 1, "x", False), ("n", 1, "x", False), (None, 1, "x", False)]
    few = newest_changes(table(spark, stored), table(spark, feed), "Id", "stamp", rows=4)
    many = newest_changes(table(spark, stored), table(spark, feed * 2), "Id", "stamp", rows=8)
    assert "Join" in few._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in many._jdf.queryExecution().optimizedPlan().toString()
    assert as_dict(few) == as_dict(many) == {"k1": (2, "x", False, "update"), "n": (1, "x", False, "insert"), None: (1, "x", False, "insert")}
