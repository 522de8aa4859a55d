from pyspark.sql import functions as F

from tidemark.operators.ordinal import assign_batches, assign_chunks, with_ordinal
from tidemark.operators.watermark import high_watermark


def test_batches_and_their_watermarks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", 4)], "Id string, s long")
    batched = assign_batches(with_ordinal(df, [F.col("s"), F.col("Id")]), 2)
    rows = {r["Id"]: (r["ordinal"], r["batch_id"], r["is_final"]) for r in batched.collect()}
    assert rows == {"a": (1, 1, False), "b": (2, 1, False), "c": (3, 2, False), "d": (4, 2, False), "e": (5, 3, True)}
    marks = {r["batch_id"]: (r["max_micros"], r["last_id"]) for r in high_watermark(batched, F.col("s"), "Id", ["batch_id"]).collect()}
    assert marks == {1: (2, "b"), 2: (3, "c"), 3: (4, "e")}


def test_no_final_batch_when_the_last_is_full(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 3)], "Id string, s long")
    batched = assign_batches(with_ordinal(df, [F.col("s"), F.col("Id")]), 2)
    assert batched.where("is_final").count() == 0


def test_ordinal_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    results = []
    for parts in (1, 3, 17):
        numbered = with_ordinal(df.repartition(parts), [F.col("k")])
        results.append(sorted((r["k"], r["ordinal"]) for r in numbered.df.collect()))
        assert numbered.total == 5000
    assert results[0] == results[1] == results[2]
    assert [o for _, o in results[0]] == list(range(1, 5001))


def test_chunks_of_25_rows(spark):
    df = spark.range(25).withColumnRenamed("id", "k")
    chunks = assign_chunks(with_ordinal(df, [F.col("k")]), 10)
    sizes = {r["chunk"]: r["count"] for r in chunks.groupBy("chunk").count().collect()}
    assert sizes == {1: 10, 2: 10, 3: 5}
