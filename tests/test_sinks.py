import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans.exports import read_chunks, write_csv_chunks
from tidemark.session import run_folder, task_count
from tidemark.sinks.blobs import arrow_uri, filesystem_of, object_digests, read_blobs, write_blobs


def test_blobs_round_trip_and_refuse_unsafe_names(spark):
    root = tempfile.mkdtemp(prefix="tidemark-blobs-")
    rows = [("a_doc.pdf", b"%PDF-1"), ("b_Résumé.bin", bytes(range(256))), ("../escape", b"x"), ("c.txt", None)]
    df = spark.createDataFrame(rows, "name string, content binary")
    manifest = {r["blob_name"]: (r["size_bytes"], r["WriteError"]) for r in write_blobs(df, "name", "content", root, "files").collect()}
    assert manifest["a_doc.pdf"] == (6, None)
    assert manifest["b_Résumé.bin"] == (256, None)
    assert manifest["../escape"][1] and manifest["c.txt"][1]
    assert sorted(os.listdir(os.path.join(root, "files"))) == sorted(["a_doc.pdf", "b_Résumé.bin"])
    with open(os.path.join(root, "files", "b_Résumé.bin"), "rb") as f:
        assert f.read() == bytes(range(256))
    again = write_blobs(df.where(F.col("name") == "a_doc.pdf"), "name", "content", root, "files").collect()
    assert again[0]["size_bytes"] == 6
    assert read_blobs(spark, root, "files").count() == 2


def test_digests_are_of_the_stored_bytes(spark):
    root = tempfile.mkdtemp(prefix="tidemark-blobs-")
    files = {"a.tar.gz": b"not really compressed", "b.bin": b""}
    stored = write_blobs(spark.createDataFrame(list(files.items()), "name string, content binary"), "name", "content", root, "files")
    found = {r.blob_name: (r.size_bytes, r.md5) for r in object_digests(stored, root, "files").collect()}
    assert found == {name: (len(data), hashlib.md5(data).hexdigest()) for name, data in files.items()}


def test_roots_name_the_store_that_spark_means(spark):
    assert arrow_uri("s3a://bucket/files") == "s3://bucket/files"
    assert arrow_uri("hdfs://name:8020/files") == "hdfs://name:8020/files"
    assert filesystem_of("file:///data/files")[1] == filesystem_of("file:/data/files")[1] == "/data/files"


def test_csv_chunks_concatenate_to_the_input(spark):
    # Made-up cells with commas, quotes, newlines, padding and non-ASCII text.
    rows = [(f"id{i:03d}", f'note {i}, "quoted"\nsecond line' if i % 3 == 0 else f"  padded {i} ", "é" * (i % 4))
            for i in range(25)]
    df = spark.createDataFrame(rows, "Id string, note string, extra string")
    root = run_folder(spark, "chunk-test")
    manifest = sorted(map(tuple, write_csv_chunks(df, root, "t", [F.col("Id")], "Id", 10).collect()), key=lambda r: r[1])
    assert [(m[0], m[1], m[2]) for m in manifest] == [
        ("t_chunk_001.csv", 1, 10), ("t_chunk_002.csv", 2, 10), ("t_chunk_003.csv", 3, 5)]
    assert manifest[0][3] == "id000" and manifest[2][4] == "id024"
    back = read_chunks(spark, root, "t")
    # CSV has one spelling for an empty cell, so empty text and NULL read back alike.
    def blank(row):
        return tuple(v if v != "" else None for v in row)

    assert sorted(map(blank, back.drop("chunk_file").collect())) == sorted(map(blank, rows))
    per_file = {r["chunk_file"]: r["count"] for r in back.groupBy("chunk_file").count().collect()}
    assert per_file == {"t_chunk_001.csv": 10, "t_chunk_002.csv": 10, "t_chunk_003.csv": 5}
    with pytest.raises(FileExistsError):
        write_csv_chunks(df, root, "t", [F.col("Id")], "Id", 10)
    smaller = write_csv_chunks(df.limit(5), root, "t", [F.col("Id")], "Id", 10, overwrite=True)
    assert smaller.count() == 1
    assert read_chunks(spark, root, "t").count() == 5


def test_empty_input_writes_no_chunk(spark):
    df = spark.createDataFrame([], "Id string")
    root = run_folder(spark, "chunk-empty")
    assert write_csv_chunks(df, root, "e", [F.col("Id")], "Id", 10).count() == 0
    assert not os.path.exists(os.path.join(root.replace("file:", ""), "e_chunks"))


def test_digests_of_stored_objects_are_dealt_to_all_tasks(spark):
    root = run_folder(spark, "digest-test")
    write_blobs(spark.createDataFrame([("a", b"1"), ("b", b"")], "name string, body binary"), "name", "body", root, "files").count()
    names = spark.createDataFrame([("a",), ("b",), ("gone",)], "blob_name string").coalesce(1)
    digests = object_digests(names, root, "files")
    assert {(r.blob_name, r.size_bytes, r.md5) for r in digests.collect()} == {
        ("a", 1, hashlib.md5(b"1").hexdigest()), ("b", 0, hashlib.md5(b"").hexdigest())}
    assert digests.rdd.getNumPartitions() == task_count(spark)
