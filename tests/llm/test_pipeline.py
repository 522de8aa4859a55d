from collections import Counter, defaultdict

import pytest

import corpus_pipeline


def test_every_stage_hands_on_what_it_keeps(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before = docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, small)
        assert kept.columns == docs.columns
        given = {r.doc_id: r for r in docs.collect()}
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        times = Counter(r.doc_id for r in docs.collect())
        assert 0.5 * before < len(times) <= before and times.keys() <= given.keys(), name
        if name == "mixing":
            # No document comes again before every other of its source and language has come as often.
            leaves = defaultdict(list)
            for doc_id, row in given.items():
                leaves[row.source, row.lang].append(times[doc_id])
            assert all(max(n) - min(n) <= 1 and max(n) <= 4 for n in leaves.values())
        else:
            assert docs.count() == len(times)
        before = docs.count()
    tokens = corpus_pipeline.as_tokens(spark, docs, small)
    assert tokens.count() == before and tokens.where("n_tokens != size(ids)").count() == 0


def test_stages_take_empty_and_odd_tables(spark, small):
    schema = spark.read.parquet(f"{small}/documents.parquet").schema
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (3, "some words here", None, "src3", 15)]
    for table in (spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)):
        for _, step in corpus_pipeline.STAGES:
            assert step(spark, table, small).count() <= table.count()


def test_mixing_reaches_the_target_weights(spark, small):
    rows = [(i, "ten words " * 5, "en", f"src{i % 4 * 5}", 50) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    got = Counter(r.source for r in corpus_pipeline.with_target_weights(spark, docs, small).collect())
    shares = [got[f"src{number}"] / got.total() for number in (0, 5, 10, 15)]
    assert shares == pytest.approx([0.4, 0.3, 0.2, 0.1], abs=0.01)
