import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import neighbours


def made_up_texts(count, seed):
    """Made-up texts; of every four, one shouts and one repeats its words."""
    rng = random.Random(seed)
    words = [a + b for a in "ba ce di fo gu ha".split() for b in "lan men tor sis nep".split()]
    rows = []
    for number in range(count):
        text = rng.choices(words, k=rng.randint(5, 200))
        if number % 4 == 0:
            text = [word.upper() + "!!" for word in text]
        elif number % 4 == 1:
            text = [word for word in text[:9] for _ in range(12)]
        rows.append((" ".join(text).encode(), float(number % 4 > 1)))
    return rows


def trained(rows):
    values, good = neighbours.features([t for t, _ in rows]), np.array([y for _, y in rows])
    return neighbours.fit(values, good, np.ones(len(rows)), rank=16)


def test_unseen_texts_are_told_apart():
    voters, rows = trained(made_up_texts(400, 1)), made_up_texts(200, 2)
    scores = voters([t for t, _ in rows])
    assert np.mean((scores >= 0.5) == [y for _, y in rows]) > 0.97
    assert scores.min() >= 0 and scores.max() <= 1


def test_votes_match_a_loop_over_the_labelled_texts():
    voters, texts = trained(made_up_texts(60, 3)), [t for t, _ in made_up_texts(10, 4)] + [b"", b"ab"]
    for text, score in zip(texts, voters(texts)):
        place = neighbours.features([text])[0].astype(float) @ voters.space
        alike = [float(place @ v / (np.linalg.norm(place) * np.linalg.norm(v))) if place.any() else 0.0 for v in voters.vectors]
        near = sorted(range(len(alike)), key=lambda i: -alike[i])[:voters.nearest]
        total = sum(max(alike[i], 0) for i in near)
        wanted = sum(max(alike[i], 0) * voters.good[i] for i in near) / total if total else voters.good.mean()
        assert abs(score - wanted) < 1e-3


def test_long_texts_are_counted_whole(monkeypatch):
    text = bytes(random.Random(1).choices(range(256), k=1000))
    whole = neighbours.features([text])
    monkeypatch.setattr(neighbours, "COUNTED", 7)
    assert np.allclose(neighbours.features([text]), whole)


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(i, "fine words here" if i % 2 else "BAD!! BAD!!") for i in range(40)] + [
        (40, None), (41, ""), (None, "fine words"), (3, "fine words here")], "doc_id long, text string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(38)] + [(38, None), (40, 1), (None, 0), (5, 1)], "doc_id long, quality int")
    voters = neighbours.fit(*neighbours.labelled_features(docs, labels))
    rows = [tuple(r) for r in neighbours.score(docs, voters).collect()]
    assert len(rows) == 44 and all(0 <= score <= 1 for _, score in rows)
    assert {doc_id % 2 for doc_id, score in rows if doc_id is not None and doc_id < 40 and score >= 0.5} == {1}


def test_without_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in neighbours.score(docs, neighbours.fit(*neighbours.labelled_features(docs, none))).collect()} == {0.5}
