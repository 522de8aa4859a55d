import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import gru, toxicity


def made_up_texts(count, seed):
    """Made-up texts, every third with a few words from a fixed list, some of them with changing endings."""
    rng = random.Random(seed)
    words = [a + b for a in "ba ce di fo gu ha".split() for b in "lan men tor sis nep".split()]
    rows = []
    for number in range(count):
        text = rng.choices(words, k=rng.randint(5, 200))
        if number % 3 == 0:
            for _ in range(1 + len(text) // 30):
                text.insert(rng.randrange(len(text)), rng.choice(["zarkle", "vexoom" + rng.choice(words)]))
        rows.append((" ".join(text), int(number % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def scorer():
    return toxicity.train([(t, y, 1.0) for t, y in made_up_texts(900, 1)], passes=9)


def test_unseen_texts_are_told_apart(scorer):
    rows = made_up_texts(300, 2)
    predicted = scorer([t for t, _ in rows]) >= 0.3
    assert np.mean(predicted == [y for _, y in rows]) > 0.95


def test_gradients_match_differences():
    words = gru.read_words(["The idea is here, a é über", "", "ab " * 30, "x"])
    network = gru.Network(5, 4, 3)
    network.values = {name: value.astype(np.float64) for name, value in network.values.items()}
    first, size, _ = gru.windows(words.counts, 5, 2)
    first, size = first[size > 0], size[size > 0]
    wanted = np.arange(len(first)) % 3 == 0

    def loss():
        logits = network.logits(words, first, size).astype(np.float64)
        return np.mean(np.logaddexp(0, logits) - wanted * logits)

    for name, slope in network.learn(words, first, size, wanted).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        start = network.values[name][place]
        network.values[name][place] = start + 0.01
        above = loss()
        network.values[name][place] = start - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(slope[place], rel=0.02, abs=1e-5)
        network.values[name][place] = start


def test_windows_cover_every_word():
    counts = np.array([0, 1, 24, 25, 100])
    first, size, text = gru.windows(counts, 24, 12)
    ends = np.cumsum(counts)
    for number, count in enumerate(counts):
        seen = {w for f, s, t in zip(first, size, text) if t == number for w in range(f, f + s)}
        assert seen == set(range(ends[number] - count, ends[number]))


def test_scores_of_odd_rows(spark, scorer):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n,", "x"), (4, "zarkle " * 50_000, "x"), (5, "balan", "x"), (5, "balan", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = [(r.doc_id, r.score) for r in sorted(toxicity.score(docs, scorer).collect())]
    assert [i for i, _ in got] == [1, 2, 3, 4, 5, 5] and all(0 <= s <= 1 for _, s in got)
    assert got[3][1] > 0.5 and got[0][1] == got[1][1] == got[2][1] and got[4] == got[5]
    assert toxicity.score(docs.limit(0), scorer).count() == 0


def test_held_out_labels_are_never_learned_from(spark):
    ids = list(range(400))
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 7 > 0, (F.col("doc_id") % 2).cast("int")).alias("toxic"))
    rows = toxicity.training_rows(docs, labels, most=100)
    used = [int(text.split()[1]) for text, _, _ in rows]
    assert len(used) == 200 and not any(zlib.crc32(str(i).encode()) % 4 == 2 or i % 7 == 0 for i in used)
    assert toxicity.training_rows(docs, labels.limit(0)) == []
    assert toxicity.train([])(["a", ""]).max() < 0.3
