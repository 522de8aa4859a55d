import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import search
from tidemark.llm.impacts import ImpactLists

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scores(docs, items, wanted):
    """The ranking by scoring every document for every item."""
    def terms(text):
        return TERM.findall((text or "").translate(LOWER))

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, held in counts:
            spread = 75 + 25 * sum(held.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 12 * spread))
                        for t in terms(text) if t in held)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:wanted], 1)]
    return rows


@pytest.fixture(scope="module")
def docs():
    """Made-up texts of a few words, with copies, odd rows and one very long text."""
    rng = random.Random(3)
    words = ["Über", "über", "A1", "a1", "b", "c-d", "ß", "e\x7ff", "g{h", "İx"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(300)]
    return rows + [(400, rows[0][1]), (401, None), (402, ""), (403, "-- {}"), (None, "b only here"), (404, "b c " * 50000)]


@pytest.mark.parametrize("block", [1, 1000])
def test_ranking_matches_scoring_every_document(spark, docs, block, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 400)  # several shards in each task
    items = [(1, "b b über a1"), (1, "b b über a1"), (2, None), (3, "nowhere"), (4, "G only D"), (None, "ß")]
    got = search.rank(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                      spark.createDataFrame(items, "item_id long, text string"), wanted=7, block=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(all_scores(docs, items, 7))


def test_a_search_ends_before_the_lists_do():
    count = 5000
    document = np.tile(np.arange(count), 2)
    impact = np.concatenate([np.arange(count), np.arange(count) // 2]) + 1
    lists = ImpactLists(np.repeat([0, 1], count), document, impact, 2, count)
    found, scores = lists.best(np.array([0, 1]), np.array([1, 2]), 5, np.zeros(0, dtype=np.int64))
    assert len(found) < 200
    assert sorted(found[np.argsort(-scores)[:5]]) == list(range(count - 5, count))


def test_no_documents_or_items_give_no_rows(spark, docs):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame(docs, "doc_id long, text string")
    assert search.rank(some, none).count() == 0
    assert search.rank(none, spark.createDataFrame([(1, "b")], "item_id long, text string")).count() == 0
