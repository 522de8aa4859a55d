import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing

WEIGHTS = {"domain": {"a": 3.0, "b": 1.0, "none": 0.0}, "lang": {"en": 2.0}, "source": {"s1": 5.0}}


def fill(given, nodes):
    """Share a budget among ``{name: (weight, room)}`` by settling full nodes again and again."""
    budget, still = {}, dict(nodes)
    while still:
        weight = sum(w for w, _ in still.values())
        left = given - sum(budget.values())
        full = {n: room for n, (w, room) in still.items() if w and room * weight <= w * left}
        if not full:
            return budget | {n: w * left / weight if weight else 0.0 for n, (w, _) in still.items()}
        budget |= full
        still = {n: x for n, x in still.items() if n not in full}
    return budget


def budgets(given, leaves, epochs, depth=0):
    groups = defaultdict(dict)
    for leaf, tokens in leaves.items():
        groups[leaf[depth]][leaf] = tokens
    weights = WEIGHTS[mixing.LEVELS[depth]]
    shares = fill(given, {n: (weights.get(n, 1.0), epochs * sum(g.values())) for n, g in groups.items()})
    if depth == 2:
        return {leaf: shares[leaf[2]] for leaf in leaves}
    return {leaf: b for n, g in groups.items() for leaf, b in budgets(shares[n], g, epochs, depth + 1).items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s3"]),
             rng.choice(["a", "a", "a", "b", "c", "none"])) for i in range(900)]
    return rows + [(900, None, "en", None, "a"), (901, "", "xx", "s9", "b"), (902, "w " * 3000, "de", "s1", "b")]


@pytest.mark.parametrize(("share", "epochs"), [(1.0, 2), (0.5, 1), (3.0, 2), (0.9, 5)])
def test_each_leaf_gets_its_budget_in_whole_documents(spark, rows, share, epochs):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, area string")
    plan = mixing.plan(docs, F.col("area"), WEIGHTS, share, epochs, seed=3)
    leaves, longest = defaultdict(int), defaultdict(int)
    for _, text, lang, source, area in rows:
        leaf, size = (area, lang or "", source or ""), len((text or "").split())
        leaves[leaf] += size
        longest[leaf] = max(longest[leaf], size)
    want = budgets(share * sum(leaves.values()), leaves, epochs)
    got = {(r.leaf_domain, r.leaf_lang, r.leaf_source): r.budget for r in plan.collect()}
    assert got == pytest.approx(want)
    taken, seen = defaultdict(int), set()
    for r in mixing.take(docs, plan, F.col("area"), seed=3).collect():
        taken[r.domain, r.lang or "", r.source or ""] += len((r.text or "").split())
        assert (r.doc_id, r.epoch) not in seen and 0 <= r.epoch < epochs
        seen.add((r.doc_id, r.epoch))
    for leaf, budget in want.items():
        assert budget - 1e-6 <= taken[leaf] < budget + longest[leaf] + 1e-6 or taken[leaf] == budget == 0
    assert all((doc_id, epoch - 1) in seen for doc_id, epoch in seen if epoch)


def test_empty_tables_and_clashing_columns(spark, rows):
    docs = spark.createDataFrame([(*r, 7) for r in rows[:50]], "doc_id long, text string, lang string, source string, domain string, epoch int")
    plan = mixing.plan(docs, mixing.by_number("source"), {}, seed=1)
    got = mixing.take(docs, plan, mixing.by_number("source"), seed=1)
    assert sorted(got.columns) == sorted(docs.columns)
    assert {r.domain for r in got.collect()} == {"group 0"}
    none = docs.limit(0)
    assert mixing.take(none, mixing.plan(none, F.col("domain"), {}), F.col("domain")).count() == 0
