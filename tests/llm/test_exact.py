import hashlib
import random
import re
from collections import defaultdict

from tidemark.llm import exact
from tidemark.llm.tries import OwnerTrie


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(body.encode()).hexdigest())
                  for body, group in groups.items() for _, doc_id in group)


ODD_ROWS = [(1, "one two"), (2, "one  two"), (3, "onetwo"), (4, None), (5, ""), (6, " \n"), (7, "é x"), (8, "éx"),
            (9, "a" * 200_000), (10, "a" * 200_000), (11, "a" * 199_999 + "b"), (12, "one two"), (12, "one two")]


def test_copies_match_a_plain_grouping(spark):
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").repartition(4)
    got = exact.mark_copies(docs.withColumn("kept", docs.doc_id), memory_bytes=10_000)
    assert sorted(map(tuple, got.collect())) == expected(ODD_ROWS)


def test_dropping_copies_keeps_all_columns_and_one_row_each(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD_ROWS], "doc_id long, text string, keep_id string")
    got = exact.drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted({r[0] for r in expected(ODD_ROWS) if r[3]})
    assert exact.drop_copies(docs.limit(0)).count() == 0 and exact.mark_copies(docs.limit(0)).count() == 0


def test_trie_gives_the_same_owners_with_and_without_spilling():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(3000)]
    want = defaultdict(list)
    for number, text in enumerate(texts):
        want[text].append(-number)
    for memory in (1 << 30, 20_000, 1):
        trie = OwnerTrie(memory)
        for number, text in enumerate(texts):
            trie.insert(text, (-number,))
        assert sorted(trie.items()) == sorted((t, (min(n),), len(n)) for t, n in want.items())
