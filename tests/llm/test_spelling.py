import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import spelling


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


@pytest.fixture(scope="module")
def counted():
    """Made-up words of few letters with counts, and copies of them with a letter changed."""
    rng = random.Random(5)
    words = {}
    for _ in range(150):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        words[word] = rng.choice([2, 3, 40, 500, 500])
        at = rng.randrange(len(word))
        words.setdefault(word[:at] + rng.choice(["", "x", word[at] * 2]) + word[at + 1:], rng.randint(2, 5))
    return words


@pytest.mark.parametrize("crowd", [1 << 17, 3])
def test_near_words_match_a_comparison_of_all_pairs(spark, counted, crowd):
    rows = spark.createDataFrame(list(counted.items()), "word string, n long")
    found = {r.word: (r.n_near, r.near, r.near_n) for r in spelling.near_words(rows, crowd).collect()}
    wanted = {}
    for word in counted:
        near = sorted((other for other in counted if one_edit(word, other)), key=lambda w: (-counted[w], w))
        if near:
            wanted[word] = (len(near), near[0], counted[near[0]])
    assert found == wanted


def test_forms_are_followed_to_the_root(spark):
    counts = {"abcdefgh": 20000, "abcdefg": 2000, "abcdef": 200, "abcde": 20, "abcd": 2, "xyz": 2, "xyzz": 3}
    rows = {r.word: r for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: r.root for w, r in rows.items()} == dict.fromkeys(list(counts)[:5], "abcdefgh") | {"xyz": "xyz", "xyzz": "xyzz"}
    assert rows["abcd"].form == "abcde" and rows["abcd"].form_n == 20 and rows["xyz"].form is None and rows["xyz"].n_near == 1


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([
        (1, "Straße-über1ÜBERMUT x" + " Vielleicht" * 20000), (2, None), (3, ""), (None, "vielleicht ÜBERMUT"), (1, "short"),
    ], "doc_id long, text string").withColumn("word", F.lit("a column of the same name"))
    counts = {r.word: r.n for r in spelling.word_counts(spelling.letter_runs(docs)).collect()}
    assert counts == {"vielleicht": 20001, "Übermut": 2}


def test_no_words_give_no_rows(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
