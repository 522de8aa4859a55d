import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import quality


def counts(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), failed)


def odd_texts():
    rng = random.Random(2)
    words = ["the", "of", "éa", "x|y", "#", "b,"]
    texts = [None, "", "  ", "one", "a b a b a b", "\n\n a\n a\n\na\r\n", "x\x0b\x0cy\x1fz w", "w " * 30_000]
    return texts + [" ".join(rng.choices(words, k=rng.randint(1, 90))).replace(" #", "\n#") for _ in range(40)]


def test_counts_match_a_plain_version(spark):
    texts = odd_texts()
    langs = ["en", None, "de", "xx", "fr"]
    rows = [(i, t, langs[i % 5], 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in quality.judge(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}
    assert quality.judge(docs.limit(0)).count() == 0


def test_distance_is_jensen_shannon(spark):
    one, other = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    got = spark.createDataFrame([(one, other)], "one array<double>, other array<double>").select(quality.distance("one", "other")).first()[0]
    middle = [(p + q) / 2 for p, q in zip(one, other)]
    want = sum(p * math.log2(p / m) for side in (one, other) for p, m in zip(side, middle) if p) / 2
    assert got == pytest.approx(math.sqrt(want))


def test_noise_is_dropped_and_prose_kept(spark):
    prose = "The work of the day was in the hands of people that it is for, and to them a plan was as good as done. "
    noise = "##$$ %%& ||<> ** 99 && "
    rows = [(i, prose * 6 + str(i), "en") for i in range(9)] + [(9, " ".join(f"{n}{i}" for i in range(30) for n in noise.split()), "en")]
    # The prose repeats itself, so only the distances are looked at.
    got = {r.doc_id: r.character_distance for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert max(got[i] for i in range(9)) < 0.2 < got[9]


def test_histogram_of_common_words(spark):
    row = quality.text_features(spark.createDataFrame([(1, "The of the x", "en")], "doc_id long, text string, lang string")).first()
    assert row.common == [0.5, 0.25] + [0.0] * 13 + [0.25]


def test_short_noise_is_dropped_and_short_prose_kept(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(500)]

    def prose(size):
        return " ".join(rng.choice(quality.COMMON_WORDS["en"] if k % 2 else names) for k in range(size))

    # Made-up noise of the length of a short text.
    noise = " ".join(f"{rng.randint(0, 10**6)}#%{rng.choice('XYZ')}|" for _ in range(60))
    rows = [(i, prose(300), "en") for i in range(20)] + [(20, prose(90), "en"), (21, noise, "en"), (22, " ".join(names[:70]), "en")]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i < 21 for i in range(23)}


def test_noise_in_other_and_missing_languages_is_dropped(spark):
    rng = random.Random(6)

    def prose():
        return " ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(120))

    # Made-up noise for the test.
    noise = " ".join(f"{rng.randint(0, 10**6)}#%{rng.choice('XYZ')}|" for _ in range(120))
    rows = [(i, prose(), ("it", None)[i % 2]) for i in range(40)] + [(40, noise, "it"), (41, noise, None)]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i < 40 for i in range(42)}
