import itertools
import math
import random
import re
import string

import numpy as np
import pytest

from tidemark.llm import credentials, crf, guessing, personal

# Made-up pieces of credentials and personal data, whole and broken.
SECRET_PARTS = ["password", "Token", "API_KEY", "apikey", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "abcdef012345", "deadbeef01",
                "AKIA", "ABCDEF0123", "xK9/+", "é", "😀", "\n", "."]
PRIVATE_PARTS = ["a.b", "@", "ex-ample", ".com", "@x.y", "1.2.3.4", "256.1.1.1", ".", "0", "12", "4111 1111 1111 1111", "5555-5555-5555-4444", "-",
                 " ", "+1", "(651)", "555-8500", "+", "é", "😀", "\n", "999"]


def by_start(found, names):
    return [(names[k], a, b) for a, k, b in sorted(found)]


def plain_secrets(text):
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return by_start(found, ("assign", "access", "hex"))


def luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def plain_private(text):
    def count(match):
        return re.sub("[^0-9]", "", match[0])

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(count(m)) <= 19 and luhn(count(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(count(m)) <= 15]
    return by_start(found, personal.KINDS)


@pytest.fixture(scope="module")
def field():
    return personal.train_field()


@pytest.mark.parametrize(("parts", "plain"), [(SECRET_PARTS, plain_secrets), (PRIVATE_PARTS, plain_private)])
def test_known_forms_match_plain_patterns(spark, field, parts, plain):
    rng = random.Random(9)
    texts = [None, "", "1" * 50_000, "a" * 50_000 + "@", "token " + " " * 50_000] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    kinds = ("assign", "access", "hex", *personal.KINDS)
    found = credentials.find_secrets(docs) if plain is plain_secrets else personal.find_personal_data(docs, field)
    for row in found.collect():
        text = texts[row.doc_id] or ""
        assert [tuple(s) for s in row.spans if s.kind in kinds] == plain(text)
        assert all(0 <= s.start < s.end <= len(text) for s in row.spans)
    assert found.where("doc_id < 0").count() == 0


def test_hard_values_are_secrets_and_placeholders_are_not():
    def guesses(text):
        return [text.encode()[a:b].decode() for kind, a, b in credentials.secret_spans(text.encode()) if kind == "guess"]

    assert guesses("The passphrase is xK9#mQ2$vL and the pwd: 'changeme123'") == ["xK9#mQ2$vL"]
    assert guesses("password = Passw0rd1987 secret=qwertyuiop token:aaaaaaaaaaaa") == []


def test_short_random_values_are_secrets_and_words_are_not():
    # Made-up credentials for the test.
    rng = random.Random(5)
    values = ["k7Qz9fLm", *("".join(rng.choices(string.ascii_letters + string.digits, k=8)) for _ in range(500))]
    found = [credentials.secret_spans(f"password: {value}".encode()) for value in values]
    assert found[0] == [("guess", 10, 18)] and sum(map(bool, found)) > 0.99 * len(values)
    for text in ("the token is generated", "The secret is required.", "password is incorrect", "api_key = your_api_key_here"):
        assert [s for s in credentials.secret_spans(text.encode()) if s[0] == "guess"] == [], text


def test_guesses_are_the_cheapest_of_all_cuts():
    assert guessing.guess_bits("") == 0
    for value in ("master19", "abcqwe", "x4monkey", "aaaab1"):
        whole = min(sum(guessing.guess_bits(value[a:b]) for a, b in itertools.pairwise((0, *cuts, len(value))))
                    for size in range(3) for cuts in itertools.combinations(range(1, len(value)), size))
        assert guessing.guess_bits(value) == pytest.approx(whole)
    assert guessing.guess_bits("kd83jf2" * 9999, 40) >= 40 > guessing.guess_bits("password1999", 40)


def test_field_finds_the_best_of_all_cuts_and_its_slope():
    rng = np.random.default_rng(4)
    model = crf.SemiMarkov(lambda seq, a, b: [sum(seq[a:b]) % 5, 5 + min(b - a, 3)], 9, 3, 3)
    model.weights, model.turns = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))

    def every(at, size):
        if at == size:
            yield []
        for end in range(at + 1, min(size, at + 3) + 1):
            for kind in range(3) if end == at + 1 else (1, 2):
                yield from ([(at, end, kind), *rest] for rest in every(end, size))

    def score(seq, cut):
        kinds = [0, *(k for _, _, k in cut)]
        return sum(model.weights[model.features(seq, a, b), k].sum() + model.turns[p, k] for p, (a, b, k) in zip(kinds, cut))

    for _ in range(10):
        seq = rng.integers(0, 9, 5).tolist()
        cuts = list(every(0, 5))
        assert model.best(seq) == [s for s in max(cuts, key=lambda c: score(seq, c)) if s[2]]
        wanted = [s for s in cuts[rng.integers(len(cuts))] if s[2]]

        def likelihood():
            full = next(c for c in cuts if [s for s in c if s[2]] == wanted)
            return score(seq, full) - math.log(sum(math.exp(score(seq, c)) for c in cuts))

        weights, turns = model.gradient(seq, wanted)
        for values, slope in ((model.weights, weights), (model.turns, turns)):
            place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
            start = values[place]
            values[place] = start + 1e-4
            above = likelihood()
            values[place] = start - 1e-4
            assert (above - likelihood()) / 2e-4 == pytest.approx(slope[place], abs=1e-4)
            values[place] = start


def test_field_finds_unseen_forms(field):
    examples = personal.made_up_examples(300, seed=9)
    assert np.mean([field.best(words) == spans for words, spans in examples]) > 0.9
    text = "é call (651) 555-8500 or phone 651-555-1234, not 2024-01-02 or 12,345".encode()
    found = [(kind, text[a:b].decode()) for kind, a, b in personal.personal_spans(text, field)]
    assert found == [("likely_phone", "(651) 555-8500"), ("likely_phone", "651-555-1234")]
