import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries, wavelet

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "The", " ", "\n", "\t", "'s", "é", "É", "é", "日本", "😀", "12", "!?", "<|endoftext|>", "\x1f", "\x85", " ", "ΑΣ", "İ", "́"]


def test_matrix_answers_like_a_list():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (512, 2), (5000, 300), (3000, 70_000)):
        numbers = rng.integers(0, top, size)
        matrix = wavelet.WaveletMatrix.build(numbers)
        assert matrix.numbers().tolist() == numbers.tolist() == matrix.access(np.arange(size)).tolist()
        for number in [*numbers[:20].tolist(), top + 5]:
            places = np.flatnonzero(numbers == number)
            assert matrix.count(number) == len(places)
            assert matrix.count(number, size // 2) == (places < size // 2).sum()
            assert [matrix.select(number, k) for k in range(min(len(places), 5))] == places[:5].tolist()
        with pytest.raises(IndexError):
            matrix.select(top + 5, 0)


def test_files_hold_what_the_tokenizers_library_gives(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", " \n", "word " * 20_000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, name string").repartition(5)
    files = wavelet.write_token_files(docs, PATH, str(tmp_path), "files", file_tokens=1000).collect()
    assert len(files) > 3 and sum(f.tokens for f in files) > 20_000
    library = Tokenizer.from_file(PATH)
    rows = sorted(wavelet.read_token_files(spark, str(tmp_path), "files").collect(), key=lambda r: (r.name, r.start))
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_the_query_reports_starts_and_checksums_of_the_library(spark, tmp_path):
    texts = {None: "no id", 3: "Words, wörds", 1: None, 7: "x 12"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library, start, wanted = Tokenizer.from_file(PATH), 0, []
    for doc_id in (None, 1, 3, 7):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files(spark, str(tmp_path)).collect()), key=lambda r: r[1]) == wanted


def test_remembered_words_stay_right_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(wavelet, "REMEMBERED", 40)
    rng, library = random.Random(2), Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = wavelet.WordEncoder(file.read())
    assert encoder.simple
    for _ in range(30):
        texts = [" ".join("".join(rng.choices("aBé7,-'ß", k=rng.randint(1, 3))) for _ in range(20)) for _ in range(3)]
        ids, counts = encoder(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_only_new_pieces_of_new_words_are_encoded(monkeypatch):
    with open(PATH, encoding="utf-8") as file:
        encoder = wavelet.WordEncoder(file.read())
    encoder(pa.array(["alpha beta"]))
    asked, encode = [], encoder.pieces.encode
    monkeypatch.setattr(encoder.pieces, "encode", lambda pieces: asked.append(pieces.to_pylist()) or encode(pieces))
    encoder(pa.array(["Beta-alpha, GAMMA alpha", "gamma!?"]))
    assert asked == [["gamma"]]


def test_long_words_are_forgotten_sooner(monkeypatch):
    monkeypatch.setattr(wavelet, "REMEMBERED", 100)
    with open(PATH, encoding="utf-8") as file:
        encoder = wavelet.WordEncoder(file.read())
    for n in range(20):
        encoder(pa.array([f"{n}" * 5000]))
    assert encoder.words.strings.nbytes < 30_000


def test_starts_run_over_all_files(spark):
    files = spark.createDataFrame([("b", 5), ("a", 3), ("c", 1)], "name string, tokens long")
    assert {r.name: r.before for r in wavelet.corpus_starts(files).collect()} == {"a": 0, "b": 3, "c": 8}
