import os
import random

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "é", "é", "日本", "😀", "123", "!?", "<|endoftext|>", "<|",
         "\x1f", "\x85", " ", " ", "​", "aaaa", "Über", "x" * 40, "ſ", "'"]


def test_ids_and_text_match_the_tokenizers_library(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "aaaaaaa" * 999, "ab" * 20_000, "word " * 30_000]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(PATH)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    rows = sorted(bpe.decode(bpe.encode(docs, PATH), PATH).collect())
    assert [r.ids for r in rows] == want
    assert [r.text for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]
    assert bpe.decode(bpe.encode(docs.limit(0), PATH), PATH).count() == 0


def test_parts_of_characters_decode_to_replacements():
    vocabulary = bpe.Vocabulary(PATH)
    ids = vocabulary.byte_ids[np.frombuffer("é".encode(), np.uint8)]
    assert vocabulary.decode(ids[:1]).tobytes() == b"\xc3"
    assert vocabulary.decode(ids).tobytes().decode() == "é"
