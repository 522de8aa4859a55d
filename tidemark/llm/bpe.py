"""Byte-level BPE encoding and decoding in numpy.

The symbols of many words stand in one flat array.  In each round every word
merges its pair of lowest rank, which a binary search over the sorted pairs of
the vocabulary gives, until no word has a pair left to merge.  Each distinct
piece of text is encoded once in a task.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.text import Numbers, map_pieces, ragged

#: Cuts a text into words: contractions, then letters, numbers or other characters with at most one space before, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Before a single space between other characters; no word crosses it.
SEAMS = re.compile(r"(?<=\S)(?= \S)")
#: The rank of a pair that the vocabulary doesn't merge.
NEVER = np.int32(2**31 - 1)
#: Distinct pieces of text that a task remembers.
REMEMBERED = 1 << 20


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Tables of a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        ids = saved["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([ids[c] for c in letters], dtype=np.int32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in saved["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        values = {letter: byte for byte, letter in enumerate(letters)}
        spelled = {i: bytes(values[c] for c in token) for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NEVER)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and how many each word has; no word may be empty."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(symbols), NEVER)  # of each symbol with its next one
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            ended = lowest == NEVER
            done.append((word[ended], symbols[ended]))
            symbols, word, ranks, lowest = (x[~ended] for x in (symbols, word, ranks, lowest))
            at = np.flatnonzero(ranks == lowest)
            # In a run of one symbol each pair overlaps the next: every other one merges.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens spell."""
        return self.spelling[ragged(self.starts[ids], self.lengths[ids])]


class Encoder:
    """Encodes texts, each distinct piece between single spaces once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids = np.array(list(self.vocabulary.special.values()), dtype=np.int32)
        self.lengths = np.ones(len(self.ids), dtype=np.int64)
        for content in self.vocabulary.special:
            self.numbers[content]

    def cut(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return SEAMS.split(text) if text else []
        return [piece for part in self.special.split(text) if part
                for piece in ([part] if part in self.vocabulary.special else SEAMS.split(part))]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and how many each text has."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known, used, sizes = len(self.numbers), [], []
        for text in texts:
            used.append(self.numbers.of(self.cut(text)))
            sizes.append(len(used[-1]))
        words = [WORDS.findall(piece) for piece in list(self.numbers)[known:]]
        ids, lengths = self.vocabulary.encode_words([w.encode() for piece in words for w in piece])
        piece = np.repeat(np.arange(len(words)), [len(w) for w in words])
        lengths = np.bincount(piece, weights=lengths, minlength=len(words)).astype(np.int64)
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        starts = np.cumsum(self.lengths) - self.lengths
        used = np.concatenate([np.empty(0, np.int64), *used])
        lengths = self.lengths[used]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(np.array([0, *sizes], dtype=np.int64))
        return self.ids[ragged(starts[used], lengths)], np.diff(totals[ends])


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of the whole text, control tokens in it included.

    ``vocabulary_path`` is a byte-level BPE file of the ``tokenizers`` library,
    read on the driver.  A missing or empty text has no ids; rows may repeat.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))
    encoders = []

    def work(piece):
        if not encoders:
            encoders.append(Encoder(vocabulary.value))
        ids, lengths = encoders[0]([text or "" for text in piece.column("text").to_pylist()])
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        return {"doc_id": piece.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))}

    return map_pieces(docs.select("doc_id", "text"), work, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``tokens`` with the ``text`` that their ``ids`` spell; missing ids spell an empty text.

    Bytes that aren't UTF-8, as ids cut from a text can spell, become U+FFFD.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def work(piece):
        texts = []
        for ids in piece.column("ids"):
            ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.empty(0, np.int32)
            texts.append(vocabulary.value.decode(ids).tobytes().decode("utf-8", "replace"))
        return {name: piece.column(name) for name in piece.schema.names} | {"text": texts}

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "text"]
    return map_pieces(tokens.select(*(c for c in tokens.columns if c != "text")), work, ", ".join([*kept, "text string"]), "ids")
