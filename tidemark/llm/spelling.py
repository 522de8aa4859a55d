"""Groups of spelling variants: rare words that are one edit away from a far more frequent one.

Two words one edit apart share their first or their last half, so each word is
sent to the blocks of both halves, and a trie over letter counts finds its near
words there.  A block that many words share is cut into parts, and each pair of
parts is searched by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.letters import near_pairs
from tidemark.llm.text import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words that a task searches at a time.
SEARCHED = 1 << 17
#: What tells one block, or one pair of its parts, from another.
PLACE = ["size", "at_end", "half", "stores", "searches"]


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of at least ``shortest`` letters, A-Z in lower case.

    Missing texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Each distinct ``word`` of at least ``shortest`` letters that occurs ``least`` times or more, and its count ``n``."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _blocks(word: Column) -> Column:
    """The blocks of a word: its halves among words of its length, and among words one letter shorter.

    ``size`` is the length of the shorter words of a block.
    """
    size = F.char_length(word)

    def half(shorter: Column, at_end: bool) -> Column:
        length = F.floor(shorter / 2).cast("int")
        text = F.right(word, length) if at_end else F.left(word, length)
        return F.struct(shorter.alias("size"), F.lit(at_end).alias("at_end"), text.alias("half"))

    return F.array(*(half(size - less, at_end) for less in (0, 1) for at_end in (False, True)))


def near_words(words: DataFrame, crowd: int = 1 << 17) -> DataFrame:
    """For each ``word`` that has any, how many words are one edit away, ``n_near``, and the most frequent, ``near``.

    ``words`` are distinct, with their count ``n``; of equally frequent near
    words the first in code-point order is taken.  ``near_n`` is its count.
    Blocks of more than ``crowd`` words are cut into parts.
    """
    keyed = words.select("word", "n", F.explode(_blocks(F.col("word"))).alias("block"))
    crowded = keyed.groupBy("block").agg(F.count("*").alias("members")).where(F.col("members") > crowd)
    parts = F.coalesce(F.ceil(F.col("members") / crowd), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")

    def pair(stores: Column, searches: Column) -> Column:
        return F.struct(stores.alias("stores"), searches.alias("searches"))

    pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.array(pair(own, p), pair(p, own))))
    dealt = keyed.join(crowded, "block", "left").withColumn("parts", parts).select(
        "block.*", "word", "n", own.alias("own"), F.inline(F.array_distinct(pairs)))
    found = dealt.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(
        _search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _search(batches):
    """Search runs of whole blocks, each of about ``SEARCHED`` words or one block."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SEARCHED:
            joined = _joined(held)
            number = _numbers(joined)
            last = int(np.searchsorted(number, number[-1]))  # the last block may go on in the next batch
            if last:
                yield _found(joined.slice(0, last))
            held, rows = [joined.slice(last)], 0
    if sum(batch.num_rows for batch in held):
        yield _found(_joined(held))


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """A number for the block of every row, rising from one block to the next."""
    change = np.zeros(batch.num_rows, dtype=bool)
    for name in PLACE:
        column = batch.column(name)
        change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(change)


def _found(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The near words of every word in its blocks, each pair in the one block that answers for it."""
    words, n = batch.column("word"), batch.column("n").to_numpy()
    size, at_end = batch.column("size").to_numpy(), batch.column("at_end").to_numpy(zero_copy_only=False)
    length = pc.utf8_length(words).to_numpy()
    stores, searches = (np.flatnonzero(pc.equal(batch.column("own"), batch.column(c))) for c in ("stores", "searches"))
    rank = np.empty(len(words), dtype=np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    pairs = []
    for word, other, first in near_pairs(words.to_pylist(), _numbers(batch), stores, searches):
        # Longer words are compared with each other among words of their own length, and
        # words that share the first half are found by it.
        counts = (np.minimum(length[word], length[other]) == size[word]) & ~(at_end[word] & (first >= size[word] // 2))
        pairs.append((word[counts], other[counts]))
    word, other = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, dtype=np.int64),) * 2
    order = np.lexsort((rank[other], -n[other], word))
    word, other = word[order], other[order]
    begin = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.RecordBatch.from_pydict({
        "word": words.take(pa.array(word[begin])), "n_near": np.diff(begin, append=len(word)),
        "near": words.take(pa.array(other[begin])), "near_n": n[other[begin]]})


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its ``form``, the most frequent near word, if that is at least ``ratio`` times as frequent.

    ``words`` are distinct, with their count ``n``.  Returns ``word, form,
    root, n, n_near, form_n``: ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = stored(words, "words")
    found = words.join(near_words(words), "word", "left")
    takes = F.col("near_n") >= ratio * F.col("n")
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(takes, F.col("near")).alias("form"), F.when(takes, F.col("near_n")).alias("form_n")), "word-forms")
    forms = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps to a root.
    most, least = found.agg(F.max("n"), F.min("n")).first()
    reach = 1
    while most is not None and least * ratio ** (reach + 1) <= most:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = stored(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        reach *= 2
    return found.join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
