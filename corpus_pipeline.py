"""From raw documents to token ids: the steps that make a training corpus.

Each step takes the documents that the one before it returned and returns the same
columns, but for the last, which returns token ids.  Up to the mixing, which
repeats documents to reach its weights, each document comes once at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact, mixing, simhash, toxicity
from tidemark.llm.text import stored
from tidemark.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a network trained on the folder's labels doesn't find toxic."""
    scorer = toxicity.train(toxicity.training_rows(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.drop_toxic(docs, scorer, threshold=0.3)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, equal but for white space."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by two bits or fewer."""
    return simhash.drop_near_copies(docs, words=3, distance=2, seed=42)


def with_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, taken so that domains, languages and sources get their target weights.

    Where a target needs more tokens than there are, documents come again, up to four times.
    """
    domain = mixing.by_number("source")
    plan = mixing.plan(docs, domain, mixing.TARGETS, share=1.0, most_epochs=4, seed=42)
    return mixing.take(docs, plan, domain, seed=42).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids and how many there are."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, vocabulary).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", with_target_weights),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` of a folder, keeping each step's result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
