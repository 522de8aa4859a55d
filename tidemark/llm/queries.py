"""One job per corpus operator, over a folder with the tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, credentials, exact, mixing, neighbours, personal, quality, search, simhash, toxicity, wavelet
from tidemark.llm.text import joined_spans, stored
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether its histograms fit its language."""
    return quality.judge(read_table(spark, folder, "documents"))


def _span_digests(found: DataFrame, names: dict[str, str]) -> DataFrame:
    """Counts of the known kinds of spans, by column name, a digest of those spans, and all spans."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(name) for name, kind in names.items()),
        F.sha2(joined_spans(of(*names.values())), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts of secrets and where they are."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    return _span_digests(found, {"n_assign": "assign", "n_access": "access", "n_hex": "hex"})


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts of personal data and where it is."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))
    return _span_digests(found, {"n_email": "email", "n_ip": "ip", "n_card": "card", "n_phone": "phone"})


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the owner of its text, equal but for white space."""
    return exact.mark_copies(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_copies(read_table(spark, folder, "documents"), words=3, distance=2, seed=42)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    root = run_folder(spark, "tokens")
    files = stored(wavelet.write_token_files(read_table(spark, folder, "documents"), vocabulary, root, "shards"), "manifest")
    found = wavelet.checksums(spark, root, "shards")
    return found.join(wavelet.corpus_starts(files), "name").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, from a network trained on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scorer = toxicity.train(toxicity.training_rows(docs, read_table(spark, folder, "labels")))
    return toxicity.score(docs, scorer).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that bring the corpus to its target weights, with the epoch each is taken in."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan(docs, mixing.by_number("source"), mixing.TARGETS, share=1.0, most_epochs=4, seed=42)
    return mixing.take(docs, plan, mixing.by_number("source"), seed=42).select("doc_id", "domain", "lang", "source", "epoch")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), wanted=20)


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, from the nearest documents whose labels aren't held out."""
    docs = read_table(spark, folder, "documents")
    voters = neighbours.fit(*neighbours.labelled_features(docs, read_table(spark, folder, "labels")))
    return neighbours.score(docs, voters).select(
        "doc_id", neighbours.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
