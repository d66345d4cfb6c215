"""The corpus operators applied to stored tables with their production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and
reads its tables whole.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    compression, embeddings, exact_copies, hosts, mixing, packing, repeated_bytes, repeated_words, search, shards, simhash, toxicity)
from wattline.llm.tables import prepare_text

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_text(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_files() -> tuple[str, dict[str, int]]:
    """The byte-level vocabulary from the folder that TOKENIZER_DIR names, and the ids of its added tokens."""
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{name}.tiktoken") as ranks, open(f"{name}.json") as tokenizer:
        return ranks.read(), {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]}


def mix_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by a mix that weighs sources 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    score = toxicity.toxicity_scorer(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", "text")).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), *tokenizer_files())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, cut along source, language and length."""
    sharded = shards.kd_shards(_table(spark, tables_dir, "documents"), ["source", "lang", "n_chars"], shards=8)
    return sharded.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group within 4 differing bits."""
    prints = simhash.fingerprints(_table(spark, tables_dir, "documents"), shingle=4)
    return simhash.near_fingerprints(prints, distance=4).drop("version").withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document among equal texts, and which one stays."""
    return exact_copies.copy_groups(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's links."""
    return hosts.judge_pages(_table(spark, tables_dir, "pages"), URL_RULES)


def word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that repeat anywhere."""
    cut = repeated_words.without_repeated_passages(_table(spark, tables_dir, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that repeat anywhere."""
    cut = repeated_bytes.without_repeated_strings(_table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a byte model and by word counts, learned from six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = compression.text_scores(_table(spark, tables_dir, "documents"), learn=~held_out)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
