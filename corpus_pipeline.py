"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the stored tables. ``run`` applies them in order; every stage's result is written to
the cluster's shared folder and read back for the next, so a lost executor never repeats more
than one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import exact_copies, mixing, packing, simhash, toxicity
from wattline.llm.queries import tokenizer_files
from wattline.llm.tables import prepare_text, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    labels = prepare_text(spark).read.parquet(f"{tables_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, toxicity.toxicity_scorer(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    prepare_text(spark)
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    prepare_text(spark)
    return simhash.without_near_copies(docs, shingle=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the source mix takes them."""
    prepare_text(spark)
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of at most 2048 tokens."""
    prepare_text(spark)
    return packing.pack(packing.token_pieces(docs, *tokenizer_files()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = prepare_text(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
