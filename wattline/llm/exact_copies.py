"""Exact de-duplication with a split for heavy hitters.

Texts are compared by the SHA-256 of what is left of them without white space. A
Misra-Gries summary (Spark's frequent-items aggregate) names every digest that could
hold more than ``support`` of all rows; their exact best rows, at most 1 / ``support``
of them, are broadcast and settle the copies of those texts where they are read. All
other digests go through an ordinary shuffled aggregation and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import SPACES, filled, without_rows, write_once


def _best(rows: DataFrame) -> DataFrame:
    """Per digest, the id of the longest text (smallest id among those; NULL ids last) and the group's size."""
    first = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id")).alias("first")
    return rows.groupBy("text_sha256").agg(first, F.count(F.lit(1)).alias("group_size")).select(
        "text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size")


def copy_groups(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Group the documents with equal text and choose the one of each group that stays.

    Input: ``doc_id``, ``text``; other columns are ignored. Output: one row per input row
    with ``doc_id``, ``keep_id`` (the longest original text of the group in code points,
    then the smallest id), ``group_size``, ``kept`` and ``text_sha256``.

    NULL text equals empty text. A row without an id is kept only if its whole group has
    none. Rows that repeat an id and its text are the same document and share its fate.
    """
    return _grouped(docs, support).drop("version")


def _grouped(docs: DataFrame, support: float) -> DataFrame:
    text = filled()
    keys = write_once(docs.select(
        "doc_id", F.xxhash64(text).alias("version"),
        F.char_length(text).alias("length"),
        F.sha2(F.regexp_replace(text, SPACES, "").cast("binary"), 256).alias("text_sha256"),
    ), "exact_copies")
    frequent = keys.stat.freqItems(["text_sha256"], support)
    frequent = frequent.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    heavy = write_once(_best(keys.join(F.broadcast(frequent), "text_sha256", "left_semi")).where("group_size > 1"), "heavy")
    settled = keys.join(F.broadcast(heavy), "text_sha256")
    others = keys.join(F.broadcast(heavy), "text_sha256", "left_anti")
    found = settled.unionByName(others.join(_best(others), "text_sha256"))
    return found.select(
        "doc_id", "version", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """The documents that stay, with all their columns. Rows without an id always stay.

    What goes is named by id and text, so another text under the same id is not lost with it.
    """
    return without_rows(docs, _grouped(docs, support).where("not kept"))
