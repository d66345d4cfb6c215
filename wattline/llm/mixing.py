"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source has a target number of words. The corpus hands out equal blocks of words to its
sources: the next block goes to the source with the highest quotient target / (2 * blocks + 1).
The resulting whole numbers of blocks are drawn from each source's documents in a seeded random
order; a quota beyond a source's own words starts its order over. The order is cut into shards,
each of which knows how many words of the source come before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import WORD, filled, small_table, write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    shares, free = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] >= most * sizes[i]]
        for i in full or free:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(shares[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return shares


def block_quotas(targets: np.ndarray, limits: np.ndarray, seats: int) -> np.ndarray:
    """Blocks per source: the ``seats`` highest quotients target / (2s + 1), at most ``limits`` each."""
    if not seats:
        return np.zeros(len(targets), np.int64)
    # All quotients above a common bound, whose number is close to ``seats``; then one by one.
    held = np.minimum(np.floor(targets * seats / targets.sum() + 0.5).astype(np.int64), limits)
    while held.sum() < seats and (held < limits).any():
        held[np.argmax(np.where(held < limits, targets / (2 * held + 1), -1.0))] += 1
    while held.sum() > seats:
        last = np.where(held > 0, targets / np.maximum(2 * held - 1, 1), np.inf)
        held[len(held) - 1 - np.argmin(last[::-1])] -= 1
    return held


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    block: int = 64,
    shard_rows: int = 1000,
    seed: int = 17,
    whole_rows: bool = False,
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, NULL last, get ``weights`` in turn, repeating; together
    they share as many words as the corpus has. A source gives at most ``most`` times its
    words. Output: one row per document with ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (its source's) and ``taken``, which counts repeats and never
    exceeds ``most`` times the size. ``size`` is the number of words; NULL or empty text has 0.
    With ``whole_rows`` the document's whole row, as ``row``, takes the place of ``doc_id``.

    Only the per-source totals reach the driver: one row per source, as many as the mix has
    weights. The draw depends on ``seed``, ids and texts alone, so reruns agree.
    """
    rows = docs.select(
        F.struct("*").alias("row") if whole_rows else "doc_id", "source",
        F.regexp_count(filled(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", filled()).alias("draw"))
    sized = write_once(rows.drop("row"), "mixing")
    rows = rows if whole_rows else sized
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most)
    limits = np.array([-(-most * n // block) for n in sizes], np.int64)
    quotas = block_quotas(np.array(targets), limits, int(round(sum(targets) / block))).tolist()
    plan = []
    for code, (total, n, target, quota) in enumerate(zip(totals, sizes, targets, quotas)):
        plan.append((total["source"], code, n, target, *divmod(min(quota * block, most * n), max(n, 1))))
    plan = small_table(
        docs.sparkSession, plan, "of string, code int, source_size long, target double, passes long, rest long")

    shards = max(1, sum(r["rows"] for r in totals) // shard_rows)
    shard = F.least(F.lit(shards - 1), F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * shards))

    def placed(table: DataFrame) -> DataFrame:
        return table.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", shard)

    earlier = Window.partitionBy("code").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed(sized).groupBy("code", "shard").agg(F.sum("size").alias("words")).select(
        "code", "shard", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("code", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = placed(rows).withColumn("end", F.sum("size").over(within)).join(starts, ["code", "shard"])
    left = F.col("rest") - (F.col("start") + F.col("end") - F.col("size"))
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return drawn.select("row" if whole_rows else "doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def _first_words(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Every text up to the end of the given number of words."""
    import re

    for texts, counts in batches:
        ends = [next(islice(re.finditer(WORD, text), n - 1, None)).end() for text, n in zip(texts, counts)]
        yield pd.Series([text[:end] for text, end in zip(texts, ends)])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken whole,
    and the first words of those taken in part. Documents without words are left out."""
    # The caller's row stays in a struct of its own, whatever its columns are called.
    taken = mix_sources(docs, whole_rows=True, **options).where("taken > 0").select(
        "row", F.expr("cast(taken div size as int)").alias("copies"), (F.col("taken") % F.col("size")).cast("int").alias("rest"))
    whole = taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
    text = F.pandas_udf(_first_words, "string").asNondeterministic()(F.col("row.text"), F.col("rest"))
    cut = taken.where("rest > 0").select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return whole.union(cut.select(row.alias("row")).select("row.*"))
