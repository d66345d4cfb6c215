"""Connected components of a link table by alternating star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
neighbour. The links shrink to one star per component in a logarithmic number of rounds,
using only aggregations and joins: no component is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import write_once


def _lowest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of ``a``, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step; links stay (larger, smaller)."""
    both = links.union(links.select("b", "a"))
    larger = both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    larger = larger.where("a != b").distinct()
    low = _lowest(larger)
    smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(low.select("a", "low")).distinct()


def component_of(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link names.

    ``links`` has long columns ``a`` and ``b``. Repeated, reversed and NULL links and links
    from a node to itself do no harm; nodes with no other link are left out.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    links = write_once(links, "components")
    before, now = None, links.select(state).first()[0]
    while now != before and now[0]:
        links = write_once(_round(links), "components")
        before, now = now, links.select(state).first()[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components, each to its component's smallest node (for use inside a task)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in zip(at[: len(a)].tolist(), at[len(a) :].tolist()):
        i, j = find(i), find(j)
        if i != j:
            root[max(i, j)] = min(i, j)
    top = np.array([find(i) for i in range(len(nodes))], dtype=np.int64)
    hung = top != np.arange(len(nodes))
    return nodes[hung], nodes[top[hung]]
