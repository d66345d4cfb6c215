"""Near-duplicate embeddings: random-hyperplane sign hashing in several tables, exact cosine
verification, and distributed connected components.

Equal vectors are compared once. A table's bucket holds the vectors on the same side of all
its hyperplanes. The number of planes grows with the number of vectors, and the number of
tables follows from the wanted recall at the threshold itself. Buckets above ``block`` rows are
cut into blocks that are compared pair by pair in separate groups, so no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import component_of, spanning_links
from wattline.llm.tables import write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)
ship_by_value("wattline.llm.components")


def _signs(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """Bucket number of every vector in every table."""
    normals = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * planes))
    above = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return above @ (1 << np.arange(planes, dtype=np.int64))


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count and link the pairs at or above the threshold in a few buckets.

    A pair that already met in an earlier table is left to that table.
    """
    found = []
    for (table, _, low, high, _), cell in rows.groupby(["table", "bucket", "low", "high", "dims"], sort=False):
        vectors = np.stack(cell["vector"].to_list()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        block = cell["block"].to_numpy()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = np.nonzero(vectors[one] @ vectors[other].T >= threshold)
        i, j = one[i], other[j]
        signs = np.stack(cell["signs"].to_list())[:, :table]
        new = ((i < j) if low == high else np.ones(len(i), bool)) & ~(signs[i] == signs[j]).any(axis=1)
        i, j = i[new], j[new]
        if len(i):
            node, copies = cell["node"].to_numpy(np.int64), cell["copies"].to_numpy(np.float64)
            links = np.bincount(i, copies[j], len(cell)) + np.bincount(j, copies[i], len(cell))
            met = links > 0
            found.append(pd.DataFrame({"a": node[met], "b": node[met], "links": links[met].astype(np.int64)}))
            a, b = spanning_links(node[i], node[j])
            found.append(pd.DataFrame({"a": a, "b": b, "links": 0}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")


def near_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.98, block: int = 500, seed: int = 29
) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``.

    Input: ``vec_id``, ``embedding``. Output per row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept``. A pair exactly at
    the threshold is found with probability ``recall``, closer ones with a higher one; no pair
    below it is linked. Vectors that are NULL, empty or zero, or that hold a NULL or non-finite
    number, link with nothing, and so do vectors of different lengths and rows without an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = write_once(rows.select("vec_id", F.when(sound, F.col("vector")).alias("vector")), "vectors")
    classes = rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = write_once(classes, "vectors")

    count = classes.count()
    planes = max(4, (count // 16).bit_length())
    together = (1 - acos(threshold) / pi) ** planes
    tables = ceil(log(1 - recall) / log(1 - together))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, same in b.groupby(b["vector"].map(len)):
                signs = _signs(np.stack(same["vector"].to_list()), planes, tables, seed)
                yield same.assign(signs=list(signs))

    signed = write_once(classes.mapInPandas(sign, "vector array<double>, node long, copies long, signs array<long>"), "vectors")
    places = signed.select("node", F.size("vector").alias("dims"), F.posexplode("signs").alias("table", "bucket"))
    sizes = places.groupBy("dims", "table", "bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    cells = places.join(sizes, ["dims", "table", "bucket"]).withColumn(
        "blocks", F.ceil(F.col("rows") / block).cast("int")
    ).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = cells.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with", "rows")
    groups = max(1, count * tables // 1000)
    cells = cells.withColumn("group", F.pmod(F.xxhash64("dims", "table", "bucket", "low", "high"), F.lit(groups)))
    met = write_once(cells.join(signed, "node").groupBy("group").applyInPandas(
        lambda rows: _compare(rows, threshold), "a long, b long, links long"), "vectors")

    links = met.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(component_of(met.select("a", "b")), "node", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    found = rows.where("vector is not null").join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
