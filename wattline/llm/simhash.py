"""Near-duplicate documents by SimHash fingerprints, found by meet-in-the-middle ball hashing.

Two fingerprints at most ``distance`` bits apart share a variant: a value within half that
distance of both. So every fingerprint makes all its variants, variants are brought together
by value, and fingerprints that meet are verified and linked.

A fingerprint has thousands of variants, so they are not shuffled one by one. The shuffle key
of a variant is a short parity code in which every flipped bit flips one code bit; all variants
of a fingerprint therefore fall into a few dozen cells. The fingerprint is sent once to each of
those cells, and its variants of that cell are made there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import component_of, spanning_links
from wattline.llm.tables import filled, without_rows, write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)
ship_by_value("wattline.llm.components")

BITS = 64
# Variants that one cell should hold, which bounds the memory of the task that makes them.
CELL_VARIANTS = 1_000_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over word shingles (repeats count); 0 for a text without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    ends = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype=np.uint64)
    total = np.zeros(BITS, np.int64)
    for i in range(0, n, 100_000):
        bits = np.unpackbits(hashes[i : i + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``fingerprint`` (signed 64-bit) of every document; NULL text counts as empty."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t or "", shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "version": b["version"], "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(filled()).alias("version"), "text").mapInPandas(
        hashed, "doc_id long, version long, fingerprint long")


def _flips(radius: int, code_bits: int) -> dict[int, np.ndarray]:
    """All masks of at most ``radius`` bits, by the change they make to the parity code."""
    by_code: dict[int, list[int]] = {}
    for r in range(radius + 1):
        for bits in combinations(range(BITS), r):
            mask = code = 0
            for i in bits:
                mask |= 1 << i
                code ^= 1 << i % code_bits
            by_code.setdefault(code, []).append(mask)
    return {code: np.array(masks, dtype=np.uint64) for code, masks in by_code.items()}


def _meetings(nodes: np.ndarray, moved: np.ndarray, flips: dict, distance: int):
    """Verified links between the fingerprints that share a variant in one cell.

    With an even distance all that share a variant are near each other, so neighbours in its list
    are linked. With an odd one only those closer to the variant than the radius are near all
    others, so the closest is linked to each.
    """
    prints, variants, owners = nodes.view(np.uint64), [], []
    for code in np.unique(moved):
        own = np.flatnonzero(moved == code)
        masks = flips[int(code)]
        variants.append((prints[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    if distance % 2:
        order = np.lexsort((np.bitwise_count(prints[owners] ^ variants), variants))
    else:
        order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    partner = same
    if distance % 2:
        first = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
        partner = first[np.searchsorted(first, same, side="right") - 1]
    pairs = np.unique(owners[partner] * np.int64(len(prints)) + owners[same + 1])
    a, b = np.divmod(pairs, len(prints))
    near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
    return spanning_links(nodes[a[near]], nodes[b[near]])


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Every row of ``prints``, which has ``doc_id`` and ``fingerprint``, with its ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked, whatever the number of partners;
    ``component_id`` is the smallest id reachable by links, its own included. Equal fingerprints
    are compared once. Rows without an id take part but never name a component; one of such rows alone has
    none. Rows that repeat an id may belong to different components.
    """
    prints = write_once(prints, "simhash")
    classes = write_once(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    radius = (distance + 1) // 2
    each = sum(comb(BITS, r) for r in range(radius + 1))
    code_bits = max(2, min(32, (classes.count() * each // CELL_VARIANTS).bit_length()))
    flips = _flips(radius, code_bits)
    every = [np.array([sum(1 << i for i in range(j, BITS, code_bits))], np.uint64).view(np.int64)[0] for j in range(code_bits)]
    code = sum(F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(int(m)))) % 2, j) for j, m in enumerate(every))
    sent = classes.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("moved"))
    sent = sent.withColumn("cell", code.bitwiseXOR(F.col("moved")))

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = _meetings(cell["fingerprint"].to_numpy(np.int64), cell["moved"].to_numpy(), flips, distance)
        return pd.DataFrame({"a": a, "b": b})

    component = component_of(sent.groupBy("cell").applyInPandas(meet, "a long, b long"))
    linked = write_once(classes.join(component, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first"), "simhash")
    firsts = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = classes.join(linked.join(firsts, "component").select("fingerprint", "least"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(*prints.columns, "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id. Rows without an id always stay.

    What goes is named by id and text, so another text under the same id is not lost with it.
    """
    return without_rows(docs, near_fingerprints(fingerprints(docs, shingle), distance).where("doc_id != component_id"))
