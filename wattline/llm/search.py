"""Ranked lexical search of a whole corpus for a set of items, by presence masks.

1. One pass over the texts keeps of each document its number of terms and its counts of the
   terms that items use. Their totals give every term's weight.
2. A second pass scores. In a batch of documents every term has a bitmap of those that hold it.
   An item's bitmaps, put side by side, are the documents' masks: documents with equal masks hold
   the same of its terms and form a group. No document of a group scores above the sum of its
   terms' highest gains in the batch, so groups are evaluated from the highest such sum down, until
   the next cannot reach the item's best documents so far.
3. Each task returns its best documents of every item, and those are ranked.

Items are searched for in blocks of a bounded number of terms, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

# Different terms that one block of items may use; they are broadcast with it.
BLOCK_TERMS = 100_000
# Documents that are grouped by mask at a time.
BATCH = 8_000
# Groups that a task's results are dealt to before the last ranking.
SALTS = 64
# A-Z lower-cased, other ASCII letters, digits and all of UTF-8 beyond ASCII as they are, the rest a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(_FOLD).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items with their terms, in blocks that together use at most BLOCK_TERMS or are a single item."""
    block, size = [], 0
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    for item, text in texts.orderBy("item_id").toLocalIterator():
        terms = Counter(terms_of(text))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((item, terms))
        size += len(terms)
    if block:
        yield block


def _profiles(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and packed: the ``codes`` a document holds and how often."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                terms = terms_of(text or "")
                found = np.fromiter(filter(None, map(codes.get, terms)), np.int32)
                held, counts = np.unique(found, return_counts=True)
                rows.append((len(terms), held.tobytes(), counts.astype(np.int32).tobytes()))
            out = pd.DataFrame(rows, columns=["n", "held", "counts"])
            yield out.assign(doc_id=b["doc_id"].astype("Int64").array)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        profile, "doc_id long, n long, held binary, counts binary")


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents hold each term."""
    seen = np.zeros(1, np.int64)
    for b in batches:
        here = np.bincount(np.frombuffer(b"".join(b["held"]), np.int32))
        if len(here) > len(seen):
            seen, here = here, seen
        seen[: len(here)] += here
    held = np.flatnonzero(seen)
    yield pd.DataFrame({"code": held, "df": seen[held]})


class Search:
    """The best documents of each item among those added so far."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, documents: int, terms: int, top: int) -> None:
        self._items = [(np.array(list(t), np.int64), np.array(list(t.values()), np.int64)) for t in items]
        self._weights, self._documents, self._terms, self._top = weights, documents, terms, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]  # scores, documents

    def add(self, ids: np.ndarray, sizes: np.ndarray, held: list[bytes], counts: list[bytes]) -> None:
        """Score a batch of documents: their ids, numbers of terms, and packed codes and counts."""
        row = np.repeat(np.arange(len(ids)), [len(h) // 4 for h in held])
        code = np.frombuffer(b"".join(held), np.int32)
        count = np.frombuffer(b"".join(counts), np.int32).astype(np.int64)
        length = np.array([75 + 25 * n * self._documents // self._terms for n in sizes.tolist()], np.int64)
        gain = self._weights[code] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
        order = np.argsort(code, kind="stable")
        row, code, gain = row[order], code[order], gain[order]
        for item, (terms, repeats) in enumerate(self._items):
            ends = zip(np.searchsorted(code, terms), np.searchsorted(code, terms, side="right"), repeats)
            postings = [(row[a:b], gain[a:b] * n) for a, b, n in ends if b > a]
            if postings:
                self._search(item, ids, postings)

    def _search(self, item: int, ids: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]]) -> None:
        masks = np.zeros((len(ids), -(-len(postings) // 64) * 8), np.uint8)
        for j, (rows, _) in enumerate(postings):
            masks[rows, j // 8] |= 1 << j % 8
        flat = masks.view(np.uint64 if masks.shape[1] == 8 else f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(flat, return_index=True, return_inverse=True)
        bits = np.unpackbits(masks[first], axis=1, count=len(postings), bitorder="little")
        most = bits @ np.array([gain.max() for _, gain in postings])
        reach = most[group]
        order = np.argsort(-reach, kind="stable")
        at, step = 0, 4 * self._top
        while at < len(order):
            scores, found = self.best[item]
            floor_ = scores[-1] if len(scores) == self._top else 1
            chosen = order[at : at + step]
            chosen = chosen[reach[chosen] >= floor_]
            if not len(chosen):
                break
            total = np.zeros(len(chosen), np.int64)
            for rows, gain in postings:
                place = np.minimum(np.searchsorted(rows, chosen), len(rows) - 1)
                total += np.where(rows[place] == chosen, gain[place], 0)
            scores, found = np.append(scores, total[total > 0]), np.append(found, ids[chosen[total > 0]])
            kept = np.lexsort((found, -scores))[: self._top]
            self.best[item] = scores[kept], found[kept]
            at, step = at + step, 2 * step


def _search_block(docs: DataFrame, block: list[tuple[int | None, Counter]], top: int) -> DataFrame:
    codes = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in block for t in terms), 1)}
    profiles = write_once(_profiles(docs, codes), "search")
    size = profiles.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(codes) + 1, np.int64)
    for code, df in profiles.select("held").mapInPandas(_document_counts, "code int, df long").groupBy("code").sum("df").collect():
        weights[code] = floor(1000 * log((2 * size["documents"] + 2) / (2 * df + 1)))
    items = [{codes[t]: n for t, n in terms.items()} for _, terms in block]
    names = pd.array([item for item, _ in block], "Int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, held, rows = Search(items, weights, size["documents"], max(1, size["terms"]), top), [], 0

        def add():
            table = pd.concat(held)
            seen.add(table["doc_id"].to_numpy(np.int64), table["n"].to_numpy(), table["held"].to_list(), table["counts"].to_list())

        for b in batches:
            held.append(b)
            rows += len(b)
            if rows >= BATCH:
                add()
                held, rows = [], 0
        if rows:
            add()
        yield pd.DataFrame({
            "item_id": names[np.repeat(np.arange(len(items)), [len(s) for s, _ in seen.best])],
            "doc_id": np.concatenate([ids for _, ids in seen.best]),
            "score": np.concatenate([scores for scores, _ in seen.best])})

    return profiles.where("doc_id is not null and n > 0").mapInPandas(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of every item with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with any term,
    df of them with this one. It gains a document the weight times its count, saturated and measured
    against the document's length; a term that an item repeats counts as often. Equal scores are ranked
    by ``doc_id``.

    NULL texts have no terms. Documents without an id count in the statistics but are not listed;
    rows that repeat an id are documents of their own. Rows that repeat an item are one item, and
    different texts of one item are searched for together. An item without known terms has no rows.
    """
    found = [_search_block(docs, block, top) for block in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = reduce(DataFrame.union, found).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    for group in (["item_id", "salt"], ["item_id"]):
        ranked = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")
