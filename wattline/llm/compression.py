"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts: how often each byte followed the ``order`` bytes before it in
the documents it learns from, and after every shorter ending of them. A byte is predicted from the
longest context that has been seen. If it never followed there, an escape is paid and the next
shorter context decides, without the bytes that the longer one has already ruled out (symbol
exclusion). With T occurrences of D different bytes left in a context, a byte seen n times has the
probability (2 n - 1) / 2 T and the escape D / 2 T. What no context knows is uniform.

The trie grows with the corpus, so it is a table and never held in one place. Documents are dealt
into blocks of a bounded size. A block lists the different context-and-byte strings and words its
texts contain, packed by hash bucket. The buckets add up all blocks' counts and answer each block
with the values of what it lists; with this dictionary of its own the block's documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.packed import pack, unpack
from wattline.llm.tables import filled, write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

# Bytes of text in a block, on average.
BLOCK_BYTES = 12_000_000
# Words or bytes whose codes are counted at a time.
CHUNK = 1 << 20
# No word contains it, so it can end every text.
END = b"\n"
_LISTED = "word boolean, bucket int, block int, codes binary, counts binary"


def _codes(text: str, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A text as numbers: of every byte, and its end, the byte with the ``order`` bytes before it; and of every word and the end."""
    from xxhash import xxh3_64_intdigest

    words = [*text.encode().lower().split(), END]
    data = np.frombuffer(END * order + b" ".join(words[:-1]) + END, np.uint8).astype(np.int64)
    strings = data[order:].copy()
    for i in range(1, order + 1):
        strings |= data[order - i : len(data) - i] << 8 * i
    return strings, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _tally(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different codes and the sums of their counts."""
    found, which = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(which, np.concatenate(counts), len(found)).astype(np.int64)


class Tally:
    """Codes with the number of times that texts to learn from use each, gathered in small parts."""

    def __init__(self) -> None:
        self._held, self._size, self._parts = {True: [], False: []}, 0, []

    def add(self, codes: np.ndarray, learned: bool) -> None:
        for at in range(0, len(codes), CHUNK):
            self._held[learned].append(codes[at : at + CHUNK])
            self._size += len(self._held[learned][-1])
            if self._size >= CHUNK:
                self._settle()

    def _settle(self) -> None:
        for learned, codes in self._held.items():
            if codes:
                found, counts = np.unique(np.concatenate(codes), return_counts=True)
                self._parts.append((found, counts * learned))
                codes.clear()
        self._size = 0
        if len(self._parts) > 16:
            self._parts = [_tally(*zip(*self._parts))]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self._settle()
        return _tally(*zip(*self._parts))


class Values:
    """Numbers by code, looked up many at a time; every code that is asked for must be there."""

    def __init__(self, codes: np.ndarray, values: np.ndarray) -> None:
        bits = max(2, (2 * len(codes)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        free = next(i for i in range(-1, -len(codes) - 2, -1) if not (codes == i).any())
        self._codes, self._values = np.full(1 << bits, free, np.int64), np.zeros(1 << bits)
        at = self._first(codes)
        while len(codes):  # whoever finds the place taken moves on to the next
            empty = self._codes[at] == free
            self._codes[at[empty]] = codes[empty]
            placed = self._codes[at] == codes
            self._values[at[placed]] = values[placed]
            codes, values, at = codes[~placed], values[~placed], at[~placed] + 1 & self._last

    def _first(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def of(self, codes: np.ndarray) -> np.ndarray:
        at = self._first(codes)
        wrong = np.flatnonzero(self._codes[at] != codes)
        while len(wrong):
            at[wrong] = at[wrong] + 1 & self._last
            wrong = wrong[self._codes[at[wrong]] != codes[wrong]]
        return self._values[at]


def byte_scores(strings: DataFrame, order: int) -> DataFrame:
    """log10 probability (``score``) of the last byte of every string after the bytes before it.

    ``strings`` has ``code`` (``order`` + 1 bytes as one number) and ``n``, how often it was learned.
    """
    def ending(size: int) -> Column:
        return F.col("code").bitwiseAND(F.lit((1 << 8 * size) - 1))

    seen = {order: write_once(strings.where("n > 0").select("code", "n"), "contexts")}
    for k in reversed(range(order)):
        seen[k] = write_once(seen[k + 1].groupBy(ending(k + 1).alias("code")).agg(F.sum("n").alias("n")), "contexts")

    scored = strings.select("code", F.col("n").alias(f"n{order}")).withColumn(f"n{order}", F.expr(f"nullif(n{order}, 0)"))
    for k in reversed(range(order + 1)):
        # Per context of k bytes: occurrences and number of its bytes, and how often those follow the next shorter context.
        contexts = seen[k].withColumn("shorter", F.lit(0))
        if k:
            shorter = seen[k - 1].select(F.col("code").alias("tail"), F.col("n").alias("shorter"))
            shorter = F.broadcast(shorter) if k <= 2 else shorter
            contexts = seen[k].withColumn("tail", ending(k)).join(shorter, "tail")
        contexts = contexts.groupBy(F.shiftright("code", 8).alias("context")).agg(
            F.sum("n").alias(f"total{k}"), F.count(F.lit(1)).alias(f"bytes{k}"), F.sum("shorter").alias(f"shorter{k}"))
        # At most 256 ** 2 rows each.
        contexts = F.broadcast(contexts) if k <= 2 else contexts
        scored = scored.withColumn("context", F.shiftright(ending(k + 1), 8)).join(contexts, "context", "left").drop("context")
        if k < order:
            counts = seen[k].select(F.col("code").alias("tail"), F.col("n").alias(f"n{k}"))
            counts = F.broadcast(counts) if k <= 1 else counts
            scored = scored.withColumn("tail", ending(k + 1)).join(counts, "tail", "left").drop("tail")

    score = -F.log10(256 - F.coalesce("bytes0", F.lit(0)))
    for k in range(order + 1):
        longer = [F.coalesce(f"{c}{k + 1}", F.lit(0)) if k < order else F.lit(0) for c in ("shorter", "bytes")]
        total, left = F.col(f"total{k}") - longer[0], F.col(f"bytes{k}") - longer[1]
        found = F.log10((2 * F.col(f"n{k}") - 1) / (2 * total))
        escape = F.when(left > 0, F.log10(left / (2 * total))).otherwise(0.0)
        score = F.coalesce(found, score + escape)
    return scored.select("code", score.alias("score"))


def text_scores(docs: DataFrame, learn: Column, order: int = 5) -> DataFrame:
    """Score every document by a model of those for which ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; ``learn`` is a condition on its columns, NULL read as false.
    A text is its words, split at ASCII white space with A-Z lower-cased, and its end. Output per row:
    ``doc_id``, ``learned``, ``n_tokens`` (words and end), ``n_known`` (those that occur in the documents
    learned from), ``train_tokens`` (all tokens learned from), ``base_score``, the text's log10
    probability by smoothed word frequencies, and ``score``, its log10 probability by the byte model.

    NULL text counts as empty, of which only the end is scored. Rows that repeat an id are scored and
    learned from each. If nothing is learned, all bytes are equally likely. Words are told apart by
    64-bit hashes.
    """
    text = filled()
    blocks = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))

    def listed(rows: pd.DataFrame) -> pd.DataFrame:
        tallies, packed = (Tally(), Tally()), []
        for text, learned in zip(rows["text"], rows["learned"]):
            for tally, codes in zip(tallies, _codes(text, order)):
                tally.add(codes, bool(learned))
        for word, tally in enumerate(tallies):
            codes, counts = tally.total()
            bucket = codes.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) % np.uint64(blocks)
            by_bucket = np.argsort(bucket, kind="stable")
            buckets, first = np.unique(bucket[by_bucket], return_index=True)
            for b, own in zip(buckets.tolist(), np.split(by_bucket, first[1:])):
                packed.append((bool(word), b, rows["block"].iloc[0], pack(codes[own]), counts[own].astype(np.uint32).tobytes()))
        return pd.DataFrame(packed, columns=["word", "bucket", "block", "codes", "counts"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _tally([unpack(rows["codes"])], [np.frombuffer(b"".join(rows["counts"]), np.uint32)])
        return pd.DataFrame({"word": rows["word"].iloc[0], "bucket": rows["bucket"].iloc[0], "code": codes, "n": counts})

    needed = write_once(dealt.groupBy("block").applyInPandas(listed, _LISTED), "contexts")
    totals = write_once(needed.groupBy("word", "bucket").applyInPandas(added, "word boolean, bucket int, code long, n long"), "contexts")
    tokens, different = totals.where("word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    strings = totals.where("not word")
    values = totals.where("word").select("word", "bucket", "code", F.col("n").cast("double").alias("value")).union(
        strings.join(byte_scores(strings, order), "code").select("word", "bucket", "code", "score"))

    def answered(rows: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        known = Values(values["code"].to_numpy(np.int64), values["value"].to_numpy())
        kind = np.float64 if rows["word"].iloc[0] else np.float32  # counts must be exact
        return rows.assign(values=[known.of(unpack([codes])).astype(kind).tobytes() for codes in rows["codes"]])

    answers = needed.drop("counts").groupBy("word", "bucket").cogroup(values.groupBy("word", "bucket")).applyInPandas(
        answered, "word boolean, bucket int, block int, codes binary, values binary")

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        scores, uses = (Values(unpack(a["codes"]), np.frombuffer(b"".join(a["values"]), kind))
                        for kind, a in ((np.float32, answers[~answers["word"]]), (np.float64, answers[answers["word"]])))
        out = []
        for text in rows["text"]:
            strings, words = _codes(text, order)
            n = uses.of(words)
            total = sum(float(scores.of(strings[at : at + CHUNK]).sum()) for at in range(0, len(strings), CHUNK))
            out.append((len(n), np.count_nonzero(n), tokens, float(np.log10((n + 1) / (tokens + different + 1)).sum()), total))
        out = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return out.assign(doc_id=rows["doc_id"].astype("Int64").array, learned=rows["learned"].array)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
