"""Packing tokenised documents into sequences of bounded length by minimum bin slack.

Lengths are whole numbers up to the capacity, so the table's histogram of lengths, which
never has more entries than that, holds all that packing needs. Bins are filled one after
another from it: a subset-sum over the lengths still available, kept as a bit set, finds the
fullest feasible combination, which is removed as often as the counts allow. The pieces are
then numbered within their length and looked up in the resulting list of combinations.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import number_within, small_table, write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

# How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between other white space: only there does a split at spaces differ from SPLIT.
_LOOSE_SPACE = re.compile(r"\s (?:\s|$)")
_WORDS_KEPT = 200_000


class Encoder:
    """Token ids as little-endian unsigned 32-bit integers.

    A split at spaces cuts a text only where the tokenizer does too, so the ids of each
    word are worked out once and remembered; at most ``_WORDS_KEPT`` words are held. Where a
    string of ``added`` stands in a text, it is cut and gets that string's id.
    """

    def __init__(self, ranks: str, added: dict[str, int] | None = None) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={},
        ).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._added = {text: np.array([i], "<u4").tobytes() for text, i in (added or {}).items()}
        self._cuts = re.compile("(%s)" % "|".join(map(re.escape, self._added)))

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(string in text for string in self._added):
            return b"".join(self._added.get(part) or self.encode(part) for part in self._cuts.split(text) if part)
        if _LOOSE_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self._known
        if len(known) > _WORDS_KEPT:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self._ids(" " + w)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


def token_pieces(
    docs: DataFrame, ranks: str, added: dict[str, int] | None = None, capacity: int = 2048, end: int = 0
) -> DataFrame:
    """Tokenise every document and cut those longer than ``capacity``.

    ``ranks`` is the tokenizer's vocabulary file as text (base64 token and rank per line), ``added`` has
    the ids of strings that are tokens by themselves. A document is its ids, then ``end``; NULL text counts as
    empty. When a document is cut, all pieces but the first are full. Output:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value, added)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + last
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b])
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many bins take each, until ``counts`` is used up.

    Every bin holds the longest length left, with the combination of the others that
    leaves least room; among equally full ones, the one that uses longer pieces.
    """
    left, bins = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        room, reach, steps = capacity - longest, 1, []
        mask = (1 << (room + 1)) - 1
        for k in sorted((k for k in left if k <= room), reverse=True):
            spare, copies = min(left[k] - (k == longest), room // k), 1
            while spare > 0 and not reach >> room & 1:  # copies double, so that their sums reach every number
                use = min(copies, spare)
                steps.append((k, use, reach))
                reach |= reach << (k * use) & mask
                spare, copies = spare - use, copies * 2
            if reach >> room & 1:
                break
        total, chosen = reach.bit_length() - 1, {longest: 1}
        for k, use, before in reversed(steps):
            if not before >> total & 1:
                total -= k * use
                chosen[k] = chosen.get(k, 0) + use
        times = min(left[k] // n for k, n in chosen.items())
        bins.append((chosen, times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return bins


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset`` to every row.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other
    columns are kept. No sequence exceeds ``capacity`` and each is filled without gaps from 0.
    Rows that repeat a piece are placed as pieces of their own.
    """
    pieces = write_once(pieces, "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, first, used = [], 0, dict.fromkeys(counts, 0)
    for chosen, times in fullest_bins(counts, capacity):
        at = 0
        for k, n in chosen.items():
            slots.append((k, used[k], used[k] + n * times, n, first, at))
            used[k] += n * times
            at += k * n
        first += times
    slots = small_table(pieces.sparkSession, slots, "length long, _from long, _to long, _each long, _first long, _at long")
    ranked = number_within(pieces, "length", ["doc_id", "piece"], sum(counts.values()), "_rank")
    placed = ranked.join(slots, "length").where("_rank >= _from and _rank < _to")
    return placed.withColumns({
        "sequence_id": F.expr("_first + (_rank - _from) div _each"),
        "offset": F.expr("_at + (_rank - _from) % _each * length"),
    }).select(*pieces.columns, "sequence_id", "offset")
