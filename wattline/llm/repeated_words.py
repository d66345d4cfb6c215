"""Removing passages of words that occur anywhere else in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wattline.llm.repeats import covered, named_rows, repeated_intervals
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

_WORDS_KEPT = 200_000


def word_numbers(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's words, separated by ASCII white space, as 64-bit hashes."""
    from xxhash import xxh3_64_intdigest

    known: dict[bytes, int] = {}
    for text in texts:
        words = text.encode().split()
        if len(known) > _WORDS_KEPT:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxh3_64_intdigest(w)
        yield np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def without_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that a window of ``length`` words covers whose content also starts elsewhere.

    Windows lie within one document and are judged on the input, the same document included.
    Output: one row per input row with ``doc_id``, ``kept`` (the remaining words joined by one
    space), ``n_words`` and ``n_removed``. NULL text counts as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, removed in zip(b["text"], b["removed"]):
                words = text.encode().split()
                runs = covered(removed) if removed is not None else []
                keep = [w for a, z in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(words)]) for w in words[a:z]]
                rows.append((b" ".join(keep).decode(), len(words), len(words) - len(keep)))
            out = pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])
            yield out.assign(doc_id=b["doc_id"].astype("Int64").array)

    rows = named_rows(docs)
    removed = repeated_intervals(rows, word_numbers, length)
    return rows.join(removed, ["id", "version"], "left").select("doc_id", "text", "removed").mapInPandas(
        cut, "doc_id long, kept string, n_words long, n_removed long")
