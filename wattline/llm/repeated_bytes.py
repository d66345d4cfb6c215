"""Removing byte strings that occur anywhere else in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wattline.llm.repeats import covered, named_rows, repeated_intervals
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)


def byte_numbers(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's UTF-8 bytes, every byte value as its own random 64-bit number."""
    numbers = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
    for text in texts:
        yield numbers[np.frombuffer(text.encode(), np.uint8)]


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Strings lie within one document and are judged on the input, the same document included;
    they may overlap. Output: one row per input row with ``doc_id``, ``kept`` (the remaining
    bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). NULL text counts
    as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, removed in zip(b["text"], b["removed"]):
                data = text.encode()
                runs = covered(removed) if removed is not None else []
                keep = b"".join(data[a:z] for a, z in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(data)]))
                rows.append((keep, len(data), len(data) - len(keep), len(runs)))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield out.assign(doc_id=b["doc_id"].astype("Int64").array)

    rows = named_rows(docs)
    removed = repeated_intervals(rows, byte_numbers, length)
    return rows.join(removed, ["id", "version"], "left").select("doc_id", "text", "removed").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
