"""Toxicity scores from gradient-boosted trees over dense features of a text.

The lexicon is learned: word beginnings that labelled toxic documents use and others avoid.
For a labelled document its own words are taken out of those counts, so the trees see the
same kind of densities in training as on new text. Isotonic regression on rows kept apart
from the trees turns their output into a calibrated score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

# Pronouns that address the reader, in the languages of the web's larger corpora.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "usted ustedes tú tu ti vos vosotros tuyo".split())
# Digits and signs that stand in for letters, and the letters they stand for.
STAND_INS = str.maketrans("013457@$!", "oleastasi")
STEMS = range(4, 9)
# A match starts where letters start and takes all of them, so that a long run of letters is read once.
_OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[\d@$!*]+[^\W\d_]+")
_EDGES = ".,;:!?\"'()[]*_-"
_WORDS_KEPT = 200_000


def _stems(word: str) -> list[str]:
    """Beginnings of a word, lower-cased and without stand-ins or punctuation around it."""
    word = word.strip(_EDGES).translate(STAND_INS)
    return [word[:n] for n in STEMS if n <= len(word)]


class _Weights(dict):
    """Each word's weight: how much more often toxic documents use one of its beginnings."""

    def __init__(self, lexicon: dict[str, tuple[int, int]], rows: tuple[int, int], own: int | None) -> None:
        self._lexicon, self._rows, self._own = lexicon, rows, own

    def __missing__(self, word: str) -> float:
        if len(self) > _WORDS_KEPT:
            self.clear()
        best = 0.0
        for stem in _stems(word):
            if stem in self._lexicon:
                toxic, clean = self._lexicon[stem]
                toxic, clean = toxic - (self._own == 1), clean - (self._own == 0)
                if toxic >= 2:
                    best = max(best, log((toxic + 0.5) / (self._rows[0] + 1)) - log((clean + 0.5) / (self._rows[1] + 1)))
        self[word] = weight = best if best > 1.5 else 0.0
        return weight


def _near_reader(words: list[str], hits: np.ndarray) -> int:
    """How many of the words at ``hits`` have a second-person pronoun at most three words away."""
    if not len(hits):
        return 0
    pronouns = {w for w in set(words) if w.strip(_EDGES) in SECOND_PERSON}
    before = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(pronouns.__contains__, words), bool, len(words)), out=before[1:])
    return np.count_nonzero(before[np.minimum(hits + 4, len(words))] > before[np.maximum(hits - 3, 0)])


def text_features(text: str, weights: dict[str, float]) -> list[float]:
    """Lexicon densities, second-person proximity, capitals, punctuation and obfuscation rates."""
    words = text.lower().split()
    weight = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
    hits = np.flatnonzero(weight)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    n, chars = max(1, len(words)), max(1, len(text))
    return [
        len(hits) / n, weight.sum() / n, float(len(hits)), float(len({words[i] for i in hits.tolist()})),
        weight.max(initial=0.0), _near_reader(words, hits) / max(1, len(hits)), raw[65:91].sum() / chars,
        raw[33] / chars, raw[63] / chars, (raw[33:48].sum() + raw[58:65].sum()) / chars,
        len(_OBFUSCATED.findall(text)) / n,
    ]


def _learn_lexicon(labelled: DataFrame, size: int) -> dict[str, tuple[int, int]]:
    """The ``size`` word beginnings that speak most for toxicity: toxic and other documents that use each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part, seen = batch[i : i + 200], (Counter(), Counter())
                for text, toxic in zip(part["text"], part["toxic"]):
                    seen[1 - toxic].update({s for w in set(text.lower().split()) for s in _stems(w)})
                stems = list(seen[0] | seen[1])
                yield pd.DataFrame({"stem": stems, "toxic": [seen[0][s] for s in stems], "clean": [seen[1][s] for s in stems]})

    counts = labelled.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3")
    strength = (F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))) * F.sqrt("toxic")
    return {r["stem"]: (r["toxic"], r["clean"]) for r in counts.orderBy(-strength, "stem").limit(size).collect()}


def toxicity_scorer(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lexicon_size: int = 2000) -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled documents; the result adds ``toxicity`` (0 to 1) to a table with ``text``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is ignored). At most ``sample_rows``
    labelled documents are used, chosen by a hash of their id; a label that is repeated counts again. Nothing but the text is read for
    a score; NULL text scores like empty text. If the labels hold one class only, or none, every
    score is the share of toxic labels (0 without labels).
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id", "toxic").limit(sample_rows).drop("order")
    labelled = write_once(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity")
    rows = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        share = float(set(rows) == {1})
        return lambda table: table.withColumn("toxicity", F.lit(share))
    lexicon, size = _learn_lexicon(labelled, lexicon_size), (rows[1], rows[0])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = [_Weights(lexicon, size, 0), _Weights(lexicon, size, 1)]
        for b in batches:
            found = [text_features(text, weights[toxic]) for text, toxic in zip(b["text"], b["toxic"])]
            yield pd.DataFrame({"fold": b["doc_id"] % 4, "toxic": b["toxic"].astype(float), "features": found})

    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = _Weights(lexicon, size, None)
        for texts in batches:
            yield pd.Series([text_features(text or "", weights) for text in texts])

    vector = array_to_vector("features").alias("features")
    seen = write_once(labelled.mapInPandas(train, "fold long, toxic double, features array<double>"), "toxicity")
    seen = seen.select("fold", "toxic", vector)
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=5, checkpointInterval=-1)
    apart = seen.where("fold = 0")
    fitted = trees.fit(seen.where("fold != 0") if apart.select("toxic").distinct().count() == 2 else seen)
    apart = apart if apart.select("toxic").distinct().count() == 2 else seen
    calibrated = IsotonicRegression(labelCol="toxic", featuresCol="probability", featureIndex=1, predictionCol="toxicity").fit(
        fitted.transform(apart).select("toxic", "probability"))
    measure = F.pandas_udf(features, "array<double>").asNondeterministic()

    def score(table: DataFrame) -> DataFrame:
        measured = table.select(F.struct("*").alias("row"), measure("text").alias("features"))
        scored = calibrated.transform(fitted.transform(measured.select("row", vector)))
        return scored.select("row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "toxicity")).alias("toxicity"))

    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by CRC-32, on which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, score: Callable[[DataFrame], DataFrame], limit: float = 0.5) -> DataFrame:
    """The documents that ``score`` rates below ``limit``, with all their columns."""
    rated = score(docs.select(F.struct("*").alias("document"), "text"))
    return rated.where(F.col("toxicity") < limit).select("document.*")
