"""Ranked search against scoring every document, on made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from wattline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _want(docs, items, top):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    with_terms = [c for _, c in counts if c]
    n, total = len(with_terms), sum(sum(c.values()) for c in with_terms)
    df = Counter(t for c in with_terms for t in c)
    weight = {t: floor(1000 * log((2 * n + 2) / (2 * k + 1))) for t, k in df.items()}
    want = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            if score and i is not None:
                scores.append((-score, i))
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return want


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abÉé1", k=rnd.randint(1, 3))) for _ in range(120)] + ["only\u0085here"]

    def text(n):
        return "".join(rnd.choice(words) + rnd.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))

    docs = [text(rnd.randint(0, 40)) for _ in range(400)]
    docs = list(enumerate([None, "", " .,", "A", "a", *docs, docs[0], docs[0], text(5000)])) + [(None, "a A b")]
    items = [text(rnd.randint(1, 30)) for _ in range(12)]
    return docs, [(i, t) for i, t in enumerate([*items, "", "unheardof", "a", " ".join(words), None])]


@pytest.mark.parametrize("terms", [40, 100_000])
def test_best_documents(spark, tables, monkeypatch, terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", terms)
    monkeypatch.setattr(search, "BATCH", 50)
    docs, items = tables
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search.best_documents(table, asked, top=5).collect()
    assert {tuple(r) for r in got} == _want(docs, items, 5) and len(got) == len({(r[0], r[1]) for r in got})


def test_groups_that_cannot_reach_the_best_are_not_scored():
    found = search.Search([{1: 1, 2: 1}], np.array([0, 1000, 10]), 100, 100, top=1)
    code = np.array([1, 2], np.int32)
    one = np.ones(1, np.int32).tobytes()
    ids = np.arange(100)
    found.add(ids, np.ones(100, np.int64), [code[:1].tobytes()] + [code[1:].tobytes()] * 99, [one] * 100)
    assert found.best[0][1].tolist() == [0]


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.where("false"), items).count() == 0
    assert search.best_documents(docs, items.where("false")).count() == 0
