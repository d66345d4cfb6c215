"""Byte-model scores against a plain dictionary version, on made-up texts."""

import random
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import compression, packed

ORDER = 3


def _tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def _bytes(text):
    return b"\n" * ORDER + b" ".join(_tokens(text)[:-1]) + b"\n"


def _probability(seen, context, byte):
    """One byte after a context, by walking from the longest known context to the shortest."""
    ruled_out, probability = set(), 1.0
    for k in range(ORDER, -1, -1):
        counts = {b: n for b, n in seen[context[len(context) - k :]].items() if b not in ruled_out}
        total = sum(counts.values())
        if byte in counts:
            return probability * (2 * counts[byte] - 1) / (2 * total)
        if counts:
            probability *= len(counts) / (2 * total)
            ruled_out |= set(counts)
    return probability / (256 - len(ruled_out))


def _learn(texts):
    seen = defaultdict(Counter)
    for data in map(_bytes, texts):
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                seen[data[i - k : i]][data[i]] += 1
    return seen


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choices("abcdé", k=rnd.randint(1, 3))) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    return [None, "", " \t", "ÀB c", "A b\nC", "a " * 3000, *texts, texts[0], "zzz \U0001f600"]


def test_text_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(compression, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(compression, "CHUNK", 700)
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "a b", "x", 1.0)], "doc_id long, text string, code string, score double")
    learned = [t for i, t in enumerate(texts) if i % 3]
    seen, known = _learn(learned), Counter(w for t in learned for w in _tokens(t))
    total = sum(known.values())
    got = compression.text_scores(docs, F.col("doc_id") % 3 != 0, ORDER).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        text = "a b" if r["doc_id"] is None else texts[r["doc_id"]]
        tokens, data = _tokens(text), _bytes(text)
        score = sum(log10(_probability(seen, data[i - ORDER : i], data[i])) for i in range(ORDER, len(data)))
        base = sum(log10((known[w] + 1) / (total + len(known) + 1)) for w in tokens)
        assert isclose(r["score"], score, rel_tol=1e-6) and isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in known for w in tokens), total)


def test_probabilities_add_up():
    seen = _learn(["abra cadabra", "abba"])
    for context in (b"abr", b"zzz", b"\n\n\n", b"zab"):
        assert 0.99 < sum(_probability(seen, context, b) for b in range(256)) <= 1.0 + 1e-9


def test_nothing_learned_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in compression.text_scores(docs, F.lit(False)).collect()}
    assert isclose(got[1]["score"], -3 * log10(256), rel_tol=1e-6) and isclose(got[2]["score"], -log10(256), rel_tol=1e-6) and got[1]["n_known"] == 0
    assert compression.text_scores(docs.where("false"), F.lit(True)).count() == 0


def test_values_are_found_where_codes_collide():
    codes = np.append(np.arange(-50, 3000) * 977, [2**63 - 1, -(2**63)])
    values = compression.Values(codes, codes / 7)
    asked = np.random.default_rng(1).permutation(np.tile(codes, 2))
    assert (values.of(asked) == asked / 7).all()


def test_packed_numbers():
    rng = np.random.default_rng(2)
    rows = [np.sort(rng.integers(-(2**63), 2**63 - 1, n)) for n in (0, 1, 500)] + [np.array([-(2**63), 0, 2**63 - 1])]
    assert (packed.unpack(map(packed.pack, rows)) == np.concatenate(rows)).all() and not len(packed.unpack([]))
