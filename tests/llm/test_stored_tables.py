"""The corpus queries on small stored tables of made-up texts, each against a plain version of what it returns."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from wattline.llm import hosts, mixing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rnd = random.Random(11)
    passage = " ".join("".join(rnd.choices("abcde", k=12)) for _ in range(45))
    texts = [None, "", " \n", "One two", "one two", "one  two"]
    for i in range(230):
        own = " ".join("".join(rnd.choices("fghijklm", k=rnd.randint(1, 7))) for _ in range(rnd.randint(60, 90)))
        texts.append(f"{own} {passage} {i}" if i % 23 == 0 else own)
    return texts + texts[40:44]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "hot" if i % 3 else f"s{i % 5}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    return folder


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def _without_repeats(items, length):
    """Per document what is left, and the places removed: every window of ``length`` that starts more than once."""
    seen = Counter(tuple(row[i:i + length]) for row in items.values() for i in range(len(row) - length + 1))
    kept = {}
    for key, row in items.items():
        gone = np.zeros(len(row), bool)
        for i in range(len(row) - length + 1):
            if seen[tuple(row[i:i + length])] > 1:
                gone[i:i + length] = True
        kept[key] = ([x for x, out in zip(row, gone) if not out], gone)
    return kept


def test_word_passages(spark, tables, texts):
    want = _without_repeats({i: WORD.findall(t or "") for i, t in texts.items()}, 35)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.word_passages(spark, tables).collect()}
    assert got == {i: (len(gone), gone.sum(), _sha(" ".join(left).encode())) for i, (left, gone) in want.items()}
    assert sum(removed > 0 for _, removed, _ in got.values()) >= 18


def test_byte_strings(spark, tables, texts):
    want = _without_repeats({i: (t or "").encode() for i, t in texts.items()}, 400)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in queries.byte_strings(spark, tables).collect()}
    assert got == {i: (len(gone), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), _sha(bytes(left)))
                   for i, (left, gone) in want.items()}


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_documents(spark, tables, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id until nothing changes
        after = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if after == group:
            break
        group = after
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_documents(spark, tables).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_exact_documents(spark, tables, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(WORD.findall(t or ""))].append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in queries.exact_documents(spark, tables).collect()}
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, _sha(text.encode())) for i in ids}
    assert got == want


def test_shards_have_near_equal_bytes(spark, tables, texts):
    rows = queries.metadata_shards(spark, tables).collect()
    bytes_of = Counter()
    for r in rows:
        assert r["law"] == "bytes" and r["grown_shard"] is None and r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        bytes_of[r["shard"]] += r["size"]
    longest = max(r["size"] for r in rows)
    assert len(rows) == len(texts) and set(bytes_of) == set(range(8))
    assert max(bytes_of.values()) - min(bytes_of.values()) <= 2 * longest


def test_held_out_documents_and_their_word_counts(spark, tables, texts):
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in queries.text_probabilities(spark, tables).collect():
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[r["doc_id"]], len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0


def test_blocks_go_to_the_highest_quotient_one_by_one():
    rnd = random.Random(5)
    for _ in range(300):
        n = rnd.randint(1, 7)
        targets = np.array([rnd.choice([0.5, 3.0, 10.0, rnd.uniform(0, 500)]) for _ in range(n)])
        limits = np.array([rnd.randint(0, 40) for _ in range(n)])
        seats, held = rnd.randint(0, 80), np.zeros(n, int)
        for _ in range(min(seats, limits.sum())):
            held[np.argmax(np.where(held < limits, targets / (2 * held + 1), -1))] += 1
        assert mixing.block_quotas(targets, limits, seats).tolist() == held.tolist()


def test_host_scores_solve_the_surfers_equation(spark):
    """Trust and distrust on a random graph of hosts, against the solution of the linear equations."""
    rnd = random.Random(2)
    names = [f"h{i}.com" for i in range(9)] + ["bad.net", "worse.net", "good.org"]
    links = np.zeros((len(names), len(names)))
    rows = []
    for i, name in enumerate(names):
        targets = rnd.choices(range(len(names)), k=rnd.randint(1, 6))
        np.add.at(links[i], [t for t in targets if t != i], 1)
        rows.append((i, f"http://{name}/fr/", "".join(f'<a href="http://{names[t]}/">x</a>' for t in targets)))
    blocked, allowed = (np.array([float(n.endswith(end)) for n in names]) for end in (".net", ".org"))

    def solve(own, edges):
        share = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(np.eye(len(own)) - 0.85 * (1 - blocked - allowed)[:, None] * share, own)

    distrust, trust = solve(blocked, links), solve(allowed, links.T)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in hosts.judge_pages(pages, queries.URL_RULES).collect():
        i = r["page_id"]
        assert (r["distrust"], r["trust"]) == pytest.approx((distrust[i], trust[i]), abs=0.01)
        by_host = "block" if distrust[i] - trust[i] > 0.5 else "allow"
        assert r["verdict"] == (queries.URL_RULES[r["rule"]] if r["rule"] else by_host)
