"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import GroupedData

from wattline.llm import (
    embeddings, exact_copies, hosts, mixing, packing, queries, repeated_bytes, repeated_words, repeats, shards, simhash,
    toxicity)
from wattline.llm.components import component_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The extra columns carry names that operators could use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, _row long, shard int, features string"


def _words(rnd, n):
    return " ".join("".join(rnd.choices("abcdeé", k=rnd.randint(1, 4))) for _ in range(n))


def _texts():
    rnd = random.Random(3)
    passage, long = _words(rnd, 90), _words(rnd, 9000)
    texts = [None, "", " \t\n", "x", "ÀB c", "a b", "ab", "a b", "a " * 300, long, long + " end"]
    for _ in range(40):
        own = _words(rnd, rnd.randint(1, 200))
        texts += [own] + rnd.choice([[], [own], [own.replace(" ", "\n", 1)], [own[:50] + " " + passage + " " + own[50:]]])
    return texts + [passage[7:] + " tail"] * 3 + ["same words here"] * 30


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None, [None, "b", "é", "a", "hot", "hot", "hot"][i % 7], None if t is None else len(t), 1, 2, 3, "f")
            for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rnd = random.Random(1)
    links = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7)]
    got = component_of(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    want = _components({n for link in links for n in link}, links)
    named = {n for a, b in links if a != b for n in (a, b)}
    assert sorted(map(tuple, got)) == sorted((n, want[n]) for n in named)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_copies.copy_groups(docs, support=0.1).collect()} == want
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_near_fingerprints(docs, rows):
    prints = {i: simhash.fingerprint(t or "", 4) for i, t, *_ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _components(prints, linked)
    got = simhash.near_fingerprints(simhash.fingerprints(docs)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints


def test_fingerprints_at_the_distance(spark):
    rnd = random.Random(5)
    base = [rnd.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rnd.sample(range(64), k)) for b in base for k in (3, 4, 5)]
    prints = dict(enumerate(base + near))
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "doc_id long, fingerprint long")
    got = simhash.near_fingerprints(table).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(prints, linked)


@pytest.mark.parametrize("distance", [1, 3])
def test_fingerprints_at_an_odd_distance(spark, distance):
    rnd = random.Random(6)
    base = [rnd.getrandbits(64) for _ in range(30)]
    near = [b ^ sum(1 << i for i in rnd.sample(range(8), k)) for b in base for k in (1, 2, 3, 4)]
    prints = dict(enumerate(dict.fromkeys([0, 1, 2, 3, *base, *near])))
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "doc_id long, fingerprint long")
    got = simhash.near_fingerprints(table, distance).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(prints, linked)


def _covered(sequence, seen, length):
    covered = set()
    for i in range(len(sequence) - length + 1):
        if seen[tuple(sequence[i : i + length])] > 1:
            covered.update(range(i, i + length))
    return covered


@pytest.mark.parametrize("length", [12, 35])
def test_repeated_words(docs, rows, length):
    texts = {i: WORD.findall(t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[i : i + length]) for w in texts.values() for i in range(len(w) - length + 1))
    want = set()
    for i, words in texts.items():
        gone = _covered(words, seen, length)
        want.add((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    assert {tuple(r) for r in repeated_words.without_repeated_passages(docs, length).collect()} == want


def test_repeated_bytes(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows if len(t or "") < 5000}
    seen = Counter(tuple(b[i : i + 60]) for b in texts.values() for i in range(len(b) - 59))
    got = repeated_bytes.without_repeated_strings(docs.where("length(text) < 5000 or text is null"), 60).collect()
    assert len(got) == len(texts)
    for r in got:
        gone = _covered(texts[r["doc_id"]], seen, 60)
        runs = sum(k - 1 not in gone for k in gone)
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(texts[r["doc_id"]]) if k not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(texts[r["doc_id"]]), len(gone), runs)


def test_a_common_passage_is_not_gathered_in_one_group(spark, monkeypatch):
    rnd = random.Random(9)
    passage = _words(rnd, 30)
    texts = [f"{_words(rnd, 20)} {passage} {_words(rnd, 20)}" for _ in range(600)]
    apply = GroupedData.applyInPandas

    def apply_to_small_groups(self, function, schema):
        def checked(group):
            assert len(group) < 300
            return function(group)

        return apply(self, checked, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", apply_to_small_groups)
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 500)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(tuple(w[i : i + 12]) for w in map(str.split, texts) for i in range(len(w) - 11))
    want = {i: len(_covered(t.split(), seen, 12)) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_removed"] for r in repeated_words.without_repeated_passages(table, 12).collect()} == want


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(packing.token_pieces(docs, *queries.tokenizer_files(), capacity=512), 512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(by_doc[i], key=lambda p: p["piece"])
        assert np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist() == ids
        assert all(p["length"] == 512 for p in parts[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= -(-sum(p["length"] for p in pieces) // 512) + 1


def test_words_encode_like_whole_texts():
    encoder = packing.Encoder(*queries.tokenizer_files())
    rnd = random.Random(2)
    for _ in range(3000):
        text = "".join(rnd.choices([" ", "  ", "\n", " ", "a", "é", "don't", "7", "!", "\t"], k=rnd.randint(0, 9)))
        assert encoder.encode(text) == encoder._ids(text), repr(text)


def test_added_tokens_are_tokens_by_themselves():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.Encoder(*queries.tokenizer_files())
    for text in ("<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "x <|endoftext|>\n"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_source_mix(docs, rows):
    got = mixing.mix_sources(docs, block=4).collect()
    again = mixing.mix_sources(docs.repartition(5), block=4).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 8
    mixed = mixing.mixed_documents(docs, block=4)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in got)


def test_a_rare_source_of_short_documents_reaches_its_target(spark):
    rows = [(i, "a b c" if i % 100 == 0 else "word " * 30, "rare" if i % 100 == 0 else "common") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r for r in mixing.mix_sources(table, shard_rows=100).collect() if r["source"] == "rare"]
    assert got[0]["target"] == 360 and abs(sum(r["taken"] for r in got) - 360) <= 64


def test_the_mix_keeps_rows_with_null_or_repeated_ids(spark):
    rows = [(None, "a b c"), (None, "d e"), (7, "f"), (7, "g h i j"), (7, "f"), (8, "k l")]
    table = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    got = mixing.mixed_documents(table, block=1).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))


def test_shares_above_the_limit_go_to_the_others():
    assert mixing.capped_shares([10, 100, 0], [8, 1, 1], 110, 3) == [30, 80, 0]
    assert mixing.capped_shares([], [], 0, 3) == []


def test_shards(docs, rows):
    got = shards.kd_shards(docs, ["source", "lang", "n_chars"], shards=5).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:30] + 0.03 * rng.standard_normal((30, 16)), base[:5], 2 * base[5:8]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = _components(range(len(rows) + len(odd)), zip(*map(np.ndarray.tolist, np.nonzero(near))))
    got = embeddings.near_vectors(table, recall=0.99999, block=7).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate([*near.sum(axis=1).tolist(), *[0] * len(odd)]))


def test_pages(spark):
    link = '<a href="{}">x</a>'.format
    rows = [(1, "http://A.good.org/fr/1?q", link("/in") + link("http://friend.com/")), (2, "https://friend.com/x", link("/in")),
            (3, "http://bad.net/x", None), (4, "http://fan.com/", link("//BAD.net/y") * 9), (5, None, link("mailto:a@b")),
            (6, "no host", ""), (7, "http://good.org/de/", ""), (8, "http://net/", "")]
    got = {r["page_id"]: r for r in hosts.judge_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), queries.URL_RULES).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == ("a.good.org", "/fr/1", "org/fr/", "allow")
    assert [got[i]["rule"] for i in (3, 5, 6, 7, 8)] == ["net/", None, None, None, "net/"]
    assert [got[i]["verdict"] for i in range(1, 9)] == ["allow", "allow", "block", "block", "allow", "allow", "allow", "block"]
    assert got[2]["trust"] > 0 and (got[5]["host"], got[6]["path"]) == ("", "")


@pytest.mark.parametrize("linkers", [1, 2, 12])
def test_every_host_that_links_to_a_blocked_one_is_blocked(spark, linkers):
    link = '<a href="{}">x</a>'.format
    rows = [(0, "http://bad.net/", link("/more") * 9 * linkers + link("http://known.com/")), (1, "http://known.com/", "")]
    rows += [(i + 2, f"http://fan{i}.com/", link("/own") * 5 + link("http://bad.net/")) for i in range(linkers)]
    got = hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), queries.URL_RULES).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {i: "allow" if i == 1 else "block" for i in range(linkers + 2)}


def test_long_runs_of_letters_are_read_once():
    started = time.process_time()
    for run in ("a" * 1_000_000, "é1" * 500_000, "1" * 1_000_000, "a" + "1" * 1_000_000):
        toxicity.text_features(run, defaultdict(float))
    assert time.process_time() - started < 8
    slow, rnd = re.compile(r"[^\W\d_]+[\d@$!*]+[^\W\d_]+"), random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choices("ab1@_ é", k=12))
        assert slow.findall(text) == toxicity._OBFUSCATED.findall(text)


def test_no_text_is_lost_with_a_repeated_id(spark):
    long = "one two three four five six seven"
    rows = [(3, long), (7, long), (7, "a text of its own"), (7, "a text of its own"), (None, long), (None, "and another"), (8, "")]
    schema = "doc_id long, text string, source string, _cut int, _copies int, _id int, _version int, version int, row int"
    table = spark.createDataFrame([(*r, "s", 1, 2, 3, 4, 5, 6) for r in rows], schema)
    for stage in (exact_copies.without_copies, simhash.without_near_copies, lambda t: mixing.mixed_documents(t, block=1)):
        kept = stage(table)
        assert kept.columns == table.columns
        texts = Counter((r["doc_id"], r["text"]) for r in kept.collect())
        assert {text for _, text in texts} >= {long, "a text of its own", "and another"}
        assert ((7, long) in texts) == (stage.__name__ == "<lambda>")


def test_late_insults_count_as_addressed_to_the_reader():
    text = "fool a b c d e " * 1000 + "You, fool " * 1000  # a made-up text
    assert toxicity.text_features(text, defaultdict(float, fool=1.0))[5] == 0.5


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(8)
    insults = ["grumblefex", "snarkwoggle", "drabnotch"]  # made-up insults
    rows, labels = [], []
    for i in range(600):
        words, toxic = _words(rnd, rnd.randint(30, 90)).split(), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(insults) + rnd.choice(["", "s", "ed"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (600, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(docs, labels.where("doc_id < 400"))
    got = {r["doc_id"]: r["toxicity"] for r in score(docs).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) >= 194
    assert toxicity.without_toxic(docs, score).columns == docs.columns


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for empty in (
        exact_copies.copy_groups(none), simhash.near_fingerprints(simhash.fingerprints(none)), mixing.mix_sources(none),
        shards.kd_shards(none, ["source"], shards=8), packing.pack(packing.token_pieces(none, *queries.tokenizer_files())),
        repeated_words.without_repeated_passages(none), repeated_bytes.without_repeated_strings(none),
        embeddings.near_vectors(vectors), hosts.judge_pages(pages, queries.URL_RULES), toxicity.toxicity_scorer(none, labels)(none),
    ):
        assert empty.count() == 0
