"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

from wattline.llm import conversations

SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """(cost, audit) by trying every edit at every turn; ``turns`` as letters."""

    @lru_cache(None)
    def best(at, after, inserted):
        found = [(0, "")] if at == len(turns) and after in ("", "a") else []
        if inserted < 3:
            i = "a" if after == "u" else "u"
            cost, audit = best(at, i, inserted + 1)
            found.append((cost + 2, "I" + audit))
        if at < len(turns):
            turn, cut = turns[at].lower(), turns[at].isupper()
            edits = [(3, "D", after)]
            if turn != "x":
                edits += [(cut, "K", turn)] if turn in SOUND[after] else []
                edits.append((2 + cut, "R", "a" if after == "u" else "u"))
            for more, letter, then in edits:
                cost, audit = best(at + 1, then, 0)
                found.append((cost + more, letter + audit))
        return min(found, default=(1 << 40, ""))

    return best(0, "", 0)


def test_every_short_conversation():
    for n in range(5):
        for turns in itertools.product("suaoxSUA", repeat=n):
            cost, letters = conversations.cheapest_edits("".join(turns))
            assert (cost, "".join(letters)) == _cheapest("".join(turns))


def test_long_conversations():
    rnd = random.Random(3)
    for _ in range(200):
        turns = "".join(rnd.choices("suaoxSUAO", k=rnd.randint(5, 90)))
        cost, letters = conversations.cheapest_edits(turns)
        assert (cost, "".join(letters)) == _cheapest(turns)


def test_repair(spark):
    hot = [(9, t, "ua"[t % 2], f"turn {t}.") for t in range(3000)]  # one conversation holds most of the table
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "I was cut"),
        (2, None, "assistant", "Late."), (2, 0, None, "No role."), (2, 1, "user", None), (3, 0, "user", ""), (None, 5, "user", "Alone."), *hot]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string")
    found, turns = conversations.repair(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert got[1] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert got[2] == (0, 1, 0, 0, 2, *_cheapest("aox"))
    assert got[3] == (0, 1, 0, 0, 0, 3, "D")
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert got[9][:5] == (0, 0, 0, 0, 0) and got[9][6] == "K" * 3000
    text = {}
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        text.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert text[1] == ["system:Be kind.", "user:Hello?", "assistant:I was cut"] and text[None] == ["user:Alone.", "assistant:"]
    assert 3 not in text
    want = {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in text.items()}
    assert {r["conv_id"]: r["sha256"] for r in conversations.digests(turns).collect()} == want


def test_truncation_looks_at_the_last_visible_character(spark):
    texts = ["a.", "a. \n", "a.b", "a. ", "a\n.\n", "?!x "]
    table = spark.createDataFrame([(i, 0, "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r["truncated"] for r in conversations.repair(table)[0].collect()}
    assert got == {i: int(re.sub(r"[\x20\x09-\x0D]", "", t)[-1] not in ".!?") for i, t in enumerate(texts)}


def test_no_conversations(spark):
    found, turns = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == turns.count() == conversations.digests(turns).count() == 0
