"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Every turn is kept (K), given another role (R) or deleted (D), and empty turns can
be inserted (I); the cheapest edits win, among equally cheap ones those whose letters come first.

A conversation is in one of four states: nothing yet, or after a system, user or assistant turn. The
edits are found by Hirschberg's divide and conquer. The costs of reaching each state by the middle
of the conversation and of going on from there meet at the best crossing, and both halves are solved
in the same way, so memory stays in proportion to the conversation.

Turns are numbered over the whole table along its order, and all joins go by these unique numbers.
Of a conversation only one letter a turn is brought together, so a single conversation may hold a
large part of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import write_once
from wattline.plans.numbering import number_rows
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

SPACE = r"[\x20\x09-\x0D]"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What a turn may follow, by its role's initial: the states that 0 (nothing), s, u and a stand for.
FOLLOWS = {"s": "0", "u": "0sa", "a": "u"}
STATES = "0sua"
_NEVER = 1 << 60


def _edits_of(turn: str) -> list[list[tuple[int, str]]]:
    """Cost and letters of the cheapest edits of one turn, inserts before it included, from state to state.

    ``turn`` is its role's initial, in upper case if the text is cut off; ``x`` must go; ``$`` is the end.
    """
    def step(state: int, initial: str) -> int | None:
        return STATES.index(initial) if STATES[state] in FOLLOWS.get(initial, "") else None

    table = [[(_NEVER, "")] * 4 for _ in STATES]
    for start in range(4):
        state, cost, letters = start, 0, ""
        for _ in range(3):
            ends = [(0, "", 3)] if turn == "$" and STATES[state] in "0a" else []
            if turn != "$":
                ends.append((3, "D", state))
                cut = turn.isupper()
                ends += [(cut, "K", step(state, turn.lower()))] if turn != "x" else []
                ends += [(2 + cut, "R", step(state, i)) for i in "ua" if turn != "x"]
            for more, letter, end in ends:
                if end is not None:
                    table[start][end] = min(table[start][end], (cost + more, letters + letter))
            state = next(e for e in (step(state, "u"), step(state, "a")) if e is not None)
            cost, letters = cost + 2, letters + "I"
    return table


EDITS = {turn: _edits_of(turn) for turn in "suaoxSUAO$"}


def _reach(turns: str, start: int) -> list[tuple[int, int]]:
    """For every state after ``turns``: the lowest cost, and where its first letters stand among those of the others."""
    now = [(0, 0) if s == start else (_NEVER, 0) for s in range(4)]
    for turn in turns:
        edits = EDITS[turn]
        best = [min((now[a][0] + edits[a][b][0], now[a][1], edits[a][b][1]) for a in range(4)) for b in range(4)]
        order = sorted(range(4), key=lambda b: best[b][1:])
        now = [(best[b][0], order.index(b)) for b in range(4)]
    return now


def _remain(turns: str, end: int) -> list[int]:
    """For every state before ``turns``: the lowest cost of reaching ``end``."""
    costs = [0 if s == end else _NEVER for s in range(4)]
    for turn in reversed(turns):
        edits = EDITS[turn]
        costs = [min(edits[a][b][0] + costs[b] for b in range(4)) for a in range(4)]
    return costs


def cheapest_edits(turns: str) -> tuple[int, tuple[str, ...]]:
    """Cost of the repair, and the letters of each of ``turns`` with those inserted before it; the last are of the end."""
    turns, cost, letters, open_parts = turns + "$", 0, [], []
    open_parts.append((0, len(turns), 0, 3))
    while open_parts:  # the later half waits while the earlier is solved
        low, high, start, end = open_parts.pop()
        if high - low == 1:
            more, found = EDITS[turns[low]][start][end]
            cost += more
            letters.append(found)
            continue
        middle = (low + high) // 2
        reach, remain = _reach(turns[low:middle], start), _remain(turns[middle:high], end)
        crossing = min(range(4), key=lambda s: (reach[s][0] + remain[s], reach[s][1]))
        open_parts += [(middle, high, crossing, end), (low, middle, start, crossing)]
    return cost, tuple(letters)


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of every conversation: the audit, and the turns that stay or are inserted, with their new roles."""
    for b in batches:
        rows = []
        solved = {turns: cheapest_edits(turns) for turns in set(b["turns"])}
        for turns in b["turns"]:
            cost, letters = solved[turns]
            after, stay = "0", []
            for i, edits in enumerate(letters):
                for edit in edits:
                    if edit != "D":
                        after = turns[i].lower() if edit == "K" else "a" if after == "u" else "u"
                        stay.append((i if edit != "I" else None, edit, ROLES[after]))
            rows.append((cost, "".join(letters), [{"at": at, "edit": edit, "role": role} for at, edit, role in stay]))
        yield b[["first"]].assign(**pd.DataFrame(rows, columns=["cost", "audit", "stay"], index=b.index))


def faults(turns: DataFrame, order: list[Column]) -> DataFrame:
    """Number the turns and name what is wrong with each.

    Adds ``at`` (its place in the table along ``order``, conversation by conversation), ``initial`` and
    ``fault``: ``blank``, ``duplicate`` (its role and text came before in the conversation), ``truncated``
    (does not end in ``.``, ``!`` or ``?``) or NULL.
    """
    # Equal turns are told apart at random, so that many of them can be spread over tasks.
    order = [F.col("conv_id"), *order, *map(F.col, ("role", "text", "_tie"))]
    numbered = number_rows(turns.withColumn("_tie", F.rand(1)), order, 0, "at")
    firsts = numbered.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("is_first").isNull(), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated")
    return write_once(numbered.join(firsts, "at", "left").select(
        *turns.columns, "at", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")), "conversations")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; two tables, by conversation and by turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken in the order
    of ``turn``, NULL first, then role and text; NULL roles and texts count as one space. A role is known by
    its initial. Keeping a turn is free, another role costs 2, deleting 3, inserting 2, and keeping
    a truncated text 1; blank turns and duplicates must go.

    The first table has per ``conv_id``: ``gaps`` (numbers missing between its first and last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours that no sound conversation has), ``cost`` and
    ``audit``, the edits' letters in order. The second has the repaired turns: ``conv_id``, ``place`` (its order within the
    conversation), ``edit``, ``role`` and ``text``. Rows without a ``conv_id`` are one conversation.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    judged = faults(filled, [F.col("turn").asc_nulls_first()])
    letter = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)

    # The neighbour's initial comes by number, so that no conversation has to be sorted in one task.
    before = judged.select((F.col("at") + 1).alias("at"), F.col("conv_id").alias("_conv"), F.col("initial").alias("_initial"))
    wrong = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("_initial").isNotNull() & ~F.concat("_initial", "initial").isin("su", "ua", "au")
    read = judged.join(before, "at", "left").select("conv_id", "turn", "at", "fault", letter.alias("letter"), wrong.alias("wrong"))
    gaps = F.max("turn") - F.min("turn") + 1
    distinct = read.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        (gaps - F.count(F.lit(1))).alias("gaps"))
    found = write_once(read.groupBy("conv_id").agg(
        F.min("at").alias("first"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("wrong").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda r: r["letter"]), "").alias("turns")),
        "conversations")
    plans = write_once(found.select("first", "turns").mapInPandas(
        _plan, "first long, cost long, audit string, stay array<struct<at: long, edit: string, role: string>>"), "conversations")

    by_conversation = found.join(plans.drop("stay"), "first").join(
        distinct.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    staying = found.select("conv_id", "first").join(plans, "first").select("conv_id", "first", F.posexplode("stay").alias("place", "stay")).select(
        "conv_id", "place", (F.col("first") + F.col("stay.at")).alias("at"), "stay.edit", "stay.role")
    texts = judged.select("at", F.col("role").alias("_role"), "text")
    role = F.when(F.col("edit") == "K", F.col("_role")).otherwise(F.col("role"))
    by_turn = staying.join(texts, "at", "left").select("conv_id", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return by_conversation, by_turn


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's repaired ``role:text`` lines, joined by newlines: ``conv_id``, ``sha256``.

    The sorted turns stream through, so a conversation is never held as a whole.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for b in batches:
            done = []
            for conv, place, line in zip(b["conv_id"].astype("Int64"), b["place"], b["line"]):
                if place == 0:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if digest is not None:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(hashed, "conv_id long, sha256 string")
