"""Finding every stretch of text that occurs more than once in a corpus.

A text is a sequence of units (words or bytes); a window is a fixed number of consecutive
units of one document. The job finds all windows whose content also starts anywhere else.

Comparing all windows would mean a row for every unit of the corpus. Instead each window is
represented by its anchor: the run of a few units with the smallest hash inside it. Equal
windows have equal anchors at equal places, and neighbouring windows mostly share theirs, so
a document is a short list of spans, each holding the windows of one anchor.

1. Spans with equal content repeat whole, and so do all their windows.
2. Windows can otherwise only repeat where one anchor has spans of different content: around
   the ends of shared passages. Only there is every window hashed, once for each distinct span.
3. All windows of a span contain its anchor, so those that repeat cover one interval.

Only hashes, positions and counts are shuffled by content, and equal spans are aggregated before the
shuffle. Window hashes travel packed: a block of spans lists its different hashes by hash bucket, and
each bucket answers every block with those that occur elsewhere too. A passage that stands in many
surroundings is thus listed once a block, and no task's memory grows with the number of its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.packed import pack, unpack
from wattline.llm.tables import drop_written, filled, write_once
from wattline.plans.shipping import ship_by_value

ship_by_value(__name__)

Units = Callable[[list[str]], Iterator[np.ndarray]]
# Units that are hashed at a time; a longer text is worked through in overlapping parts.
CHUNK = 1 << 20
# Windows whose hashes are compared in one bucket, on average.
GROUP_WINDOWS = 4_000_000
_PRINTS = {"block": "long", "id": "long", "version": "long", "start": "int", "copies": "long", "prints": "binary"}
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    if (base, count) not in _POWERS:
        if len(_POWERS) > 2:  # those of one unusually long text
            _POWERS.clear()
        factors = np.full(count + 1, base, np.uint64)
        factors[0] = 1
        _POWERS[base, count] = np.cumprod(factors)
    return _POWERS[base, count]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit units."""

    def __init__(self, units: np.ndarray) -> None:
        size = max(2 * CHUNK, len(units))
        self._back = _powers(pow(_BASE, -1, 1 << 64), size)
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(_BASE, size)[: len(units)], out=self._sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mix((self._sums[start + length] - self._sums[start]) * self._back[start])


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def find_spans(units: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of every span.

    ``units`` holds documents one after another, ``ends`` the end of the document at each unit.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    run = max(1, length // 5)
    if len(units) < length:
        return none
    hashes = Hashes(units)
    runs = hashes.of(np.arange(len(units) - run + 1), run)
    places = np.arange(len(runs), dtype=np.uint64)
    anchors = (_window_minima(runs & ~_PLACE | places, length - run + 1) & _PLACE).astype(np.int64)
    windows = np.flatnonzero(np.arange(len(anchors)) + length <= ends[: len(anchors)])
    if not len(windows):
        return none
    anchors = anchors[windows]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(windows) != 1)]))
    count = np.diff(np.append(first, len(windows)))
    start, anchor = windows[first], anchors[first]
    shape = ((anchor - start) * np.int64(1 << 32) + count).astype(np.uint64)
    return runs[anchor], _mix(hashes.of(start, count - 1 + length) ^ _mix(shape)), start, count


def _parts(texts: list[str], units: Units, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Units of several texts at a time: units, end of the text at each, and per unit its text and place there."""
    held, size = [], 0

    def joined():
        sizes = [len(u) for _, _, u in held]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        which = np.repeat(np.arange(len(held)), sizes)
        text = np.array([i for i, _, _ in held])
        shift = np.array([at for _, at, _ in held]) - starts
        return np.concatenate([u for _, _, u in held]), ends[which], text[which], shift[which]

    for i, sequence in enumerate(units(texts)):
        for at in range(0, max(1, len(sequence) - length + 1), CHUNK):
            part = sequence[at : at + CHUNK + length - 1]
            if len(part) < length:
                continue
            if held and size + len(part) > CHUNK:
                yield joined()
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield joined()


def _unpacked(packed: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of several rows one after another, and the row of each."""
    packed = list(packed)
    return np.frombuffer(b"".join(packed), np.uint64), np.repeat(np.arange(len(packed)), [len(p) // 8 for p in packed])


def _hashes_by_bucket(buckets: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each block's different window hashes: those of one window (``once``) and of several (``again``).

    ``unseen`` are those of ``again`` whose repetition the block's spans without copies do not show.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for block, spans in batch.groupby("block"):
                keys, row = _unpacked(spans["prints"])
                keys, which = np.unique(keys, return_inverse=True)
                copies = spans["copies"].to_numpy(np.int64)[row]
                several = np.bincount(which, copies, len(keys)) > 1
                unseen = several & (np.bincount(which, copies == 1, len(keys)) == 1)
                bucket = _mix(keys) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                for name, own in zip(found.tolist(), np.split(order, first[1:])):
                    rows.append((block, name, *(pack(keys[own[part[own]]]) for part in (~several, several, unseen))))
            yield pd.DataFrame(rows, columns=["block", "bucket", "once", "again", "unseen"])

    return listed


def _repeated_hashes(group: pd.DataFrame) -> pd.DataFrame:
    """Of each block's hashes in one bucket, those that other blocks or copies of its spans have too."""
    once, again = unpack(group["once"]), unpack(group["again"])
    row = np.repeat(np.arange(len(group)), group["once"].map(len) // 8)
    _, which = np.unique(np.concatenate([once, again]), return_inverse=True)
    count = np.bincount(which)
    count[which[len(once) :]] += 1
    repeated = count[which[: len(once)]] > 1
    ends = np.cumsum(np.bincount(row[repeated], minlength=len(group)))[:-1]
    return pd.DataFrame({"block": group["block"], "repeated": [*map(pack, np.split(once[repeated], ends))], "unseen": group["unseen"]})


def _repeated_parts(length: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The interval that the repeated windows of each span of a block cover."""

    def parts(spans: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        keys, row = _unpacked(spans["prints"])
        _, which = np.unique(keys, return_inverse=True)
        again = np.flatnonzero((np.bincount(which)[which] > 1) | np.isin(keys, unpack([*answers["repeated"], *answers["unseen"]]).view(np.uint64)))
        offset = again - np.searchsorted(row, row[again])
        found = pd.DataFrame({"row": row[again], "offset": offset}).groupby("row")["offset"].agg(["min", "max"])
        own = spans.iloc[found.index][["id", "version", "start"]].reset_index(drop=True)
        return pd.DataFrame({
            "id": own["id"], "version": own["version"], "start": own["start"] + found["min"].to_numpy(),
            "end": own["start"] + found["max"].to_numpy() + length})

    return parts


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def repeated_intervals(docs: DataFrame, units: Units, length: int) -> DataFrame:
    """Stretches of units that a repeated window covers.

    ``docs`` has ``id``, ``version`` (longs that name a row) and ``text``. ``units`` turns texts
    into sequences of 64-bit numbers. Output: ``id``, ``version`` and ``removed``, an array of
    (start, end) in units that may overlap, for each row that has any.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for numbers, ends, text, place in _parts(batch["text"].to_list(), units, length):
                anchor, content, start, count = find_spans(numbers, ends, length)
                yield pd.DataFrame({
                    "id": ids[text[start]], "version": versions[text[start]], "anchor": _signed(anchor),
                    "content": _signed(content), "start": start + place[start], "windows": count})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, held = [], 0
            for row, numbers in zip(batch.itertuples(), units(batch["text"].to_list())):
                wanted = sorted((w["start"], w["windows"], w["anchor"], w["copies"]) for w in row.spans)
                while wanted:
                    base = wanted[0][0]
                    near = [w for w in wanted if w[0] + w[1] - base <= CHUNK]
                    wanted = wanted[len(near) :]
                    hashes = Hashes(numbers[base : near[-1][0] + near[-1][1] + length])
                    for start, count, anchor, copies in near:
                        prints = hashes.of(np.arange(count) + (start - base), length)
                        prints = _mix(prints ^ _mix(np.array([anchor]).view(np.uint64)))
                        rows.append((block, row.id, row.version, start, copies, prints.tobytes()))
                        held += count
                    if held > CHUNK:
                        yield pd.DataFrame(rows, columns=list(_PRINTS))
                        rows, held, block = [], 0, block + 1
            yield pd.DataFrame(rows, columns=list(_PRINTS))
            block += 1

    found = write_once(docs.mapInPandas(
        spans, "id long, version long, anchor long, content long, start int, windows int"), "spans")
    # Written first, so that the join can split an anchor that many texts share.
    repeated = write_once(found.groupBy("anchor").count().where("count > 1").select("anchor"), "spans")
    every, found = found, write_once(found.join(repeated, "anchor", "left_semi"), "spans")
    drop_written(every, repeated)
    one = [F.first(c).alias(c) for c in ("id", "version", "start", "windows")]
    shared = write_once(found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), *one), "spans")
    varied = write_once(shared.groupBy("anchor").count().where("count > 1").select("anchor"), "spans")

    whole = found.join(shared.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "id", "version", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    open_spans = write_once(shared.join(varied, "anchor", "left_semi"), "spans")
    buckets = (open_spans.agg(F.sum("windows")).first()[0] or 0) // GROUP_WINDOWS + 1
    wanted = open_spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "windows", "anchor", "copies")).alias("spans"))
    hashed = write_once(docs.join(wanted, ["id", "version"]).mapInPandas(windows, ", ".join(f"{c} {t}" for c, t in _PRINTS.items())), "spans")
    drop_written(varied, open_spans)
    listed = hashed.mapInPandas(_hashes_by_bucket(buckets), "block long, bucket long, once binary, again binary, unseen binary")
    answers = listed.groupBy("bucket").applyInPandas(_repeated_hashes, "block long, repeated binary, unseen binary")
    # Spans with copies are whole already.
    edges = hashed.where("copies = 1").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _repeated_parts(length), "id long, version long, start int, end int")
    return whole.union(edges).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("removed"))


def covered(intervals: list) -> list[tuple[int, int]]:
    """The union of intervals as maximal runs in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((i["start"], i["end"]) for i in intervals):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def named_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL read as empty) and the two numbers that name the row.

    Rows that repeat an id with another text differ in ``version``; rows that repeat both are alike.
    """
    text = filled()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("version"))
