"""Cutting a corpus into shards of equal size that keep similar documents together.

A k-d tree over document metadata: every part is split along its widest dimension at the
median by bytes, until the leaves have the wanted size. The median is found by counting bytes
in ranges of the split key and looking closer into the range that holds it, for all parts of a
level at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.tables import filled, number_within, small_table, write_once

RANGES = 128


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A column as a number: its value, or for text its first seven bytes in order; NULL comes first."""
    if isinstance(docs.schema[name].dataType, T.StringType):
        head = F.substring(F.encode(F.col(name), "UTF-8"), 1, 7)
        number = F.conv(F.rpad(F.hex(head), 14, "0"), 16, 10)
    else:
        number = F.col(name)
    return F.coalesce(number.cast("double"), F.lit(-1.0))


def _median_cuts(points: DataFrame, halves: dict[int, float]) -> dict[int, int]:
    """Per part, the key up to which its share ``halves`` of the bytes lies, to 1/2000 of the part or one key.

    ``points`` has ``part``, ``key`` and ``size``. One small row per part returns from each pass.
    """
    spark, cuts = points.sparkSession, {}
    first = points.groupBy("part").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    open_parts = {p: (low, high, 0, max(1, int(total * halves[p])), total) for p, low, high, total in first}
    while open_parts:
        spans = small_table(spark, [(p, low, (high - low) // RANGES + 1, low, high, before, goal)
                                    for p, (low, high, before, goal, _) in open_parts.items()],
                            "part int, _low long, _width long, _from long, _to long, _before long, _goal long")
        ranges = points.join(spans, "part").where("key between _from and _to").groupBy(
            "part", F.expr("(key - _low) div _width").alias("range"), "_before", "_goal",
        ).agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        in_order = Window.partitionBy("part").orderBy("range")
        upto = F.col("_before") + F.sum("size").over(in_order)
        found = ranges.withColumns({"upto": upto, "previous": F.lag("high").over(in_order)}).where(
            "upto >= _goal and upto - size < _goal").collect()
        for r in found:
            _, _, _, goal, total = open_parts.pop(r["part"])
            before = r["upto"] - r["size"]
            if r["low"] < r["high"] and r["size"] * 2000 > total:
                open_parts[r["part"]] = (r["low"], r["high"], before, goal, total)
            else:
                nearer = r["upto"] - goal <= goal - before
                cuts[r["part"]] = r["high"] if nearer else r["low"] - 1
    return cuts


def kd_shards(docs: DataFrame, dimensions: Sequence[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Assign every document to a shard.

    Give the number of ``shards`` or the ``target_bytes`` of each. A document's size is the
    UTF-8 length of its text plus one; NULL text has no bytes. ``dimensions`` are metadata
    columns, numbers or text. Documents with the same metadata are ordered by text, so copies
    stay together unless a cut must run through them; shard sizes therefore stay near equal even
    if one value or one text fills a third of the table.

    Output: one row per input row with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... within the shard).
    """
    text = filled()
    points = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[_coordinate(docs, c).alias(f"d{i}") for i, c in enumerate(dimensions)])
    points = write_once(points, "shards")
    axes = range(len(dimensions))
    extremes = [f(f"d{i}").alias(f"{f.__name__}{i}") for i in axes for f in (F.min, F.max)]
    whole = points.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"), *extremes).first()
    count = shards or max(1, -(-(whole["size"] or 0) // (target_bytes or 1)))

    # Split keys: 20 bits of the coordinate, then text and id to break ties.
    tie = F.shiftleft(F.shiftright("text_crc32", 11), 22) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 22))
    spread = [(whole[f"max{i}"] or 0.0) - (whole[f"min{i}"] or 0.0) for i in axes]
    keys = [F.shiftleft(((F.col(f"d{i}") - F.lit(whole[f"min{i}"])) / F.lit(spread[i] or 1.0) * ((1 << 20) - 1)).cast("long"), 43) + tie
            for i in axes]

    # A part is named by its first shard; `leaves` has how many shards it will become.
    points = points.withColumn("part", F.lit(0))
    leaves = {0: count} if whole["rows"] else {}
    while any(n > 1 for n in leaves.values()):
        widths = points.groupBy("part").agg(*extremes).collect()
        widest = {r["part"]: max(axes, key=lambda i: ((r[f"max{i}"] - r[f"min{i}"]) / (spread[i] or 1.0), -i), default=-1)
                  for r in widths if leaves[r["part"]] > 1}
        split = small_table(docs.sparkSession, list(widest.items()), "part int, _axis int")
        key = F.coalesce(*[F.when(F.col("_axis") == i, keys[i]) for i in axes], tie)
        moving = points.join(split, "part", "left").withColumn("key", F.when(F.col("_axis").isNotNull(), key)).drop("_axis")
        cuts = _median_cuts(moving.where("key is not null").select("part", "key", "size"),
                            {p: leaves[p] // 2 / leaves[p] for p in widest})
        second = small_table(docs.sparkSession, [(p, cut, p + leaves[p] // 2) for p, cut in cuts.items()], "part int, _cut long, _second int")
        points = moving.join(second, "part", "left").withColumn(
            "part", F.when(F.col("key") > F.col("_cut"), F.col("_second")).otherwise(F.col("part"))).drop("key", "_cut", "_second")
        leaves = {p: n for p, n in leaves.items() if n == 1 or p in cuts}  # the others have no rows
        for p in cuts:
            leaves[p + leaves[p] // 2] = leaves[p] - leaves[p] // 2
            leaves[p] //= 2
    return number_within(points.withColumnRenamed("part", "shard"), "shard", ["doc_id", "text_crc32"], whole["rows"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
