"""Deterministic consecutive numbering of rows without a single-task window.

A global ``row_number()`` moves every row to one task. Here the rows are range-partitioned
along the ordering, so many rows at one moment still spread over several tasks, and placed
within their range; a table of one row per range then gives each range's offset. The result
is the same as a global ``row_number()`` over the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import new_run_dir
from wattline.sources.stores import write_table

# monotonically_increasing_id keeps the partition above this bit and the row's place below it.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], start: int, out: str) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... along ``order``, which should identify a row.

    The placed rows are written to the shared folder before they are numbered, so that a range
    recomputed after a lost executor cannot shift the numbers of another.
    """
    spark = df.sparkSession
    # Without a fixed count, neighbouring ranges are merged when the rows are few.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id())
    placed = write_table(placed, new_run_dir(spark, "numbered_rows"))
    part = F.shiftright("_at", PLACE_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_k"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # At most one row per range, so its size is bounded by a setting.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.lit(start) + F.col("_off") + place + 1).select(*df.columns, out)
