"""Per-key sequential windows that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; one asset
sending a tenth (or a third) of all readings would then run in a single task. The
helpers here partition by ``(key, bucket)`` instead, where ``bucket`` is a coarse,
order-preserving slice of the ordering (an hour of ``ts``, a range of ``seq``). Every
key is sliced the same way, whatever its size, and building the plan starts no job.
Rows at the start or end of a bucket receive their missing neighbours from a small
"halo" table built from the few edge rows of each bucket, so the result equals the
unbucketed window exactly.

Shuffles: the input is exchanged on ``(key, bucket)`` before anything sorts it, so a task
sorts a few slices and never all that it scans; the halo side is tiny (at most ``n`` rows
per bucket) and is joined back on the same keys, so the large side keeps its partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Order-preserving bucket of a timestamp: whole ``seconds``-wide slices."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def range_bucket(seq: Column, width: int) -> Column:
    """Order-preserving bucket of an increasing number."""
    return F.floor(seq / F.lit(width)).cast("long")


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    payload: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``prior_rows`` and/or ``next_rows`` arrays of payload structs.

    ``prior_rows`` holds up to ``before`` preceding rows of the same key (oldest
    first); ``next_rows`` up to ``after`` following rows (nearest first). ``order``
    columns must be non-NULL and ``bucket`` must be non-decreasing along ``order``
    within a key.

    The edges of each slice (its last ``before`` and first ``after`` rows) are found
    with a per-slice top-n over the input already exchanged on (key, slice). Spark would
    otherwise look for them where the input is scanned, and sort a whole file split there.
    """
    # As one struct, keys that are NULL are equal too.
    df, key = df.withColumn("_key", F.struct(*key)), ["_key"]
    order_cols = [F.col(c) for c in order]
    d0 = df.withColumn(BUCKET, bucket.cast("long")).withColumn("_p", F.struct(*[F.col(c) for c in payload])).repartition(*key, BUCKET)
    across = Window.partitionBy(*key).orderBy(*order_cols)
    halos = []
    if before:
        last_first = Window.partitionBy(*key, BUCKET).orderBy(*[c.desc() for c in order_cols])
        tails = d0.select(*key, BUCKET, *order, "_p").withColumn("_k", F.row_number().over(last_first)).where(
            F.col("_k") <= before)
        hb = (
            tails.withColumn("halo_b", F.collect_list("_p").over(across.rowsBetween(-before, -1)))
            .withColumn("_prev_bucket", F.lag(BUCKET).over(across))
            .where(F.col("_prev_bucket").isNull() | (F.col("_prev_bucket") != F.col(BUCKET)))
            .select(*key, BUCKET, "halo_b")
        )
        halos.append(hb)
    if after:
        first_first = Window.partitionBy(*key, BUCKET).orderBy(*order_cols)
        heads = d0.select(*key, BUCKET, *order, "_p").withColumn("_k", F.row_number().over(first_first)).where(
            F.col("_k") <= after)
        ha = (
            heads.withColumn("halo_a", F.collect_list("_p").over(across.rowsBetween(1, after)))
            .withColumn("_next_bucket", F.lead(BUCKET).over(across))
            .where(F.col("_next_bucket").isNull() | (F.col("_next_bucket") != F.col(BUCKET)))
            .select(*key, BUCKET, "halo_a")
        )
        halos.append(ha)
    halo = halos[0] if len(halos) == 1 else halos[0].join(halos[1], [*key, BUCKET], "full")

    w = Window.partitionBy(*key, BUCKET).orderBy(*order_cols)
    d = d0.withColumn("_rn", F.row_number().over(w))
    if after:
        d = d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key, BUCKET)))
    if before:
        d = d.withColumn("_in_b", F.collect_list("_p").over(w.rowsBetween(-before, -1)))
    if after:
        d = d.withColumn("_in_a", F.collect_list("_p").over(w.rowsBetween(1, after)))
    out = d.join(halo, [*key, BUCKET], "left")
    if before:
        joined = F.when(F.col("halo_b").isNull(), F.col("_in_b")).otherwise(
            F.concat(F.col("halo_b"), F.col("_in_b"))
        )
        out = out.withColumn(
            "prior_rows", F.when(F.col("_rn") <= before, _last_n(joined, before)).otherwise(F.col("_in_b"))
        )
    if after:
        joined = F.when(F.col("halo_a").isNull(), F.col("_in_a")).otherwise(
            F.concat(F.col("_in_a"), F.col("halo_a"))
        )
        out = out.withColumn(
            "next_rows",
            F.when(F.col("_rn") > F.col("_n") - after, F.slice(joined, 1, after)).otherwise(F.col("_in_a")),
        )
    drop = ["_key", "_p", "_rn", "_n", "_in_b", "_in_a", "halo_b", "halo_a", BUCKET]
    return out.drop(*[c for c in drop if c in out.columns])


def running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    how: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per key along ``order``.

    Each bucket computes its own running value; the totals of earlier buckets of
    the same key come from a one-row-per-bucket table and are combined at the end.
    """
    df, key = df.withColumn("_key", F.struct(*key)), ["_key"]
    agg = {"sum": F.sum, "max": F.max}[how]
    d0 = df.withColumn(BUCKET, bucket.cast("long"))
    w = Window.partitionBy(*key, BUCKET).orderBy(*[F.col(c) for c in order])
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    d = d0.withColumn("_in", agg(value).over(frame))
    per_bucket = d0.groupBy(*key, BUCKET).agg(agg(value).alias("_tot"))
    earlier = per_bucket.withColumn(
        "_before",
        agg("_tot").over(
            Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*key, BUCKET, "_before")
    d = d.join(earlier, [*key, BUCKET], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
        combined = F.when(F.col("_before").isNull() & F.col("_in").isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_before"), F.col("_in"))
    return d.withColumn(out, combined).drop("_key", "_in", "_before", BUCKET)
