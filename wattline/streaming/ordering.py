"""Feeds that must be applied in order: each row once, by its sequence number.

Rows of a feed can arrive late, repeatedly and in any order. ``start_ordering`` publishes them again
in order, for the jobs whose result depends on it. A row waits until all numbers before it have
arrived, or until it has waited long enough for the missing ones to be given up for now. Such gaps
are remembered, so a row that fills one still counts, while every other number up to the last
published one is known to be a repeat.

What is kept between batches is therefore the rows that wait, the gaps and one number; it does not
grow with the feed. All of it is written per batch, the published rows last, so a batch that is run
again after a failure publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.sources import stores
from wattline.streaming.telemetry import AVAILABLE_NOW, batch_folder, read_inbox


def in_order(out_dir: str) -> str:
    """Where the ordered feed appears, as a path to read it from."""
    return f"{out_dir}/ordered/*"


def _last_before_gap(numbers: DataFrame, start: int) -> int:
    """The last of the numbers that follow ``start`` without a gap."""
    here = numbers.select("number").union(numbers.sparkSession.range(start, start + 1)).where(F.col("number") >= start)
    before = here.select((F.col("number") - 1).alias("number"))
    return here.join(before, "number", "left_anti").agg(F.min("number")).first()[0]


def _gaps(numbers: DataFrame, low: int, high: int) -> DataFrame:
    """Ranges of missing numbers between two that are there. Only the rows beside a gap are sorted."""
    here = numbers.select("number").union(numbers.sparkSession.createDataFrame([(low,), (high,)], "number long")).distinct().where(
        F.col("number").between(low, high))
    ends = here.join(here.select((F.col("number") - 1).alias("number")), "number", "left_anti").select("number", F.lit(True).alias("ends"))
    starts = here.join(here.select((F.col("number") + 1).alias("number")), "number", "left_anti").select("number", F.lit(False).alias("ends"))
    following = F.lead("number").over(Window.orderBy("number", "ends"))
    return ends.union(starts).withColumn("next", following).where("ends and next is not null").select(
        (F.col("number") + 1).alias("low"), (F.col("next") - 1).alias("high"))


def _without(gaps: DataFrame, filled: DataFrame) -> DataFrame:
    """``gaps`` split at the numbers that have arrived."""
    found = gaps.join(filled.select("number"), F.col("number").between(F.col("low"), F.col("high")), "left").groupBy("low", "high").agg(
        F.array_sort(F.collect_list("number")).alias("found"))
    lows = F.concat(F.array("low"), F.transform("found", lambda n: n + 1))
    highs = F.concat(F.transform("found", lambda n: n - 1), F.array("high"))
    return found.select(F.inline(F.arrays_zip(lows.alias("low"), highs.alias("high")))).where("low <= high")


def start_ordering(spark: SparkSession, inbox: str, table: str, key: str, out_dir: str, checkpoint: str,
                   after: int = 0, patience_seconds: float = 600, trigger: dict | None = None) -> StreamingQuery:
    """Publish the rows of ``inbox`` in the order of ``key``, each number once, where ``in_order`` says.

    ``after`` is the last number that was already dealt with. A row that has waited for ``patience_seconds``
    is published with all that wait before it, whatever is missing. Rows without a number are left out.
    """
    roots = {name: f"{out_dir}/{name}" for name in ("waiting", "gaps", "reached")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        published = f"{out_dir}/ordered/{batch_id:012d}"
        if stores.read_if_exists(spark, published, batch.schema) is not None:
            return
        now = F.current_timestamp()
        arrived = batch.where(F.col(key).isNotNull()).withColumns({"number": F.col(key), "arrived": now})
        waited, gaps, last = (stores.read_if_exists(spark, batch_folder(root, batch_id - 1), None) for root in roots.values())
        if last is None:
            waited, gaps, reached = arrived.limit(0), spark.createDataFrame([], "low long, high long"), after
        else:
            reached = last.first()["number"]
        # The earlier arrival of a repeated row counts, so that repeats don't prolong the wait.
        rows = waited.unionByName(arrived.where(F.col("number") > reached))
        first = rows.groupBy("number").agg(F.min("arrived").alias("arrived"))
        rows = rows.drop("arrived").dropDuplicates(["number"]).join(first, "number")
        rows = stores.write_table(rows, batch_folder(f"{out_dir}/arrived", batch_id))
        late = arrived.join(gaps, F.col("number").between(F.col("low"), F.col("high")), "left_semi").dropDuplicates(["number"])
        late = stores.write_table(late, batch_folder(f"{out_dir}/late", batch_id))

        upto = _last_before_gap(rows, reached)
        overdue = rows.where(F.col("arrived") <= now - F.make_dt_interval(secs=F.lit(patience_seconds))).agg(F.max("number")).first()[0]
        gaps = _without(gaps, late)
        if overdue is not None and overdue > upto:
            given_up = _last_before_gap(rows, overdue)
            gaps, upto = gaps.union(_gaps(rows, upto, given_up)), given_up
        stores.write_table(gaps, batch_folder(roots["gaps"], batch_id))
        stores.write_table(rows.where(F.col("number") > upto), batch_folder(roots["waiting"], batch_id))
        stores.write_table(spark.range(upto, upto + 1).select(F.col("id").alias("number")), batch_folder(roots["reached"], batch_id))
        rows.where(F.col("number") <= upto).unionByName(late).select(*batch.columns).write.mode("overwrite").parquet(published)

    return (read_inbox(spark, inbox, table).writeStream.queryName(f"{table}_in_order").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
