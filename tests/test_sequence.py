"""The bucketed window helpers equal plain per-key windows, including a hot key,
ties, empty buckets and buckets shorter than the halo."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattline.plans.numbering import number_rows
from wattline.plans.sequence import running_aggregate, time_bucket, with_neighbours


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # key 1 is hot
        sec = rnd.choice([rnd.randint(0, 50_000), rnd.randint(0, 200)])  # bursts and ties
        val = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((i, key, sec, val))
    return rows


def _frame(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, sec long, v long")
    return df.withColumn("ts", F.timestamp_seconds("sec"))


def test_neighbours_equal_plain_window(spark):
    df = _frame(spark)
    got = with_neighbours(df, ["k"], ["ts", "id"], time_bucket(F.col("ts"), 97), ["v", "id"], before=4, after=2)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select(
        "id",
        F.collect_list(F.struct("v", "id")).over(w.rowsBetween(-4, -1)).alias("p"),
        F.collect_list(F.struct("v", "id")).over(w.rowsBetween(1, 2)).alias("n"),
    )
    a = {r["id"]: ([tuple(x) for x in r["prior_rows"]], [tuple(x) for x in r["next_rows"]]) for r in got.collect()}
    b = {r["id"]: ([tuple(x) for x in r["p"]], [tuple(x) for x in r["n"]]) for r in want.collect()}
    assert a == b


def test_running_aggregates_equal_plain_window(spark):
    df = _frame(spark)
    for how, include in [("sum", True), ("max", False)]:
        got = running_aggregate(df, ["k"], ["ts", "id"], time_bucket(F.col("ts"), 500), "v", how, "r", include)
        w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0 if include else -1)
        agg = F.sum("v") if how == "sum" else F.max("v")
        want = df.select("id", agg.over(w).alias("r"))
        assert {r["id"]: r["r"] for r in got.collect()} == {r["id"]: r["r"] for r in want.collect()}


def test_numbering_equals_global_row_number(spark):
    df = _frame(spark)
    got = number_rows(df, [F.col("ts"), F.col("id")], 100, "n")
    want = df.select("id", (F.row_number().over(Window.orderBy("ts", "id")) + 100).alias("n"))
    assert {r["id"]: r["n"] for r in got.collect()} == {r["id"]: r["n"] for r in want.collect()}
