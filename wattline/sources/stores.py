"""Stored datasets: the month-partitioned reading store, the ledger, quarantine and
reject lists, and snapshot tables.

Appends are idempotent: rows whose key is already stored are skipped, so a job
that fails part-way (or an executor lost during a write) is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wattline.functions.readings import month_key
from wattline.operators.telemetry import refused_readings, valid_readings
from wattline.sources.schemas import SCHEMAS

STORE_SCHEMA = T.StructType(SCHEMAS["telemetry"].fields + [T.StructField("ym", T.IntegerType(), True)])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame | None:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def possible_repeats(df: DataFrame, existing: DataFrame, key: str, partition_by: str | None = None) -> DataFrame:
    """The stored rows that ``df`` may repeat: those within its range of keys, partition by partition.

    The bounds reach the scan as literals. Keys grow with arrival and every run writes files of its own,
    so Parquet's statistics rule out the files of all runs but those that delivered the same keys.
    """
    bounds = [F.min(key).alias("low"), F.max(key).alias("high")]
    if partition_by is None:
        r = df.agg(*bounds).first()
        return existing.where(F.col(key).between(r["low"], r["high"]))
    ranges = df.groupBy(partition_by).agg(*bounds).where("low is not null").collect()
    # The overall bounds stand apart, since only a plain comparison is sure to be pushed into the scan.
    low, high = min((r["low"] for r in ranges), default=None), max((r["high"] for r in ranges), default=None)
    within = [(F.col(partition_by) == r[partition_by]) & F.col(key).between(r["low"], r["high"]) for r in ranges]
    return existing.where(F.col(partition_by).isin([r[partition_by] for r in ranges]) & F.col(key).between(low, high)
                          & reduce(Column.__or__, within, F.lit(False)))


def append_new(df: DataFrame, path: str, key: str, schema: T.StructType,
               partition_by: str | None = None, sort_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not stored yet."""
    existing = read_if_exists(df.sparkSession, path, schema)
    if existing is not None:
        df = df.join(possible_repeats(df, existing, key, partition_by).select(key), key, "left_anti")
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.select(*[f.name for f in schema.fields]).write.mode("append")
    if partition_by is not None:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def ingest_readings(telemetry: DataFrame, store_dir: str, quarantine_dir: str) -> None:
    """Store valid readings by month (each sorted by asset and time, so Parquet
    statistics prune asset and time filters) and quarantine the rest with the
    rules they break. Re-running over the same input stores nothing twice; only
    readings without an id, which no later run can recognise, are quarantined again."""
    valid = valid_readings(telemetry).withColumn("ym", month_key(F.col("ts")))
    append_new(valid, store_dir, "reading_id", STORE_SCHEMA, partition_by="ym", sort_by=["ym", "asset_id", "ts"])
    bad = refused_readings(telemetry)
    append_new(bad, quarantine_dir, "reading_id", QUARANTINE_SCHEMA)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_dir)


def read_range(spark: SparkSession, store_dir: str, from_ts: str, to_ts: str) -> DataFrame:
    """Readings with from_ts <= ts < to_ts, reading only the month partitions the
    range overlaps (the ``ym`` bounds are literals, so partitions are pruned at
    planning time)."""
    bounds = spark.range(1).select(
        month_key(F.to_timestamp(F.lit(from_ts))).alias("lo"),
        month_key(F.to_timestamp(F.lit(to_ts)) - F.expr("INTERVAL 1 MICROSECOND")).alias("hi"),
    ).first()
    s = read_store(spark, store_dir)
    return s.where(
        F.col("ym").between(int(bounds["lo"]), int(bounds["hi"]))
        & (F.col("ts") >= F.to_timestamp(F.lit(from_ts)))
        & (F.col("ts") < F.to_timestamp(F.lit(to_ts)))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table at ``path`` and return it read back from storage, which
    also cuts the lineage of whatever produced it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
