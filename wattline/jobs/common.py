"""Shared pieces of the job entry points: default times and parameter helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import prepare
from wattline.sources.tables import Tables

# The scheduler's nightly run time, used as the default "now" of monitoring,
# settlement and reporting jobs.
NIGHTLY_AS_OF = "2026-02-08 23:58:00"
# End of the reporting period, the default cut-off for applying change feeds.
PERIOD_END = "2026-02-09 00:00:00"


def ts(value: str) -> Column:
    """A UTC timestamp literal (the session time zone is UTC in every job)."""
    return F.to_timestamp(F.lit(value))


def date(value: str) -> Column:
    return F.to_date(F.lit(value))


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(prepare(spark), tables_dir)


def node_location(nodes: DataFrame, node_id: int) -> tuple[float, float]:
    """(lat, lon) of one node, fetched as a procedure argument."""
    row = nodes.where(F.col("node_id") == node_id).select("lat", "lon").first()
    if row is None:
        raise ValueError(f"unknown node {node_id}")
    return float(row["lat"]), float(row["lon"])
