"""Periodic monitoring of nodes and events, and snapshot refresh from change feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.money import round_to
from wattline.operators.rules import event_frame
from wattline.plans.sequence import running_aggregate, time_bucket, with_neighbours
from wattline.sources.schemas import SEVERITIES

# Overload thresholds as load ratios: warning from 0.85, critical from 0.95.
STRESS_RATIO = Decimal("0.85")
CRITICAL_RATIO = Decimal("0.95")


def load_ratio() -> Column:
    """current_load_mw / max_load_mw; NULL when either is NULL or the maximum is 0."""
    return F.try_divide(F.col("current_load_mw"), F.when(F.col("max_load_mw") != 0, F.col("max_load_mw")))


def overload_events(nodes: DataFrame, as_of: Column) -> DataFrame:
    """OVERLOAD events for nodes at 85 % of capacity or more (not in BLACKOUT)."""
    st = F.col("node_status")
    n = nodes.withColumn("_ratio", load_ratio()).where(
        (F.col("_ratio") >= STRESS_RATIO) & st.isNotNull() & (st != "BLACKOUT")
    )
    sev = F.when(F.col("_ratio") >= CRITICAL_RATIO, F.lit("CRITICAL")).otherwise(F.lit("WARNING"))
    pct = round_to(F.col("_ratio") * 100, 1, 12).cast("string")
    desc = F.concat(
        F.lit("Node "), F.col("node_id").cast("string"), F.lit(" at "), pct, F.lit("% load ("),
        F.col("current_load_mw").cast("string"), F.lit(" of "), F.col("max_load_mw").cast("string"), F.lit(" MW)"),
    )
    return event_frame(n, F.col("node_id"), "OVERLOAD", sev, as_of, desc, "EVENT_SCHEDULER", node_id=F.col("node_id"))


def refreshed_status() -> Column:
    """NULL, BLACKOUT and MAINTENANCE stay; others become STRESSED at ratio >= 0.85,
    else NORMAL (also for a NULL ratio)."""
    st = F.col("node_status")
    keep = st.isNull() | st.isin("BLACKOUT", "MAINTENANCE")
    return F.when(keep, st).when(load_ratio() >= STRESS_RATIO, F.lit("STRESSED")).otherwise(F.lit("NORMAL"))


def node_status_refresh(nodes: DataFrame) -> DataFrame:
    return nodes.select("node_id", F.col("node_status").alias("old_status"), refreshed_status().alias("new_status"))


def resolving(events: DataFrame, as_of: Column, max_open: str = "INTERVAL 1 HOUR") -> Column:
    """Open, non-blackout events older than ``max_open`` at ``as_of``."""
    return (
        F.col("resolved_ts").isNull()
        & F.col("event_ts").isNotNull()
        & (F.col("event_ts") < as_of - F.expr(max_open))
        & (F.col("event_type") != "BLACKOUT")
    )


def auto_resolve_events(events: DataFrame, as_of: Column) -> DataFrame:
    """Events that the monitor closes at ``as_of``."""
    return events.where(resolving(events, as_of)).select(
        "event_id", "event_type", "event_ts", as_of.cast("timestamp").alias("resolved_ts")
    )


def resolve_events(events: DataFrame, as_of: Column) -> DataFrame:
    """The event log after the monitor has closed what it closes at ``as_of``."""
    return events.withColumn("resolved_ts", F.when(resolving(events, as_of), as_of).otherwise(F.col("resolved_ts")))


def with_status(df: DataFrame, key: str, column: str, keys: DataFrame, status: str) -> DataFrame:
    """``df`` with ``column`` set to ``status`` in the rows whose ``key`` occurs in ``keys``."""
    marked = keys.select(key).distinct().withColumn("_marked", F.lit(True))
    new = F.when(F.col("_marked"), F.lit(status)).otherwise(F.col(column))
    return df.join(marked, key, "left").withColumn(column, new).select(*df.columns)


def latest_change(feed: DataFrame, key: str, value: str, as_of: Column, valid: Column) -> DataFrame:
    """Per key, the accepted feed row with the greatest seq at or before ``as_of``."""
    f = feed.where((F.col("ts") <= as_of) & valid)
    return f.groupBy(key).agg(
        F.max_by(value, "seq").alias("_new"), F.max("seq").alias("last_seq")
    )


def apply_soc_updates(storage: DataFrame, soc_changes: DataFrame, as_of: Column) -> DataFrame:
    """Battery snapshot brought up to date by the charge feed."""
    w = latest_change(soc_changes, "asset_id", "new_soc", as_of, F.col("new_soc").between(0, 100))
    out = storage.join(w, "asset_id", "left")
    cols = [F.coalesce(F.col("_new"), F.col("current_soc")).alias("current_soc") if c == "current_soc" else F.col(c)
            for c in storage.columns]
    return out.select(*cols, "last_seq")


def apply_load_updates(nodes: DataFrame, load_changes: DataFrame, as_of: Column) -> DataFrame:
    """Node snapshot brought up to date by the load feed."""
    valid = F.col("current_load_mw").isNotNull() & (F.col("current_load_mw") >= 0)
    w = latest_change(load_changes, "node_id", "current_load_mw", as_of, valid)
    out = nodes.join(w, "node_id", "left")
    cols = [F.coalesce(F.col("_new"), F.col("current_load_mw")).alias("current_load_mw") if c == "current_load_mw"
            else F.col(c) for c in nodes.columns]
    return out.select(*cols, "last_seq")


def open_event_backlog(events: DataFrame, as_of: Column) -> DataFrame:
    """Events open at ``as_of`` per node and severity, with the oldest open time."""
    open_ = events.where(
        F.col("event_ts").isNotNull() & (F.col("event_ts") <= as_of)
        & (F.col("resolved_ts").isNull() | (F.col("resolved_ts") > as_of))
    )
    return open_.groupBy("node_id", "severity").agg(
        F.count(F.lit(1)).alias("open_events"),
        F.min("event_ts").alias("oldest_event_ts"),
        F.count_if(F.col("event_type") == "BLACKOUT").alias("blackouts"),
    )


def alert_incidents(events: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Group alerts into incidents: runs of events at one place, whatever their type, with
    no gap longer than ``max_gap_seconds``.

    A place is the event's node or, without one, its asset; events with neither share one
    place. Events without a time are left out.
    """
    at_node, at_asset = F.col("node_id"), F.when(F.col("node_id").isNull(), F.col("asset_id"))
    e = events.where(F.col("event_ts").isNotNull()).select(
        "event_id", "event_ts", "resolved_ts", "event_type", "severity", at_node.alias("node_id"), at_asset.alias("asset_id"),
        F.coalesce(F.concat(F.lit("node "), at_node), F.concat(F.lit("asset "), at_asset), F.lit("")).alias("place"))
    day = time_bucket(F.col("event_ts"), 86_400)
    e = with_neighbours(e, ["place"], ["event_ts", "event_id"], day, ["event_ts"], before=1)
    gap = F.unix_micros("event_ts") - F.unix_micros(F.get("prior_rows", F.lit(0))["event_ts"])
    e = e.withColumn("_new", F.when(gap <= max_gap_seconds * 1_000_000, 0).otherwise(1)).drop("prior_rows")
    e = running_aggregate(e, ["place"], ["event_ts", "event_id"], day, "_new", "sum", "_incident")
    worst = F.max(F.array_position(F.lit(SEVERITIES), F.col("severity")))
    return e.groupBy("place", "node_id", "asset_id", "_incident").agg(
        F.min("event_ts").alias("started_ts"), F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("resolved_ts").isNull()).alias("open_events"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
        F.when(worst > 0, F.get(F.lit(SEVERITIES), (worst - 1).cast("int"))).alias("worst_severity"),
    ).drop("place", "_incident")


def event_resolution_times(events: DataFrame) -> DataFrame:
    """Per event type: resolved, open and inconsistent counts and the mean, median
    (the ceil(n/2)-th smallest) and longest resolution time in whole seconds.

    The median is found from a (type, duration) count table and a running count,
    so no group is ever collected into memory.
    """
    e = events.where(F.col("event_ts").isNotNull())
    dur = F.floor((F.unix_micros("resolved_ts") - F.unix_micros("event_ts")) / 1_000_000).cast("long")
    resolved = F.col("resolved_ts") >= F.col("event_ts")
    base = e.select("event_type", resolved.alias("_ok"),
                    F.col("resolved_ts").isNull().alias("_open"),
                    (F.col("resolved_ts") < F.col("event_ts")).alias("_bad"), dur.alias("d"))
    summary = base.groupBy("event_type").agg(
        F.count_if(F.col("_ok")).alias("resolved"),
        F.count_if(F.col("_open")).alias("open"),
        F.count_if(F.col("_bad")).alias("inconsistent"),
        F.avg(F.when(F.col("_ok"), F.col("d"))).alias("mean_seconds"),
        F.max(F.when(F.col("_ok"), F.col("d"))).alias("max_seconds"),
    )
    counts = base.where(F.col("_ok")).groupBy("event_type", "d").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("event_type").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("k").over(w))
    same_type = F.col("event_type").eqNullSafe(F.col("_type"))
    med = counts.join(summary.select(F.col("event_type").alias("_type"), "resolved"), same_type).where(
        F.col("_cum") >= F.ceil(F.col("resolved") / 2)
    ).groupBy("_type").agg(F.min("d").alias("median_seconds"))
    return summary.join(med, same_type, "left").select(
        "event_type", "resolved", "open", "inconsistent",
        F.col("mean_seconds").cast("double"), F.col("median_seconds").cast("long"), "max_seconds",
    )
