"""Running the grid day by day, each day on the tables that the day before wrote."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.tariff import enum_position
from wattline.jobs.common import open_tables, ts
from wattline.operators import monitor, rules, spatial
from wattline.plans.numbering import number_rows
from wattline.session import new_run_dir
from wattline.sources.schemas import EVENT_COLUMNS, EVENT_TYPES, SCHEMAS
from wattline.sources.stores import write_table
from wattline.sources.tables import Tables, table_path

# What a day takes in, in this order, with the time that puts a row into its day.
FEEDS = {"soc_change": "ts", "load_change": "ts", "telemetry": "ts", "blackout_incident": "reported_ts"}

NODE_DAYS = ("day date, node_id long, current_load_mw decimal(10,3), node_status string, idle_assets long, "
             "discharging_assets long, open_events long")


def _stored_by_day(feed: DataFrame, at: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of ``feed`` from ``first`` to ``last``, stored by ``day``: every day then reads its own rows only."""
    spark = feed.sparkSession
    rows = feed.where((F.col(at) >= F.lit(first)) & (F.col(at) < F.lit(last + dt.timedelta(days=1)))).withColumn("day", F.to_date(at))
    path = new_run_dir(spark, "daily_feeds")
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _battery_events(soc_changes: DataFrame, storage: DataFrame) -> DataFrame:
    raised = rules.battery_low_events(soc_changes, storage).unionByName(rules.battery_full_events(soc_changes, storage))
    return raised.withColumns({"resolved_ts": F.lit(None).cast("timestamp"), "triggered_by": F.lit("TRIGGER")}).select(
        *EVENT_COLUMNS)


def _run_day(feeds: dict[str, DataFrame], before: Tables, day: dt.date, after_dir: str) -> DataFrame:
    """One operating day. Writes nodes, assets and batteries to ``after_dir`` and returns the events that it raised.

    What several later steps read is stored once, so that no step runs again for each of them.
    """
    as_of = ts(f"{day} 00:00:00") + F.expr("INTERVAL 1 DAY")
    charges, loads, readings, incidents = (feeds[name].where(F.col("day") == F.lit(day)).drop("day") for name in FEEDS)
    scratch = new_run_dir(before.spark, "operating_day")

    storage = write_table(monitor.apply_soc_updates(before.storage_asset, charges, as_of).drop("last_seq"),
                          table_path(after_dir, "storage_asset"))
    nodes = write_table(monitor.apply_load_updates(before.grid_node, loads, as_of).drop("last_seq"), f"{scratch}/nodes")
    raised = write_table(_battery_events(charges, before.storage_asset).unionByName(
        rules.telemetry_rule_events(readings, before.energy_asset, nodes)), f"{scratch}/raised")

    low = raised.where(F.col("event_type") == "BATTERY_LOW")
    assets = monitor.with_status(before.energy_asset, "asset_id", "asset_status", low, "IDLE")
    affected = raised.where(F.col("event_type") == "LOAD_BALANCE").select("node_id").distinct()
    dispatched = rules.lowest_ids_per_node(rules.dispatch_candidates(assets, storage), affected, rules.DISPATCH_PER_NODE)
    assets = write_table(monitor.with_status(assets, "asset_id", "asset_status", dispatched, "DISCHARGING"), f"{scratch}/assets")

    accepted, sent, _ = spatial.blackout_response(assets, storage, nodes, incidents)
    assets = write_table(monitor.with_status(assets, "asset_id", "asset_status", sent, "DISCHARGING"),
                         table_path(after_dir, "energy_asset"))
    nodes = monitor.with_status(nodes, "node_id", "node_status", accepted, "BLACKOUT")
    # Overloads depend on the load and on BLACKOUT, which the refresh leaves as they are.
    nodes = write_table(nodes.withColumn("node_status", monitor.refreshed_status()), table_path(after_dir, "grid_node"))

    later = spatial.blackout_events(accepted, incidents).unionByName(monitor.overload_events(nodes, as_of))
    return raised.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))


def _close_day(events: DataFrame, log: DataFrame, after: Tables, day: dt.date, out: str) -> None:
    """Write the event log after ``day`` to the folder of ``after``, and a row per node to ``out``."""
    as_of = ts(f"{day} 00:00:00") + F.expr("INTERVAL 1 DAY")
    order = [F.col("_later"), F.col("event_ts"), F.col("source_id"), enum_position(F.col("event_type"), EVENT_TYPES)]
    top = log.agg(F.max("event_id").alias("m")).first()["m"] or 0
    events = number_rows(events, order, top, "event_id").select(*SCHEMAS["grid_event"].fieldNames())
    log = write_table(monitor.resolve_events(log.unionByName(events), as_of), table_path(after.dir, "grid_event"))

    status = F.col("asset_status")
    per_node = after.energy_asset.groupBy(F.col("grid_node_id").alias("node_id")).agg(
        F.count_if(status == "IDLE").alias("idle"), F.count_if(status == "DISCHARGING").alias("discharging"))
    still_open = log.where(F.col("resolved_ts").isNull() & (F.col("event_ts") <= as_of)).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("open"))
    none = F.lit(0).cast("long")
    after.grid_node.join(per_node, "node_id", "left").join(still_open, "node_id", "left").select(
        F.lit(day).alias("day"), "node_id", "current_load_mw", "node_status",
        F.coalesce("idle", none).alias("idle_assets"), F.coalesce("discharging", none).alias("discharging_assets"),
        F.coalesce("open", none).alias("open_events")).write.mode("overwrite").parquet(out)


def daily_operations(spark: SparkSession, tables_dir: str, first_day: str = "2026-01-26", last_day: str = "2026-02-08",
                     state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the operating days from ``first_day`` to ``last_day`` (UTC); one row per day and node.

    Each day takes its charge changes, load changes, readings and blackout incidents from
    ``tables_dir``, in that order, and then runs the monitor at the following midnight. It
    writes grid_node, energy_asset, storage_asset and grid_event under
    ``<out_dir>/tables/<day>``, where the next day starts. To go on in a later run, pass the last
    of these folders as ``state_dir``; without it the first day starts from ``tables_dir``.
    """
    given = open_tables(spark, tables_dir)
    state = given if state_dir is None else open_tables(spark, state_dir)
    out = out_dir or new_run_dir(spark, "daily_operations")
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    # Of the readings, only those beyond a threshold can raise an event.
    feeds = {name: _stored_by_day(given[name].where(rules.out_of_range()) if name == "telemetry" else given[name], at, first, last)
             for name, at in FEEDS.items()}
    log, closing = state.grid_event, None
    # Only the next day's log needs the log, so it is written while the next day already runs, at most one day behind.
    with ThreadPoolExecutor(1) as behind:
        for day in (first + dt.timedelta(days=k) for k in range((last - first).days + 1)):
            after = Tables(spark, f"{out}/tables/{day}", check=False)
            events = _run_day(feeds, state, day, after.dir)
            if closing is not None:
                closing.result()
                log = state.grid_event
            closing = behind.submit(inheritable_thread_target(spark)(_close_day), events, log, after, day, f"{out}/nodes/run_day={day}")
            state = after
        closing.result()
    return spark.read.schema(NODE_DAYS).parquet(f"{out}/nodes").drop("run_day")
