"""What held on the grid at the time of each reading: an as-of join over change feeds and events.

Readings and changes of a node or battery form one timeline, along which the newest change and the
number of open events are carried forward. Timelines are cut into slices (``plans/sequence.py``), so a
node with a large part of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.readings import is_valid_reading
from wattline.operators.updates import accepted_charge, accepted_load
from wattline.plans.sequence import running_aggregate, time_bucket

SLICE_SECONDS = 3600


def _carried(readings: DataFrame, changes: DataFrame, key: str, value: str, how: str, out: str) -> DataFrame:
    """``readings`` with ``out``: ``value`` of all earlier and simultaneous ``changes`` of the same ``key``, put together by ``how``."""
    kind = changes.schema[value].dataType
    timeline = changes.select(key, "ts", value, F.lit(0).alias("_is_reading")).unionByName(
        readings.withColumns({value: F.lit(None).cast(kind), "_is_reading": F.lit(1)}), allowMissingColumns=True)
    carried = running_aggregate(
        timeline, [key], ["ts", "_is_reading"], time_bucket(F.col("ts"), SLICE_SECONDS), value, how, out)
    return carried.where("_is_reading = 1").select(*readings.columns, out)


def _changes(feed: DataFrame, key: str, value: Column) -> DataFrame:
    """Accepted changes as (``seq``, value): the greatest so far is the one that holds."""
    return feed.where(value.isNotNull()).select(key, "ts", F.struct("seq", value.alias("value")).alias("change"))


def readings_in_context(telemetry: DataFrame, assets: DataFrame, nodes: DataFrame, storage: DataFrame, load_changes: DataFrame,
                        soc_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Every valid reading with its node's load, its battery's charge and its node's open events at that time.

    Load and charge are the stored ones unless a change at or before the reading's time replaces them; of those
    changes the one with the greatest ``seq`` holds. An event is open from ``event_ts`` until just before ``resolved_ts``.
    """
    readings = telemetry.where(is_valid_reading()).select("reading_id", "asset_id", "ts").join(
        assets.select("asset_id", F.col("grid_node_id").alias("node_id")), "asset_id", "left")
    loads = _changes(load_changes, "node_id", accepted_load(F.col("current_load_mw")))
    charges = _changes(soc_changes, "asset_id", accepted_charge(F.col("new_soc")))
    opened = events.where("event_ts is not null and node_id is not null and (resolved_ts is null or resolved_ts > event_ts)")
    steps = opened.select("node_id", F.col("event_ts").alias("ts"), F.lit(1).alias("step")).union(
        opened.where("resolved_ts is not null").select("node_id", "resolved_ts", F.lit(-1)))

    found = _carried(readings, loads, "node_id", "change", "max", "_load")
    found = _carried(found, steps, "node_id", "step", "sum", "_open")
    found = _carried(found, charges, "asset_id", "change", "max", "_charge")
    found = found.join(nodes.select("node_id", F.col("current_load_mw").alias("_stored_load"), F.lit(True).alias("_known")), "node_id", "left")
    found = found.join(storage.select("asset_id", F.col("current_soc").alias("_stored_soc"), F.lit(True).alias("_battery")), "asset_id", "left")
    return found.select(
        "reading_id", "asset_id", "ts", "node_id",
        F.when(F.col("_known"), F.coalesce("_load.value", "_stored_load")).alias("node_load_mw"),
        F.when(F.col("_battery"), F.coalesce("_charge.value", "_stored_soc")).alias("battery_soc"),
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_events"))
