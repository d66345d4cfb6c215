"""Row-by-row replay of readings and charge changes, each seeing every earlier
effect, as row-level database triggers behave.

Only two kinds of input change state that later inputs read: a low-voltage reading
on a loaded node discharges up to three eligible batteries of that node, and an
accepted charge change updates a battery's charge (and forces it IDLE when it
falls to the low threshold). Every battery belongs to one node, so all
interactions stay inside a node and the replay is a sequential fold per node.
Nodes are hash-partitioned, each partition is put in replay order by Spark's
external sort, and the fold streams through it one Arrow batch at a time: memory
holds one node's batteries, however many actions the node has.
Over-voltage and frequency events depend on nothing else and are computed by the
batch rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators.rules import (
    DISPATCH_MIN_SOC, DISPATCH_PER_NODE, SOC_FULL, SOC_LOW, UNDER_VOLTAGE, readings_with_node, telemetry_rule_events,
)
from wattline.plans.shipping import ship_by_value

ship_by_value("wattline")

EFFECT_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("source_kind", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("severity", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("old_soc", T.DecimalType(5, 2)),
    T.StructField("new_soc", T.DecimalType(5, 2)),
    T.StructField("dispatched_assets", T.ArrayType(T.LongType())),
])

# Order of the rows of one node: its batteries first, then the actions by time, a
# charge change before a reading of the same moment.
BATTERY, SOC_CHANGE, READING = 0, 1, 2


class NodeReplay:
    """One node's batteries while its actions are applied in order."""

    def __init__(self, node: int | None):
        self.node = node
        self.step = 0
        self.soc: dict[int, Decimal | None] = {}
        self.status: dict[int, str | None] = {}

    def add_battery(self, asset: int, soc: Decimal | None, status: str | None, has_asset: bool) -> None:
        self.soc[asset] = soc
        if has_asset:
            self.status[asset] = status

    def dispatch(self) -> list[int]:
        """Set the first eligible batteries discharging and return them."""
        chosen = sorted(
            asset for asset, status in self.status.items()
            if status not in (None, "FAULT", "MAINTENANCE")
            and self.soc[asset] is not None and self.soc[asset] > DISPATCH_MIN_SOC
        )[:DISPATCH_PER_NODE]
        self.status.update(dict.fromkeys(chosen, "DISCHARGING"))
        return chosen

    def change_charge(self, asset: int, new: Decimal | None) -> list[tuple]:
        """Take over a charge within 0..100 and return (event type, severity, old charge) of what it raises."""
        if new is None or not 0 <= new <= 100:
            return []
        old = self.soc[asset]
        self.soc[asset] = new
        raised = []
        if old is not None and new <= SOC_LOW < old:
            raised.append(("BATTERY_LOW", "CRITICAL", old))
            if asset in self.status:
                self.status[asset] = "IDLE"
        if old is not None and old < SOC_FULL <= new:
            raised.append(("BATTERY_FULL", "INFO", old))
        return raised


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a partition in replay order; the current node's state carries over between batches."""
    replay = None
    for batch in batches:
        out = []
        rows = batch.astype(object).where(batch.notna(), None)
        for node, kind, source_id, asset, ts, soc, status, has_asset in rows.itertuples(index=False, name=None):
            node = None if node is None else int(node)
            if replay is None or replay.node != node:
                replay = NodeReplay(node)
            if kind == BATTERY:
                replay.add_battery(asset, soc, status, has_asset)
                continue
            if kind == READING:
                out.append((node, replay.step, "READING", source_id, "LOAD_BALANCE", asset, "WARNING", ts,
                            None, None, replay.dispatch()))
            else:
                out += [(node, replay.step, "SOC_CHANGE", source_id, event, asset, severity, ts, old, soc, None)
                        for event, severity, old in replay.change_charge(asset, soc)]
            replay.step += 1
        effects = pd.DataFrame(out, columns=EFFECT_SCHEMA.fieldNames())
        yield effects.astype({"node_id": "Int64", "event_ts": batch["ts"].dtype})


def trigger_replay(telemetry: DataFrame, soc_changes: DataFrame, assets: DataFrame, storage: DataFrame,
                   nodes: DataFrame) -> DataFrame:
    """All events of a row-by-row replay, with the batteries each load-balance
    event dispatched at that moment. Returns the state-dependent effects per node
    (load balance with dispatch, battery low and full) unioned with the stateless
    over-voltage and frequency events."""
    no_soc, no_status, no_flag = F.lit(None).cast("decimal(5,2)"), F.lit(None).cast("string"), F.lit(None).cast("boolean")
    loaded = nodes.where(F.col("current_load_mw") > 0).select("node_id")
    readings = readings_with_node(telemetry.where(F.col("voltage") < UNDER_VOLTAGE), assets).join(loaded, "node_id").select(
        "node_id", F.lit(READING).alias("kind"), F.col("reading_id").alias("source_id"), "asset_id", "ts",
        no_soc.alias("soc"), no_status.alias("status"), no_flag.alias("has_asset"))
    batteries = storage.select("asset_id", "current_soc").join(
        assets.select("asset_id", F.col("grid_node_id").alias("node_id"), "asset_status", F.lit(True).alias("has_asset")),
        "asset_id", "left",
    ).select(
        "node_id", F.lit(BATTERY).alias("kind"), F.lit(0).cast("long").alias("source_id"), "asset_id",
        F.lit(None).cast("timestamp").alias("ts"), F.col("current_soc").alias("soc"), F.col("asset_status").alias("status"),
        F.coalesce("has_asset", F.lit(False)).alias("has_asset"))
    changes = soc_changes.join(batteries.select("asset_id", "node_id"), "asset_id").select(
        "node_id", F.lit(SOC_CHANGE).alias("kind"), F.col("seq").alias("source_id"), "asset_id", "ts",
        F.col("new_soc").alias("soc"), no_status.alias("status"), no_flag.alias("has_asset"))
    rows = batteries.unionByName(changes).unionByName(readings)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    effects = rows.repartition(partitions, "node_id").sortWithinPartitions(
        "node_id", F.col("kind") != BATTERY, F.col("ts").asc_nulls_last(), "kind", "source_id",
    ).mapInPandas(_replay_partition, EFFECT_SCHEMA)
    stateless = telemetry_rule_events(telemetry, assets, nodes).where(F.col("event_type") != "LOAD_BALANCE").select(
        "node_id", F.lit(None).cast("long").alias("step"), F.lit("READING").alias("source_kind"), "source_id",
        "event_type", "asset_id", "severity", "event_ts", F.lit(None).cast("decimal(5,2)").alias("old_soc"),
        F.lit(None).cast("decimal(5,2)").alias("new_soc"), F.lit(None).cast("array<bigint>").alias("dispatched_assets"))
    return effects.unionByName(stateless)
