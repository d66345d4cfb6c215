"""The grid monitor as a stream: node load updates and clock ticks arrive, and every
micro-batch is one run of the monitor, at its latest tick or else its latest load update.

Each tick applies the batch's load updates to the node snapshot, then raises
OVERLOAD events, refreshes node statuses and resolves events open for more than
an hour, in that order. A node's snapshot remembers the number of its newest load update, so one that
arrives late changes nothing. The node snapshot, the open events and the last event
id live as tables written per batch, so a restarted stream continues from the last
finished tick.
In production the stream takes ``clock_ticks`` and a one-minute processing-time trigger,
so it also runs, and resolves stale events, while no load update arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import monitor
from wattline.operators.updates import merge_node_updates
from wattline.plans.numbering import number_rows
from wattline.sources import stores
from wattline.streaming.telemetry import AVAILABLE_NOW, batch_folder, read_inbox


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The table the previous micro-batch wrote under ``root``, if any."""
    return stores.read_if_exists(spark, batch_folder(root, batch_id - 1), None)


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream of the current time, one row (``ts``) a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ts"))


def start_grid_monitor(spark: SparkSession, inbox: str, nodes: DataFrame, events: DataFrame, out_dir: str,
                       checkpoint: str, ticks: DataFrame | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Every micro-batch is one run of the monitor. ``ticks`` is a stream of times (``ts``)
    to run at; without it the load updates' own times are used. A run carries forward, in tables written under
    its batch id, the node snapshot, the set of open events and the last event id,
    and reads only the previous batch's tables, so its cost does not grow with
    the number of runs before it."""
    node_root, new_root = f"{out_dir}/grid_node", f"{out_dir}/overload_events"
    res_root, open_root, ids_root = f"{out_dir}/resolved", f"{out_dir}/open_events", f"{out_dir}/last_event_id"

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = batch.agg(F.max(F.when(F.col("tick"), F.col("ts"))).alias("tick"), F.max("ts").alias("latest")).first()
        tick = seen["tick"] or seen["latest"]
        snap = _previous(spark, node_root, batch_id)
        open_events = _previous(spark, open_root, batch_id)
        last = _previous(spark, ids_root, batch_id)
        if snap is None:
            snap = nodes
            open_events = events.where(F.col("resolved_ts").isNull()).select(
                "event_id", "event_type", "event_ts", "resolved_ts")
            top = events.agg(F.max("event_id").alias("m")).first()["m"] or 0
        else:
            top = int(last.first()["event_id"])
        if tick is None:
            snap.write.mode("overwrite").parquet(batch_folder(node_root, batch_id))
            open_events.write.mode("overwrite").parquet(batch_folder(open_root, batch_id))
            spark.range(1).select(F.lit(top).cast("long").alias("event_id")).write.mode("overwrite").parquet(
                batch_folder(ids_root, batch_id))
            return
        as_of = F.lit(tick).cast("timestamp")
        updated = merge_node_updates(snap, batch.where(~F.col("tick")).select("node_id", "seq", "current_load_mw"))
        overloads = monitor.overload_events(updated, as_of)
        number_rows(overloads, [F.col("source_id")], int(top), "event_id").write.mode(
            "overwrite").parquet(batch_folder(new_root, batch_id))
        raised = spark.read.parquet(batch_folder(new_root, batch_id))
        updated.withColumn("node_status", monitor.refreshed_status()).write.mode("overwrite").parquet(
            batch_folder(node_root, batch_id))
        resolved = monitor.auto_resolve_events(open_events, as_of)
        resolved.write.mode("overwrite").parquet(batch_folder(res_root, batch_id))
        done = spark.read.parquet(batch_folder(res_root, batch_id)).select("event_id")
        still_open = open_events.join(done, "event_id", "left_anti").unionByName(
            raised.select("event_id", "event_type", "event_ts", "resolved_ts"))
        still_open.write.mode("overwrite").parquet(batch_folder(open_root, batch_id))
        reached = raised.agg(F.max("event_id").alias("m")).first()["m"]
        spark.range(1).select(F.lit(max(int(top), reached or 0)).cast("long").alias("event_id")).write.mode(
            "overwrite").parquet(batch_folder(ids_root, batch_id))

    arriving = read_inbox(spark, inbox, "load_change").withColumn("tick", F.lit(False))
    if ticks is not None:
        arriving = arriving.unionByName(ticks.select("ts", F.lit(True).alias("tick")), allowMissingColumns=True)
    return (arriving.writeStream.queryName("grid_monitor").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
