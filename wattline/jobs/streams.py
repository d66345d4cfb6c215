"""Streaming jobs run as replays of the stored tables.

Each job publishes its input table into an inbox in arrival order (reading_id,
seq or txn_id), chunk by chunk, and after each chunk runs the streaming query from
one checkpoint with the ``availableNow`` trigger, i.e. with a stop and restart
between chunks. In production the same ``start_*`` functions read a live inbox with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.jobs.common import open_tables
from wattline.session import new_run_dir
from wattline.sources import stores
from wattline.streaming import monitor as monitor_stream
from wattline.streaming import ordering, state, telemetry
from wattline.streaming.replay import drain, replay

EVENT_OUT = ["source_id", "event_type", "node_id", "asset_id", "severity", "event_ts", "resolved_ts",
             "description", "triggered_by"]


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str, str]:
    out = out_dir or new_run_dir(spark, job)
    return out, f"{out}/replay", f"{out}/checkpoint"


def _replay_in_order(spark: SparkSession, df: DataFrame, key: str, table: str, out: str, work: str,
                     start: Callable[[str], StreamingQuery], chunks: int) -> None:
    """Replay a table through a job that reads its feed in order, then give up waiting for missing numbers."""

    def both(inbox: str, **options) -> StreamingQuery:
        drain(lambda: ordering.start_ordering(spark, inbox, table, key, f"{out}/feed", f"{out}/feed_checkpoint", **options))
        return start(ordering.in_order(f"{out}/feed"))

    replay(df, key, work, both, chunks)
    df.limit(0).write.mode("append").parquet(f"{work}/inbox")  # an empty file, which starts one more batch
    drain(lambda: both(f"{work}/inbox", patience_seconds=0))


def telemetry_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            chunks: int = 4) -> DataFrame:
    """Arriving readings validated into the month store and the quarantine; returns
    the store's content after the stream has drained."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "telemetry_stream_ingest", out_dir)
    store, quarantine = f"{out}/store", f"{out}/quarantine"
    replay(t.telemetry, "reading_id", work,
           lambda inbox: telemetry.start_ingest(spark, inbox, store, quarantine, ckpt), chunks)
    return stores.read_store(spark, store)


def telemetry_stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            chunks: int = 4) -> DataFrame:
    """Reading-rule events from arriving readings, logged with new event ids, and
    load-balance dispatch written per batch; returns the logged events."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "telemetry_stream_alerts", out_dir)
    top = t.grid_event.agg(F.max("event_id").alias("m")).first()["m"] or 0
    replay(t.telemetry, "reading_id", work,
           lambda inbox: telemetry.start_rule_alerts(spark, inbox, t.energy_asset, t.grid_node, t.storage_asset,
                                                     int(top), out, ckpt), chunks)
    return telemetry.logged_events(spark, out).select(*EVENT_OUT)


def stream_efficiency_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             chunks: int = 4) -> DataFrame:
    """Efficiency anomalies flagged as readings arrive, revised by late readings."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "stream_efficiency_alerts", out_dir)
    replay(t.telemetry, "reading_id", work,
           lambda inbox: telemetry.start_revisable_alerts(spark, "efficiency", inbox, t.energy_asset,
                                                          t.generation_asset, out, ckpt, context_rows=9), chunks)
    return telemetry.current_alerts(spark, out).select("reading_id", "asset_id", "ts", "efficiency_pct")


def stream_thermal_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          chunks: int = 4) -> DataFrame:
    """Thermal spikes and over-temperature readings flagged as readings arrive,
    revised by late readings."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "stream_thermal_alerts", out_dir)
    replay(t.telemetry, "reading_id", work,
           lambda inbox: telemetry.start_revisable_alerts(spark, "thermal", inbox, t.energy_asset,
                                                          t.generation_asset, out, ckpt, context_rows=1), chunks)
    return telemetry.current_alerts(spark, out).select("reading_id", "asset_id", "ts",
                                                       F.col("flag").alias("thermal_flag"))


def stream_node_alert_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              chunks: int = 4) -> DataFrame:
    """Five-minute event counts per node, each window appended once when the
    watermark closes it. After the replay a heartbeat closes the last windows."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "stream_node_alert_windows", out_dir)

    def start(inbox: str):
        return telemetry.start_node_alert_windows(spark, inbox, t.energy_asset, t.grid_node, out, ckpt)

    replay(t.telemetry, "reading_id", work, start, chunks)
    telemetry.watermark_heartbeat(spark).write.mode("append").parquet(f"{work}/inbox")
    drain(lambda: start(f"{work}/inbox"))
    drain(lambda: start(f"{work}/inbox"))
    return telemetry.node_alert_windows(spark, out)


def soc_stream_guard(spark: SparkSession, tables_dir: str, out_dir: str | None = None, chunks: int = 4) -> DataFrame:
    """Low and full charge events from arriving charge changes, with each battery's
    last charge kept in the state store; batteries that went low are set IDLE."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "soc_stream_guard", out_dir)
    _replay_in_order(spark, t.soc_change, "seq", "soc_change", out, work,
                     lambda feed: state.start_soc_guard(spark, feed, t.storage_asset, t.energy_asset, out, ckpt), chunks)
    ev = stores.read_if_exists(spark, f"{out}/events", None)
    if ev is None:
        return spark.createDataFrame([], state.SOC_EVENT_SCHEMA)
    return ev.select(*state.SOC_EVENT_SCHEMA.fieldNames())


def wallet_stream_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         chunks: int = 4) -> DataFrame:
    """Arriving transactions posted to wallets in order with the overdraft floor;
    writes the posted ledger and the final wallet balances. Returns one row per
    posted transaction id."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "wallet_stream_ledger", out_dir)
    _replay_in_order(spark, t.energy_transaction, "txn_id", "energy_transaction", out, work,
                     lambda feed: state.start_wallet_ledger(spark, feed, t.prosumer_account, t.energy_asset, out, ckpt), chunks)
    stores.write_table(state.final_wallets(spark, out, t.prosumer_account), f"{out}/wallets")
    return spark.read.parquet(f"{out}/postings").select("txn_id", "prosumer_id", "accepted", "gross_amount",
                                                        "balance_after")


def grid_monitor_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        chunks: int = 4) -> DataFrame:
    """Monitor ticks driven by arriving node load updates; returns every OVERLOAD
    event raised, with the tick time as event time and its event id."""
    t = open_tables(spark, tables_dir)
    out, work, ckpt = _dirs(spark, "grid_monitor_stream", out_dir)
    replay(t.load_change, "seq", work,
           lambda inbox: monitor_stream.start_grid_monitor(spark, inbox, t.grid_node, t.grid_event, out, ckpt),
           chunks)
    ev = stores.read_if_exists(spark, f"{out}/overload_events", None)
    if ev is None:
        return spark.createDataFrame([], "event_id long")
    return ev.select("event_id", *EVENT_OUT, "batch_id")
