"""Each streaming job, replayed in several micro-batches with a stop and restart
from its checkpoint in the middle, ends with the same result as its batch form."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from compare import duck, norm
from wattline.jobs import analytics, streams
from wattline.jobs import stores as store_jobs
from wattline.sources.schemas import SCHEMAS
from wattline.streaming.monitor import start_grid_monitor
from wattline.streaming.replay import drain, replay
from wattline.streaming.telemetry import (
    node_alert_windows, read_inbox, start_ingest, start_node_alert_windows, watermark_heartbeat,
)


def _keys(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_stream_ingest_equals_batch_ingest(spark, odd, tmp_path):
    got = streams.telemetry_stream_ingest(spark, odd, out_dir=str(tmp_path / "s"))
    want = store_jobs.telemetry_batch_ingest(spark, odd, out_dir=str(tmp_path / "b"))
    assert _keys(got, got.columns) == _keys(want, got.columns)
    q1 = spark.read.parquet(str(tmp_path / "s" / "quarantine"))
    q2 = spark.read.parquet(str(tmp_path / "b" / "quarantine"))
    assert _keys(q1, ["reading_id", "reasons"]) == _keys(q2, ["reading_id", "reasons"])


def test_stream_rule_alerts_equal_batch_rules(spark, odd, tmp_path):
    out = str(tmp_path / "a")
    got = streams.telemetry_stream_alerts(spark, odd, out_dir=out)
    want = analytics.telemetry_rule_events(spark, odd)
    assert _keys(got, got.columns) == _keys(want, got.columns)
    ids = spark.read.parquet(f"{out}/events").select("event_id")
    assert ids.distinct().count() == ids.count() == want.count()
    status = spark.read.parquet(f"{out}/battery_status").select("node_id", "asset_id")
    batch = analytics.load_balance_dispatch(spark, odd).select("node_id", "asset_id")
    assert _keys(status, ["node_id", "asset_id"]) == _keys(batch, ["node_id", "asset_id"])


def test_revisable_alerts_equal_batch_flags(spark, odd, tmp_path):
    eff = streams.stream_efficiency_alerts(spark, odd, out_dir=str(tmp_path / "e"))
    want = analytics.efficiency_decay(spark, odd).where(F.col("efficiency_flag") == "ANOMALY")
    cols = ["reading_id", "asset_id", "ts", "efficiency_pct"]
    assert _keys(eff, cols) == _keys(want, cols)
    th = streams.stream_thermal_alerts(spark, odd, out_dir=str(tmp_path / "t"))
    want = analytics.thermal_anomalies(spark, odd).where(F.col("thermal_flag") != "NORMAL")
    cols = ["reading_id", "asset_id", "ts", "thermal_flag"]
    assert _keys(th, cols) == _keys(want, cols)


def test_soc_guard_equals_batch_events(spark, odd, tmp_path):
    got = streams.soc_stream_guard(spark, odd, out_dir=str(tmp_path / "g"))
    low = analytics.battery_low_events(spark, odd)
    full = analytics.battery_full_events(spark, odd)
    cols = ["source_id", "event_type", "asset_id", "old_soc", "new_soc", "severity", "event_ts"]
    assert _keys(got, cols) == _keys(low.unionByName(full), cols)
    idle = spark.read.parquet(str(tmp_path / "g" / "battery_status")).select("asset_id")
    batch_idle = analytics.battery_force_idle(spark, odd).select("asset_id")
    assert _keys(idle, ["asset_id"]) == _keys(batch_idle, ["asset_id"])


def test_wallet_stream_equals_batch_fold(spark, odd, tmp_path):
    got = streams.wallet_stream_ledger(spark, odd, out_dir=str(tmp_path / "w"))
    want = analytics.wallet_overdraft_guard(spark, odd)
    cols = ["txn_id", "prosumer_id", "accepted", "balance_after"]
    assert _keys(got, cols) == _keys(want, cols)
    assert got.select("txn_id").distinct().count() == got.count()


def test_node_windows_within_lateness_allowance(spark, sf01, tmp_path):
    got = streams.stream_node_alert_windows(spark, sf01, out_dir=str(tmp_path / "n"))
    assert got.select("node_id", "window_start").distinct().count() == got.count()
    con = duck(sf01)
    rows = con.execute("""
        WITH r AS (
          SELECT t.reading_id, t.ts, t.voltage, t.frequency_hz, a.grid_node_id AS node_id, n.current_load_mw,
            max(t.ts) OVER (ORDER BY t.reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
          FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) LEFT JOIN grid_node n ON n.node_id = a.grid_node_id
        ), v AS (
          SELECT *, seen IS NOT NULL AND ts < seen - INTERVAL 1 HOUR AS late FROM r
          WHERE ts IS NOT NULL AND voltage BETWEEN 190 AND 250 AND frequency_hz BETWEEN 45 AND 55
        ), e AS (
          SELECT node_id, ts, late FROM v WHERE voltage < 210 AND current_load_mw > 0
          UNION ALL SELECT node_id, ts, late FROM v WHERE voltage > 245
          UNION ALL SELECT node_id, ts, late FROM v WHERE frequency_hz < 49.5 OR frequency_hz > 50.5
        )
        SELECT node_id, time_bucket(INTERVAL 5 MINUTE, ts AT TIME ZONE 'UTC') AS ws, count(*) AS exact,
          count(*) FILTER (WHERE late) AS late
        FROM e GROUP BY ALL""").fetchall()
    exact = {(n, ws): (c, late) for n, ws, c, late in rows}
    ours = {(r["node_id"], r["window_start"]): r["events"] for r in got.collect()}
    assert set(ours) <= set(exact)
    for k, (c, late) in exact.items():
        assert 0 <= c - ours.get(k, 0) <= late, k
    # The heartbeat closes the last windows too.
    assert max(ws for _, ws in ours) == max(ws for _, ws in exact if ws.year < 2030)


def test_grid_monitor_stream_runs_ticks(spark, sf001, tmp_path):
    out = str(tmp_path / "m")
    got = streams.grid_monitor_stream(spark, sf001, out_dir=out)
    ids = [r["event_id"] for r in got.collect()]
    assert len(ids) == len(set(ids))
    nodes = spark.read.parquet(f"{out}/grid_node")
    assert nodes.where(F.col("node_status").isin("STRESSED", "NORMAL", "BLACKOUT", "MAINTENANCE")
                       | F.col("node_status").isNull()).count() > 0


def test_streams_do_not_depend_on_batch_boundaries(spark, sf001, tmp_path):
    # Three restarts and different micro-batch boundaries give the same final state.
    got = streams.wallet_stream_ledger(spark, sf001, out_dir=str(tmp_path / "w"), chunks=9)
    want = analytics.wallet_overdraft_guard(spark, sf001)
    cols = ["txn_id", "prosumer_id", "accepted", "balance_after"]
    assert _keys(got, cols) == _keys(want, cols)
    guard = streams.soc_stream_guard(spark, sf001, out_dir=str(tmp_path / "g"), chunks=11)
    batch = analytics.battery_low_events(spark, sf001).unionByName(analytics.battery_full_events(spark, sf001))
    cols = ["source_id", "event_type", "asset_id", "old_soc", "new_soc"]
    assert _keys(guard, cols) == _keys(batch, cols)


def _rows(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_chunks_are_published_in_parallel(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/telemetry.parquet").repartition(3)
    store = str(tmp_path / "store")
    replay(readings, "reading_id", str(tmp_path),
           lambda inbox: start_ingest(spark, inbox, store, str(tmp_path / "bad"), str(tmp_path / "c")), chunks=2)
    assert len(list(Path(tmp_path, "inbox").glob("*.parquet"))) == 6
    want = store_jobs.telemetry_batch_ingest(spark, sf001, out_dir=str(tmp_path / "b"))
    assert _keys(spark.read.parquet(store), ["reading_id"]) == _keys(want, ["reading_id"])


def test_a_wrong_clock_neither_closes_nor_repeats_a_window(spark, tmp_path):
    # Made-up readings: one clocked ten years ahead arrives before two of the same ordinary window.
    now, ahead = dt.datetime(2026, 2, 1, 12), dt.datetime(2036, 2, 1, 12)
    assets = _rows(spark, "energy_asset", [{"asset_id": 1, "grid_node_id": 7}])
    nodes = _rows(spark, "grid_node", [{"node_id": 7}])
    high = {"asset_id": 1, "voltage": Decimal(248), "frequency_hz": Decimal(50)}
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")

    def arrive(df):
        df.write.mode("append").parquet(inbox)
        drain(lambda: start_node_alert_windows(spark, inbox, assets, nodes, out, str(tmp_path / "c")))

    arrive(_rows(spark, "telemetry", [high | {"reading_id": 1, "ts": ahead}, high | {"reading_id": 2, "ts": now}]))
    arrive(_rows(spark, "telemetry", [high | {"reading_id": 3, "ts": now}, high | {"reading_id": 4, "ts": ahead}]))
    arrive(watermark_heartbeat(spark))
    got = {(r["node_id"], r["window_start"].year): r["events"] for r in node_alert_windows(spark, out).collect()}
    assert got == {(7, 2026): 2, (7, 2036): 2}
    assert node_alert_windows(spark, out).count() == 2


def test_monitor_runs_without_load_updates(spark, tmp_path):
    # Made-up node and event: the clock alone makes the monitor resolve what has been open for over an hour.
    nodes = _rows(spark, "grid_node", [{"node_id": 1, "node_status": "NORMAL", "max_load_mw": Decimal(10),
                                        "current_load_mw": Decimal(9)}])
    events = _rows(spark, "grid_event", [{"event_id": 5, "event_type": "OVERLOAD", "node_id": 1,
                                          "event_ts": dt.datetime(2026, 2, 1, 10)}])
    inbox, clock, out = str(tmp_path / "inbox"), str(tmp_path / "clock"), str(tmp_path / "out")
    _rows(spark, "load_change", []).write.parquet(inbox)
    _rows(spark, "load_change", [{"ts": dt.datetime(2026, 2, 1, 12)}]).write.parquet(clock)
    drain(lambda: start_grid_monitor(spark, inbox, nodes, events, out, str(tmp_path / "c"),
                                     ticks=read_inbox(spark, clock, "load_change").select("ts")))
    assert [r["event_id"] for r in spark.read.parquet(f"{out}/resolved").collect()] == [5]
    raised = spark.read.parquet(f"{out}/overload_events").collect()
    assert [(r["event_id"], r["source_id"]) for r in raised] == [(6, 1)]
    assert spark.read.parquet(f"{out}/grid_node").first()["node_status"] == "STRESSED"
