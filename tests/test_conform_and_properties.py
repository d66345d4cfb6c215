"""Conforming loose input, and properties: monitor and settlement steps are
idempotent, and per-asset windows do not depend on slice width or partitioning."""

from decimal import Decimal

from pyspark.sql import functions as F

from compare import norm
from wattline.jobs.common import ts
from wattline.operators import billing, monitor
from wattline.operators import telemetry as tel
from wattline.sources.conform import conform
from wattline.sources.tables import Tables


def test_conform_casts_defaults_and_reports(spark):
    # Made-up loose rows for the test: numbers as text, a value that does not fit,
    # a missing optional column and an extra column.
    raw = spark.createDataFrame(
        [("1", "Node A", "1.5", "2.5", "100.25", "NORMAL", "x"),
         ("2", "Node B", "oops", "2.5", "100", None, "y")],
        "node_id string, node_name string, lon string, lat string, max_load_mw string, node_status string, extra string",
    )
    got = {r["node_id"]: r for r in conform(raw, "grid_node").collect()}
    assert got[1]["lon"] == 1.5 and got[1]["max_load_mw"] == Decimal("100.250")
    assert got[1]["node_type"] == "SUBSTATION" and got[1]["current_load_mw"] == Decimal("0.000")
    assert got[1]["service_radius_km"] == Decimal("5.000") and got[1]["conform_errors"] == []
    assert got[2]["lon"] is None and got[2]["conform_errors"] == ["lon"]
    assert got[2]["node_status"] is None
    assert "extra" not in got[1].asDict()


def test_status_refresh_and_resolution_are_idempotent(spark, odd):
    t = Tables(spark, odd)
    once = t.grid_node.withColumn("node_status", monitor.refreshed_status())
    twice = monitor.node_status_refresh(once)
    assert twice.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).count() == 0
    at = ts("2026-02-08 23:58:00")
    resolved = monitor.auto_resolve_events(t.grid_event, at).select("event_id", F.col("resolved_ts").alias("_r"))
    after = t.grid_event.join(resolved, "event_id", "left").withColumn(
        "resolved_ts", F.coalesce("_r", "resolved_ts")).drop("_r")
    assert monitor.auto_resolve_events(after, at).count() == 0


def test_settlement_is_idempotent(spark, odd):
    t = Tables(spark, odd)
    at = ts("2026-02-08 23:58:00")
    first = billing.settle_pending(t.energy_transaction, at).select("txn_id", "new_status")
    settled = billing.unique_transactions(t.energy_transaction).join(first, "txn_id").withColumn(
        "txn_status", F.col("new_status")).drop("new_status")
    second = billing.settle_pending(settled, at)
    assert second.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).count() == 0


def test_windows_ignore_slice_width_and_partitioning(spark, odd):
    t = Tables(spark, odd)
    base = tel.efficiency_decay(t.telemetry, t.energy_asset, t.generation_asset)
    cols = base.columns
    want = sorted(tuple(norm(r[c]) for c in cols) for r in base.collect())
    for seconds in (60, 86400 * 30):
        shuffled = t.telemetry.repartition(7, F.rand(seed=seconds))
        got = tel.efficiency_decay(shuffled, t.energy_asset, t.generation_asset, bucket_seconds=seconds)
        assert sorted(tuple(norm(r[c]) for c in cols) for r in got.collect()) == want
    th = tel.thermal_anomalies(t.telemetry)
    th2 = tel.thermal_anomalies(t.telemetry.repartition(5), bucket_seconds=17)
    cols = th.columns
    assert sorted(tuple(norm(r[c]) for c in cols) for r in th.collect()) == sorted(
        tuple(norm(r[c]) for c in cols) for r in th2.collect())
