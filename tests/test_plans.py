"""Plan checks: batch queries stay on the JVM (no Python UDF), never form a
Cartesian product, and per-asset windows are split by time slices."""

import re

import pytest

from wattline.jobs import analytics
from wattline.operators import telemetry as tel
from wattline.sources.tables import Tables
from wattline.streaming.telemetry import current_alerts

PYTHON_BACKED = {"wallet_overdraft_guard", "chatty_sensor_heavy_hitters", "nearest_batteries", "blackout_dispatch",
                 "assign_event_ids"}
BATCH = sorted(n for n in dir(analytics) if not n.startswith("_") and callable(getattr(analytics, n))
               and getattr(getattr(analytics, n), "__module__", "") == analytics.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(analytics, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_BACKED:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_asset_windows_are_time_sliced(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(tel.efficiency_decay(t.telemetry, t.energy_asset, t.generation_asset))
    assert "_bucket" in plan and "WindowGroupLimit" in plan
    plan = _plan(tel.thermal_anomalies(t.telemetry))
    assert "_bucket" in plan


def _sorts_what_it_scans(df) -> bool:
    """Whether the plan sorts rows in the tasks that scan them, before any exchange."""
    above = []  # the operators above the current line, with their indentation
    for line in _plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, name) for d, name in above if d < depth]
        if "FileScan" in line and next((n for _, n in reversed(above) if n in ("Sort", "Exchange")), None) == "Sort":
            return True
        above.append((depth, re.sub(r"^\*\(\d+\) ", "", line.lstrip(" :+-")).split(" ")[0]))
    return False


def test_no_task_sorts_all_that_it_scans(spark, sf001):
    t = Tables(spark, sf001)
    assert _sorts_what_it_scans(t.telemetry.sortWithinPartitions("ts"))
    assert not _sorts_what_it_scans(tel.efficiency_decay(t.telemetry, t.energy_asset, t.generation_asset))
    assert not _sorts_what_it_scans(tel.thermal_anomalies(t.telemetry))


def test_the_latest_verdicts_are_not_sorted_where_they_are_scanned(spark, tmp_path):
    spark.sql("""select 1L reading_id, 1L asset_id, timestamp'2026-02-01' ts, 9.00BD efficiency_pct, id = 1 alert, 'OVER_TEMP' flag, id batch_id
                 from range(2)""").write.partitionBy("batch_id").parquet(str(tmp_path / "verdicts"))
    alerts = current_alerts(spark, str(tmp_path))
    assert alerts.count() == 1
    assert not _sorts_what_it_scans(alerts)


def test_invoice_prunes_by_time_range(spark, sf001):
    plan = _plan(analytics.net_meter_invoice(spark, sf001))
    assert "PushedFilters" in plan and "txn_ts" in plan


def test_prosumer_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(analytics.prosumer_ledger(spark, sf001))
        assert "In(prosumer_id, [1,2,3])" in plan
        plan = _plan(analytics.net_meter_invoice(spark, sf001))
        assert "EqualTo(prosumer_id,1)" in plan or "In(prosumer_id, [1])" in plan
        assert "GreaterThanOrEqual(txn_ts," in plan and "LessThan(txn_ts," in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
