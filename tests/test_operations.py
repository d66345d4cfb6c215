"""Operating days follow one another, and the tables that a job writes serve the next run.
The grid, its batteries and its feeds are made up for the tests."""

import datetime as dt
import shutil
from decimal import Decimal

import pytest

from wattline.jobs import operations, stores
from wattline.jobs.operations import daily_operations
from wattline.sources.schemas import ALL_TABLES, SCHEMAS
from wattline.sources.tables import Tables

GRID = {
    "grid_node": [{"node_id": 1, "node_status": "NORMAL", "max_load_mw": Decimal(10), "current_load_mw": Decimal(1)}],
    "energy_asset": [{"asset_id": i, "asset_type": "BATTERY", "grid_node_id": 1, "asset_status": "ACTIVE",
                      "lat": 0.0, "lon": 0.0} for i in (1, 2)],
    "storage_asset": [{"asset_id": 1, "current_soc": Decimal(60)}, {"asset_id": 2, "current_soc": Decimal(15)}],
    "grid_event": [{"event_id": 7, "event_type": "MAINTENANCE", "node_id": 1}],
    "soc_change": [{"seq": 1, "asset_id": 2, "ts": dt.datetime(2026, 2, 1, 1), "new_soc": Decimal(5)}],
    "load_change": [{"seq": 1, "node_id": 1, "ts": dt.datetime(2026, 2, 1, 2), "current_load_mw": Decimal(9)},
                    {"seq": 2, "node_id": 1, "ts": dt.datetime(2026, 2, 2, 2), "current_load_mw": Decimal(2)}],
    "telemetry": [{"reading_id": 1, "asset_id": 1, "ts": dt.datetime(2026, 2, 1, 3), "voltage": Decimal(200),
                   "frequency_hz": Decimal(50)}],
    "blackout_incident": [{"incident_id": 1, "node_id": 1, "lat": 0.0, "lon": 0.0,
                           "reported_ts": dt.datetime(2026, 2, 2, 12)}],
    "energy_transaction": [{"txn_id": i, "prosumer_id": 1, "txn_ts": dt.datetime(2026, 2, 8 - i, 12),
                            "txn_status": "PENDING"} for i in (0, 1)],
}


@pytest.fixture(scope="module")
def grid(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("grid"))
    for name in ALL_TABLES:
        columns = SCHEMAS[name].fieldNames()
        rows = [tuple(r.get(c) for c in columns) for r in GRID.get(name, [])]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_days_build_on_each_other(spark, grid, tmp_path):
    whole = daily_operations(spark, grid, "2026-02-01", "2026-02-02", out_dir=f"{tmp_path}/whole")
    first, second = sorted(tuple(r) for r in whole.collect())
    # A low battery goes idle, the other one discharges, and the busy node has an overload event open.
    assert first == (dt.date(2026, 2, 1), 1, Decimal(9), "STRESSED", 1, 1, 1)
    # The overload is resolved; the blackout stays open.
    assert second == (dt.date(2026, 2, 2), 1, Decimal(2), "BLACKOUT", 1, 1, 1)
    log = Tables(spark, f"{tmp_path}/whole/tables/2026-02-02").grid_event.orderBy("event_id").collect()
    assert [(r["event_id"], r["event_type"]) for r in log] == [
        (7, "MAINTENANCE"), (8, "BATTERY_LOW"), (9, "LOAD_BALANCE"), (10, "OVERLOAD"), (11, "BLACKOUT")]

    daily_operations(spark, grid, "2026-02-01", "2026-02-01", out_dir=f"{tmp_path}/split")
    rest = daily_operations(spark, grid, "2026-02-02", "2026-02-02", f"{tmp_path}/split/tables/2026-02-01",
                            f"{tmp_path}/rest")
    assert [tuple(r) for r in rest.collect()] == [second]


def test_days_do_not_scan_the_given_readings_again(spark, grid, tmp_path, monkeypatch):
    own, run_day = shutil.copytree(grid, f"{tmp_path}/grid"), operations._run_day

    def without_readings(*args):
        spark.createDataFrame([], SCHEMAS["telemetry"]).write.mode("overwrite").parquet(f"{own}/telemetry.parquet")
        return run_day(*args)

    monkeypatch.setattr(operations, "_run_day", without_readings)
    day = daily_operations(spark, own, "2026-02-01", "2026-02-01", out_dir=f"{tmp_path}/out").first()
    assert (day["idle_assets"], day["discharging_assets"]) == (1, 1)


def test_written_tables_serve_the_next_run(spark, grid, tmp_path):
    stores.daily_settlement(spark, grid, out_dir=f"{tmp_path}/s")
    ledger = Tables(spark, f"{tmp_path}/s/tables").energy_transaction.collect()
    assert {r["txn_id"]: r["txn_status"] for r in ledger} == {0: "COMMITTED", 1: "PENDING"}

    stores.blackout_response(spark, grid, out_dir=f"{tmp_path}/b")
    after = Tables(spark, f"{tmp_path}/b/tables")
    assert after.grid_node.first()["node_status"] == "BLACKOUT"
    assert {r["asset_id"]: r["asset_status"] for r in after.energy_asset.collect()} == {1: "DISCHARGING", 2: "ACTIVE"}
    assert {r["event_id"]: r["event_type"] for r in after.grid_event.collect()} == {7: "MAINTENANCE", 8: "BLACKOUT"}

    stores.grid_monitor_tick(spark, f"{tmp_path}/b/tables", out_dir=f"{tmp_path}/t")
    ticked = Tables(spark, f"{tmp_path}/t/tables")
    assert ticked.grid_node.first()["node_status"] == "BLACKOUT"
    assert {r["event_id"]: r["resolved_ts"] for r in ticked.grid_event.collect()} == {7: None, 8: None}
