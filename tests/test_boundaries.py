"""Hand-built rows on and around every rule threshold. All rows here are made up
for the tests."""

import datetime as dt
from decimal import Decimal as D


from wattline.jobs.common import ts
from wattline.operators import billing, health, monitor, rules
from wattline.operators import telemetry as tel
from wattline.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _reading(rid, asset, sec, volt="230.000", freq="50.000", temp=None, power=None):
    return (rid, asset, T0 + dt.timedelta(seconds=sec), D(volt) if volt is not None else None,
            D(freq) if freq is not None else None, D(temp) if temp is not None else None,
            D(power) if power is not None else None, None, None)


def _asset(aid, atype="SOLAR", node=1, status="ACTIVE"):
    return (aid, atype, "maker", None, dt.date(2020, 1, 1), 0.0, 0.0, node, status, None, None)


def _node(nid, load="50.000", maxload="100.000", status="NORMAL"):
    return (nid, f"n{nid}", None, 0.0, 0.0, None, D(maxload) if maxload is not None else None,
            D(load) if load is not None else None, status)


def test_reading_validity_bounds(spark):
    rows = [_reading(1, 1, 0, volt="189.999"), _reading(2, 1, 1, volt="190.000"), _reading(3, 1, 2, volt="250.000"),
            _reading(4, 1, 3, volt="250.001"), _reading(5, 1, 4, freq="44.999"), _reading(6, 1, 5, freq="45.000"),
            _reading(7, 1, 6, freq="55.000"), _reading(8, 1, 7, freq="55.001"), _reading(9, 1, 8, volt=None, freq=None)]
    got = {r["reading_id"]: r["reasons"] for r in tel.reading_violations(_df(spark, "telemetry", rows)).collect()}
    assert got == {1: ["VOLTAGE_RANGE"], 4: ["VOLTAGE_RANGE"], 5: ["FREQUENCY_RANGE"], 8: ["FREQUENCY_RANGE"],
                   9: ["VOLTAGE_NULL", "FREQUENCY_NULL"]}


def test_efficiency_thresholds(spark):
    # Rating 100 kW: ten readings at 50 % then one at 40 %, and a drop below the
    # mean by more than 10 points; equal timestamps are ordered by reading_id.
    powers = ["50.000"] * 10 + ["39.000", "50.000"]
    rows = [_reading(i + 1, 1, i if i != 11 else 10, power=p) for i, p in enumerate(powers)]
    rows += [_reading(100, 2, 0, power="10.000"), _reading(101, 1, 5, power=None)]
    t = _df(spark, "telemetry", rows)
    assets = _df(spark, "energy_asset", [_asset(1), _asset(2)])
    gen = spark.createDataFrame([(1, D("100.000"), D("20.00"), 1, None), (2, D("0.000"), D("20.00"), 1, None)],
                                SCHEMAS["generation_asset"])
    got = {r["reading_id"]: r for r in tel.efficiency_decay(t, assets, gen).collect()}
    assert 101 not in got
    assert got[10]["efficiency_flag"] == "NORMAL" and got[10]["rolling_avg_eff_10"] == D("50.00")
    # 39 against a mean of (9 * 50 + 39) / 10 = 48.9: exactly 9.9 below, not an anomaly.
    assert got[11]["efficiency_pct"] == D("39.00") and got[11]["efficiency_flag"] == "NORMAL"
    assert got[11]["rolling_avg_eff_10"] == D("48.90")
    assert got[100]["efficiency_pct"] is None and got[100]["efficiency_flag"] == "NORMAL"
    # Reading 12 shares its timestamp with reading 11 and comes after it.
    assert got[12]["rolling_avg_eff_10"] == D("48.90")


def test_drop_of_exactly_ten_points_is_not_an_anomaly(spark):
    rows = [_reading(1, 1, 0, power="60.000"), _reading(2, 1, 1, power="40.000")]
    t = _df(spark, "telemetry", rows)
    assets = _df(spark, "energy_asset", [_asset(1)])
    gen = spark.createDataFrame([(1, D("100.000"), D("20.00"), 1, None)], SCHEMAS["generation_asset"])
    got = {r["reading_id"]: r for r in tel.efficiency_decay(t, assets, gen).collect()}
    assert got[2]["efficiency_delta"] == D("-10.00") and got[2]["efficiency_flag"] == "NORMAL"


def test_thermal_thresholds(spark):
    rows = [
        _reading(1, 1, 0, temp="40.00"), _reading(2, 1, 60, temp="45.00"),        # +5.00 in 60 s: no spike
        _reading(3, 1, 120, temp="50.01"),                                         # +5.01 in 60 s: spike
        (4, 1, T0 + dt.timedelta(seconds=180, milliseconds=999), D("230.000"), D("50.000"), D("55.02"), None, None, None),
        _reading(5, 1, 242, temp="80.00"),                                         # +24.98 in 61 s: not a spike
        _reading(6, 1, 243, temp="80.01"),                                         # over 80 but +0.01
        _reading(7, 1, 244, temp="90.00"),                                         # spike above 80 stays a spike
        _reading(8, 1, 245, temp=None),                                            # no temperature: skipped
        _reading(9, 1, 246, temp="96.00"),
    ]
    got = {r["reading_id"]: r for r in tel.thermal_anomalies(_df(spark, "telemetry", rows)).collect()}
    assert 8 not in got
    assert got[2]["thermal_flag"] == "NORMAL" and got[3]["thermal_flag"] == "THERMAL_SPIKE"
    assert got[4]["secs_since_prev"] == 60 and got[4]["thermal_flag"] == "THERMAL_SPIKE"
    assert got[5]["secs_since_prev"] == 61 and got[5]["thermal_flag"] == "NORMAL"
    assert got[6]["thermal_flag"] == "OVER_TEMP" and got[7]["thermal_flag"] == "THERMAL_SPIKE"
    assert got[9]["prev_temp"] == D("90.00") and got[7]["next_temp"] == D("96.00")
    assert got[1]["prev_temp"] is None and got[9]["next_temp"] is None


def test_reading_rule_thresholds_and_dispatch(spark):
    rows = [_reading(1, 10, 0, volt="209.999"), _reading(2, 10, 1, volt="210.000"), _reading(3, 10, 2, volt="245.000"),
            _reading(4, 10, 3, volt="245.001"), _reading(5, 10, 4, freq="49.499"), _reading(6, 10, 5, freq="49.500"),
            _reading(7, 10, 6, freq="50.500"), _reading(8, 10, 7, freq="50.501"),
            _reading(9, 20, 8, volt="200.000"), _reading(10, 30, 9, volt="200.000"), _reading(11, 99, 10, volt="250.000")]
    t = _df(spark, "telemetry", rows)
    assets = _df(spark, "energy_asset", [
        _asset(10, node=1), _asset(20, node=2), _asset(30, node=3),
        _asset(41, "BATTERY", 1), _asset(42, "BATTERY", 1), _asset(43, "BATTERY", 1, "DISCHARGING"),
        _asset(44, "BATTERY", 1), _asset(45, "BATTERY", 1, "FAULT"), _asset(46, "BATTERY", 1)])
    nodes = _df(spark, "grid_node", [_node(1), _node(2, load="0.000"), _node(3, load=None)])
    storage = spark.createDataFrame(
        [(a, D("10.000"), D(s), 0, "LFP", None, None) for a, s in
         [(41, "20.00"), (42, "20.01"), (43, "50.00"), (44, "90.00"), (45, "90.00"), (46, "90.00")]],
        SCHEMAS["storage_asset"])
    ev = {(r["source_id"], r["event_type"]): r for r in rules.telemetry_rule_events(t, assets, nodes).collect()}
    assert set(ev) == {(1, "LOAD_BALANCE"), (4, "VOLTAGE_SAG"), (5, "FREQ_DEVIATION"), (8, "FREQ_DEVIATION"),
                       (11, "VOLTAGE_SAG")}
    assert ev[(11, "VOLTAGE_SAG")]["node_id"] is None
    d = {r["asset_id"]: r["old_status"] for r in rules.load_balance_dispatch(t, assets, nodes, storage).collect()}
    assert d == {42: "ACTIVE", 43: "DISCHARGING", 44: "ACTIVE"}


def test_charge_guard_thresholds(spark):
    socs = ["11.00", "10.00", "9.00", "11.00", "10.00", "94.00", "95.00", "96.00", "101.00", "94.00"]
    feed = spark.createDataFrame([(i + 1, 1, T0 + dt.timedelta(seconds=i), D(s)) for i, s in enumerate(socs)],
                                 SCHEMAS["soc_change"])
    storage = spark.createDataFrame([(1, D("10.000"), D("50.00"), 0, "LFP", None, None)], SCHEMAS["storage_asset"])
    low = sorted(r["source_id"] for r in rules.battery_low_events(feed, storage).collect())
    full = sorted(r["source_id"] for r in rules.battery_full_events(feed, storage).collect())
    assert low == [2, 5] and full == [7]
    assets = _df(spark, "energy_asset", [_asset(1, "BATTERY", 1, "FAULT")])
    idle = rules.battery_force_idle(rules.battery_low_events(feed, storage), assets).collect()
    assert [(r["old_status"], r["new_status"], r["low_events"]) for r in idle] == [("FAULT", "IDLE", 2)]


def test_monitor_thresholds(spark):
    nodes = _df(spark, "grid_node", [
        _node(1, "84.900"), _node(2, "85.000"), _node(3, "94.900"), _node(4, "95.000"),
        _node(5, "99.000", status="BLACKOUT"), _node(6, "99.000", status="MAINTENANCE"), _node(7, "99.000", status=None),
        _node(8, "99.000", status="UNKNOWN"), _node(9, "10.000", maxload="0.000", status="STRESSED")])
    at = ts("2026-02-08 23:58:00")
    over = {r["node_id"]: r["severity"] for r in monitor.overload_events(nodes, at).collect()}
    assert over == {2: "WARNING", 3: "WARNING", 4: "CRITICAL", 6: "CRITICAL", 8: "CRITICAL"}
    st = {r["node_id"]: r["new_status"] for r in monitor.node_status_refresh(nodes).collect()}
    assert st == {1: "NORMAL", 2: "STRESSED", 3: "STRESSED", 4: "STRESSED", 5: "BLACKOUT", 6: "MAINTENANCE",
                  7: None, 8: "STRESSED", 9: "NORMAL"}
    hour_before = dt.datetime(2026, 2, 8, 22, 58, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([
        (1, "OVERLOAD", 1, None, "WARNING", hour_before, None, None, "EVENT_SCHEDULER"),
        (2, "OVERLOAD", 1, None, "WARNING", hour_before - dt.timedelta(milliseconds=1), None, None, "EVENT_SCHEDULER"),
        (3, "BLACKOUT", 1, None, "CRITICAL", hour_before - dt.timedelta(days=3), None, None, "MANUAL"),
        (4, "OVERLOAD", 1, None, "WARNING", None, None, None, "EVENT_SCHEDULER"),
    ], SCHEMAS["grid_event"])
    assert [r["event_id"] for r in monitor.auto_resolve_events(events, at).collect()] == [2]


def test_tariff_hours(spark):
    hours = [(6, 59), (7, 0), (16, 59), (17, 0), (21, 59), (22, 0), (0, 0)]
    rows = [(i + 1, 1, 1, "ENERGY_IN", D("1.0000"), D("0.100000"), "PEAK",
             dt.datetime(2026, 2, 1, h, m, 59, tzinfo=dt.timezone.utc), "COMMITTED", None)
            for i, (h, m) in enumerate(hours)]
    txns = _df(spark, "energy_transaction", rows)
    accounts = spark.createDataFrame([(1, "a", "a@x", 1, D("0"), None, dt.date(2025, 1, 1), True)],
                                     SCHEMAS["prosumer_account"])
    got = {r["txn_id"]: (r["tou_period"], r["running_daily_total"]) for r in billing.tou_billing(txns, accounts).collect()}
    assert [got[i + 1][0] for i in range(7)] == ["OFF_PEAK", "SHOULDER", "SHOULDER", "PEAK", "PEAK", "OFF_PEAK",
                                                 "OFF_PEAK"]
    # Day order: 00:00, 06:59, 07:00, 16:59, 17:00, 21:59, 22:00.
    assert got[6][1] == D("1.0400") and got[7][1] == D("0.0800")


def test_battery_ranking_ties_and_cycles(spark):
    assets = _df(spark, "energy_asset", [_asset(a, "BATTERY", 1, s) for a, s in
                                         [(1, "ACTIVE"), (2, "IDLE"), (3, "ACTIVE"), (4, "MAINTENANCE")]])
    storage = spark.createDataFrame([
        (1, D("1.000"), D("50.00"), 6000, None, None, None), (2, D("1.000"), D("50.00"), 7000, None, None, None),
        (3, D("1.000"), D("40.00"), 4000, None, None, None), (4, D("1.000"), D("50.00"), None, None, None, None),
    ], SCHEMAS["storage_asset"])
    nodes = _df(spark, "grid_node", [_node(1)])
    got = {r["asset_id"]: (r["battery_health_score"], r["health_rank"])
           for r in health.battery_health_ranking(assets, storage, nodes, ts("2026-02-08 23:58:00")).collect()}
    # Bases: 20, 20, 16 + 10 = 26, NULL; ties share a rank and NULL ranks last.
    assert got == {1: (D("50.0"), 2), 2: (D("45.0"), 2), 3: (D("56.0"), 1), 4: (None, 4)}
