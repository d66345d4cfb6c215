"""Approximate queries stay within their stated error bounds against exact
values computed with DuckDB."""

import math

import pytest

from compare import duck
from wattline.jobs import analytics

VALID = ("asset_id IS NOT NULL AND ts IS NOT NULL AND voltage BETWEEN 190 AND 250 "
         "AND frequency_hz BETWEEN 45 AND 55")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_voltage_quantiles_within_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r["node_id"], r["day"]): r for r in analytics.node_voltage_quantiles(spark, tables).collect()}
    con = duck(tables)
    rows = con.execute(f"""
        SELECT a.grid_node_id AS node_id, CAST(t.ts AT TIME ZONE 'UTC' AS DATE) AS day, list(t.voltage ORDER BY t.voltage)
        FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) WHERE {VALID} GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for node, day, vs in rows:
        g = got[(node, day)]
        n = len(vs)
        assert g["readings"] == n
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            target = math.ceil(q * n)
            slack = 1 + 0.01 * n
            lo, hi = max(1, math.floor(target - slack)), min(n, math.ceil(target + slack))
            allowed = set(vs[lo - 1:hi])
            assert g[col] in allowed, (node, day, col)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_reporting_assets_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r["node_id"], r["hour"]): r for r in analytics.reporting_assets_per_node_hour(spark, tables).collect()}
    con = duck(tables)
    rows = con.execute(f"""
        SELECT a.grid_node_id, timezone('UTC', date_trunc('hour', t.ts AT TIME ZONE 'UTC')), count(*), count(DISTINCT t.asset_id)
        FROM telemetry t LEFT JOIN energy_asset a USING (asset_id) WHERE {VALID} GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for node, hour, n, exact in rows:
        g = got[(node, hour.replace(tzinfo=None))]
        assert g["readings"] == n
        assert abs(g["assets_est"] - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["asset_id"]: r["readings_est"] for r in analytics.chatty_sensor_heavy_hitters(spark, tables).collect()}
    con = duck(tables)
    n = con.execute("SELECT count(*) FROM telemetry").fetchone()[0]
    exact = dict(con.execute("SELECT asset_id, count(*) FROM telemetry GROUP BY 1").fetchall())
    for a, c in exact.items():
        if c > 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - exact[a]) <= 0.001 * n
