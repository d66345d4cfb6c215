"""Order-dependent and spatial jobs against brute-force versions written here."""

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wattline.jobs import analytics
from wattline.jobs import stores as store_jobs
from wattline.operators import billing
from wattline.sources.tables import Tables


def _fold(accounts, assets, txns):
    """Brute-force wallet posting in txn_id order with Decimal arithmetic."""
    bal = {r["prosumer_id"]: r["wallet_balance"] for r in accounts}
    known_assets = {r["asset_id"] for r in assets}
    out = {}
    seen = set()
    for t in sorted(txns, key=lambda r: r["txn_id"]):
        if t["txn_id"] in seen:
            continue
        seen.add(t["txn_id"])
        pid = t["prosumer_id"]
        b = bal.get(pid)
        ok = t["energy_kwh"] is not None and t["energy_kwh"] > 0 and t["asset_id"] in known_assets and pid in bal
        if not ok:
            out[t["txn_id"]] = (False, b)
            continue
        if t["txn_type"] in ("ENERGY_IN", "ENERGY_OUT"):
            sign = 1 if t["txn_type"] == "ENERGY_IN" else -1
            new = (b + sign * t["energy_kwh"] * t["unit_price"]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if new < -9999:
                out[t["txn_id"]] = (False, b)
            else:
                bal[pid] = new
                out[t["txn_id"]] = (True, new)
        else:
            out[t["txn_id"]] = (True, b)
    return out


def test_overdraft_guard_equals_brute_force(spark, odd):
    t = Tables(spark, odd)
    got = {r["txn_id"]: (r["accepted"], r["balance_after"]) for r in analytics.wallet_overdraft_guard(spark, odd).collect()}
    want = _fold(t.prosumer_account.collect(), t.energy_asset.collect(), t.energy_transaction.collect())
    assert got == want


def test_overdraft_guard_on_built_edge_rows(spark):
    # Made-up accounts and postings for the test: a tie in rounding, a debit that
    # would break the floor followed by a smaller one that fits, unknown keys.
    accounts = spark.createDataFrame(
        [(1, Decimal("1.0000")), (2, Decimal("-9990.0000")), (3, Decimal("-12000.0000"))],
        "prosumer_id long, wallet_balance decimal(12,4)").select(
        "prosumer_id", F.lit("x").alias("full_name"), "wallet_balance")
    assets = spark.createDataFrame([(10,)], "asset_id long")
    rows = [
        (1, 1, 10, "ENERGY_OUT", Decimal("0.0005"), Decimal("0.100000")),   # 1.0000 - 0.00005 -> 1.0000
        (2, 2, 10, "ENERGY_OUT", Decimal("20.0000"), Decimal("1.000000")),  # would reach -10010: rejected
        (3, 2, 10, "ENERGY_OUT", Decimal("5.0000"), Decimal("1.000000")),   # -9995: accepted
        (4, 3, 10, "ENERGY_IN", Decimal("1.0000"), Decimal("1.000000")),    # still below floor: rejected
        (5, 3, 10, "FEE", Decimal("1.0000"), Decimal("1.000000")),          # fees never hit the floor
        (6, 9, 10, "ENERGY_IN", Decimal("1.0000"), Decimal("1.000000")),    # unknown prosumer
        (7, 1, 99, "ENERGY_IN", Decimal("1.0000"), Decimal("1.000000")),    # unknown asset
        (8, 1, 10, "ENERGY_IN", Decimal("0.0000"), Decimal("1.000000")),    # no energy
        (8, 1, 10, "ENERGY_IN", Decimal("0.0000"), Decimal("1.000000")),    # repeated delivery
    ]
    txns = spark.createDataFrame(rows, "txn_id long, prosumer_id long, asset_id long, txn_type string, "
                                       "energy_kwh decimal(10,4), unit_price decimal(8,6)").select(
        "*", F.lit("PEAK").alias("tariff_period"), F.current_timestamp().alias("txn_ts"),
        F.lit(None).cast("string").alias("reference_id"))
    got = {r["txn_id"]: (r["accepted"], r["balance_after"])
           for r in billing.wallet_overdraft_guard(txns, accounts, assets).collect()}
    assert got == {
        1: (True, Decimal("1.0000")), 2: (False, Decimal("-9990.0000")), 3: (True, Decimal("-9995.0000")),
        4: (False, Decimal("-12000.0000")), 5: (True, Decimal("-12000.0000")), 6: (False, None),
        7: (False, Decimal("1.0000")), 8: (False, Decimal("1.0000")),
    }


def _haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6370986.0 * math.asin(math.sqrt(min(1.0, max(0.0, a)))) / 1000


def test_nearest_per_node_equals_brute_force(spark, sf01):
    t = Tables(spark, sf01)
    got = {(r["node_id"], r["rank"]): r["asset_id"] for r in analytics.nearest_batteries_per_node(spark, sf01).collect()}
    nodes = t.grid_node.collect()
    node_ids = {n["node_id"] for n in nodes}
    soc = {r["asset_id"]: r["current_soc"] for r in t.storage_asset.collect()}
    bats = [a for a in t.energy_asset.collect()
            if a["asset_id"] in soc and soc[a["asset_id"]] >= 50 and a["asset_status"] in ("ACTIVE", "IDLE")
            and a["grid_node_id"] in node_ids]
    want = {}
    for n in nodes:
        c = [(round(_haversine_km(n["lat"], n["lon"], b["lat"], b["lon"]), 3), b["asset_id"]) for b in bats
             if abs(b["lat"] - n["lat"]) < 0.05 and abs(b["lon"] - n["lon"]) < 0.05]
        for k, (_, aid) in enumerate(sorted(c)[:3], start=1):
            want[(n["node_id"], k)] = aid
    assert got == want


def test_blackout_response_equals_sequential_brute_force(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    got = {r["incident_id"]: (r["node_id"], r["dispatched"], list(r["dispatched_assets"]))
           for r in store_jobs.blackout_response(spark, sf01, out_dir=str(tmp_path / "b")).collect()}
    node_ids = {n["node_id"] for n in t.grid_node.collect()}
    soc = {r["asset_id"]: r["current_soc"] for r in t.storage_asset.collect()}
    eligible = {a["asset_id"]: a for a in t.energy_asset.collect()
                if a["asset_id"] in soc and soc[a["asset_id"]] > 50 and a["asset_status"] in ("ACTIVE", "IDLE")}
    want = {}
    for inc in sorted(t.blackout_incident.collect(), key=lambda r: r["incident_id"]):
        if inc["node_id"] not in node_ids:
            continue
        hit = sorted(aid for aid, a in eligible.items()
                     if _haversine_km(inc["lat"], inc["lon"], a["lat"], a["lon"]) * 1000 <= 5000
                     and math.hypot(a["lon"] - inc["lon"], a["lat"] - inc["lat"]) < 0.045)
        for aid in hit:
            del eligible[aid]
        want[inc["incident_id"]] = (inc["node_id"], len(hit), hit)
    assert got == want
