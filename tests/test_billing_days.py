"""Billing in local time and the day-by-day run, against a plain loop."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D
from zoneinfo import ZoneInfo

from wattline.jobs.billing_days import daily_billing_run
from wattline.jobs.common import open_tables
from wattline.operators import billing, monitor
from wattline.plans.sequence import running_aggregate
from wattline.sources.schemas import SCHEMAS

BERLIN = ZoneInfo("Europe/Berlin")


def _round(x):
    return x.quantize(D("0.0001"), ROUND_HALF_UP)


def _price(hour):
    return D("0.25") if 17 <= hour <= 21 else D("0.15") if 7 <= hour <= 16 else D("0.08")


def _want(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    balance = {r["prosumer_id"]: r["wallet_balance"] for r in t.prosumer_account.collect()}
    assets = {r["asset_id"] for r in t.energy_asset.collect()}
    days = defaultdict(dict)
    for r in t.energy_transaction.collect():
        days[r["txn_ts"].replace(tzinfo=dt.timezone.utc).astimezone(BERLIN).date()][r["txn_id"]] = r
    want = {}
    for day in sorted(days):
        for _, r in sorted(days[day].items()):
            p = r["prosumer_id"]
            if p not in balance:
                continue
            line = want.setdefault((day, p), [balance[p], balance[p], 0, 0, D(0), D(0)])
            sign = {"ENERGY_IN": 1, "ENERGY_OUT": -1}.get(r["txn_type"], 0)
            new = _round(balance[p] + sign * r["energy_kwh"] * r["unit_price"])
            if r["energy_kwh"] <= 0 or r["asset_id"] not in assets or sign and new < -9999:
                line[3] += 1
                continue
            balance[p] = line[1] = new
            line[2] += 1
            line[4] += r["energy_kwh"]
            line[5] += r["energy_kwh"] * _price(r["txn_ts"].replace(tzinfo=dt.timezone.utc).astimezone(BERLIN).hour)
    return {(*k, *v[:5], _round(v[5])) for k, v in want.items()}


def test_the_run_equals_a_plain_loop_however_it_is_split(spark, sf001, tmp_path):
    want = _want(spark, sf001)
    out = str(tmp_path / "run")
    first = daily_billing_run(spark, sf001, until="2026-01-30", out_dir=out).count()
    assert 0 < first < len(want)
    assert {tuple(r) for r in daily_billing_run(spark, sf001, out_dir=out).collect()} == want
    posted = spark.read.parquet(f"{out}/postings")
    assert posted.count() == posted.select("txn_id").distinct().count() == open_tables(spark, sf001).energy_transaction.select("txn_id").distinct().count()
    assert posted.where("accepted and txn_status != 'COMMITTED' or accepted = (size(reasons) > 0)").count() == 0


def test_days_of_23_and_25_hours(spark):
    def posting(i, at):
        row = {"txn_id": i, "prosumer_id": 1, "energy_kwh": D(1), "txn_status": "COMMITTED", "txn_type": "ENERGY_IN",
               "txn_ts": dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)}
        return tuple(row.get(c) for c in SCHEMAS["energy_transaction"].fieldNames())

    # In Berlin 29 March 2026 ends at 22:00 UTC and has 23 hours, 25 October begins at 22:00 UTC and has 25.
    hours = [(dt.datetime(2026, m, d) + dt.timedelta(hours=h)).isoformat() for m, d in ((3, 28), (10, 24)) for h in range(20, 50)]
    txns = spark.createDataFrame([posting(i, at) for i, at in enumerate(hours)], SCHEMAS["energy_transaction"])
    accounts = spark.createDataFrame([(1, "A")], "prosumer_id long, full_name string")
    lines = billing.tou_billing(txns, accounts, tz="Europe/Berlin").collect()
    for r in lines:
        local = r["txn_ts"].replace(tzinfo=dt.timezone.utc).astimezone(BERLIN)
        assert (r["txn_hour"], r["tou_price"]) == (local.hour, _price(local.hour))
    totals = defaultdict(list)
    for r in lines:
        totals[r["txn_ts"].replace(tzinfo=dt.timezone.utc).astimezone(BERLIN).date()].append(r["running_daily_total"])
    assert [len(totals[dt.date(2026, m, d)]) for m, d in ((3, 29), (10, 25))] == [23, 25]
    assert max(totals[dt.date(2026, 3, 29)]) == sum(_price(h) for h in range(24) if h != 2)
    assert max(totals[dt.date(2026, 10, 25)]) == sum(_price(h) for h in range(24)) + _price(2)


def test_null_keys_are_groups_of_their_own(spark):
    rows = [(None, i, 1) for i in range(5)] + [(1, i, 1) for i in range(5)]
    table = spark.createDataFrame(rows, "k long, at long, v long")
    got = running_aggregate(table, ["k"], ["at"], table["at"] / 2, "v", "sum", "total").collect()
    assert sorted((r["k"] or 0, r["at"], r["total"]) for r in got) == [(k, i, i + 1) for k in (0, 1) for i in range(5)]
    names = SCHEMAS["grid_event"].fieldNames()
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    event = {"event_id": 1, "event_ts": start, "resolved_ts": start + dt.timedelta(seconds=9)}
    events = spark.createDataFrame([tuple(event.get(c) for c in names)], SCHEMAS["grid_event"])
    assert monitor.event_resolution_times(events).first()["median_seconds"] == 9
