"""Streams whose rows arrive late, repeatedly and in any order end like their batch forms."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wattline.operators import billing, updates
from wattline.sources.schemas import SCHEMAS
from wattline.streaming import ordering, state
from wattline.streaming.monitor import start_grid_monitor
from wattline.streaming.replay import drain


def _table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


@pytest.fixture
def arrive(spark, tmp_path):
    """Publish rows of a table as one batch and run a job on the ordered feed."""

    def run(table, key, rows, start, **options):
        inbox, out = str(tmp_path / "inbox"), str(tmp_path / "feed")
        _table(spark, table, rows).coalesce(1).write.mode("append").parquet(inbox)
        drain(lambda: ordering.start_ordering(spark, inbox, table, key, out, str(tmp_path / "order"), **options))
        drain(lambda: start(ordering.in_order(out)))

    return run


def _published(spark, tmp_path):
    rows = spark.read.parquet(str(tmp_path / "feed/ordered/*")).withColumn("file", F.input_file_name()).collect()
    batches = {}
    for r in rows:
        batches.setdefault(r["file"].split("/")[-2], []).append(r["seq"])
    return [sorted(batches[b]) for b in sorted(batches)]


def _change(seq, soc, asset=1):
    return {"seq": seq, "asset_id": asset, "new_soc": None if soc is None else D(soc)}


def test_late_charge_changes_are_applied_in_order(spark, tmp_path, arrive):
    storage = _table(spark, "storage_asset", [{"asset_id": 1, "current_soc": D(60)}, {"asset_id": 2, "current_soc": None}])
    assets = _table(spark, "energy_asset", [{"asset_id": 1}, {"asset_id": 2}])

    def start(feed):
        return state.start_soc_guard(spark, feed, storage, assets, str(tmp_path / "out"), str(tmp_path / "guard"))

    for rows in ([_change(1, 50)], [_change(3, 40)], [_change(2, 5), _change(3, 40)], [_change(4, 6), _change(5, 3, asset=2)]):
        arrive("soc_change", "seq", rows, start)
    got = spark.read.parquet(str(tmp_path / "out/events")).select("source_id", "event_type", "old_soc").collect()
    assert sorted(map(tuple, got)) == [(2, "BATTERY_LOW", D(50)), (4, "BATTERY_LOW", D(40))]
    assert _published(spark, tmp_path) == [[1], [2, 3], [4, 5]]


def test_postings_of_any_order_equal_the_batch_fold(spark, tmp_path, arrive):
    accounts = _table(spark, "prosumer_account", [{"prosumer_id": 1, "wallet_balance": D(-9990)}])
    assets = _table(spark, "energy_asset", [{"asset_id": 1}])

    def posting(i, kind, kwh, price="1", prosumer=1):
        return {"txn_id": i, "prosumer_id": prosumer, "asset_id": 1, "txn_type": kind, "energy_kwh": D(kwh),
                "unit_price": price and D(price)}

    rows = [posting(1, "ENERGY_OUT", 5), posting(2, "ENERGY_IN", 20), posting(3, "ENERGY_OUT", 15), posting(4, "ENERGY_OUT", 1, None),
            posting(5, "ENERGY_IN", 1, prosumer=None)]

    def start(feed):
        return state.start_wallet_ledger(spark, feed, accounts, assets, str(tmp_path / "out"), str(tmp_path / "ledger"))

    for batch in ([0], [2, 0], [1, 2], [4, 3, 1], [0, 3]):
        arrive("energy_transaction", "txn_id", [rows[i] for i in batch], start)
    want = billing.wallet_overdraft_guard(_table(spark, "energy_transaction", rows), accounts, assets).collect()
    got = spark.read.parquet(str(tmp_path / "out/postings")).select(*want[0].asDict()).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert [r["accepted"] for r in sorted(want)] == [True, True, True, False, False]


def test_each_batch_of_the_ledger_leaves_the_balances_that_the_next_one_starts_from(spark, tmp_path, arrive):
    accounts = _table(spark, "prosumer_account", [{"prosumer_id": i, "wallet_balance": D(i)} for i in (1, 2, 3)])
    assets, out = _table(spark, "energy_asset", [{"asset_id": 1}]), str(tmp_path / "out")

    def start(feed):
        return state.start_wallet_ledger(spark, feed, accounts, assets, out, str(tmp_path / "ledger"))

    def posting(i, prosumer):
        return {"txn_id": i, "prosumer_id": prosumer, "asset_id": 1, "txn_type": "ENERGY_IN", "energy_kwh": D(10), "unit_price": D(1)}

    for batch, want in (([(1, 1), (2, 2)], [11, 12, 3]), ([(3, 1)], [21, 12, 3]), ([(4, 2), (5, 2)], [21, 32, 3])):
        arrive("energy_transaction", "txn_id", [posting(*p) for p in batch], start)
        last = max((tmp_path / "out/balances").iterdir())
        assert [r["wallet_balance"] for r in spark.read.parquet(str(last)).orderBy("prosumer_id").collect()] == want
        assert [r["wallet_balance"] for r in state.final_wallets(spark, out, accounts).orderBy("prosumer_id").collect()] == want


def test_missing_numbers_are_given_up_but_not_forgotten(spark, tmp_path, arrive):
    def nothing(feed):
        return spark.readStream.schema(SCHEMAS["soc_change"]).parquet(feed).writeStream.format("noop").trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "noop")).start()

    arrive("soc_change", "seq", [_change(i, 50) for i in (1, 2, 5, 9)], nothing)
    arrive("soc_change", "seq", [_change(i, 50) for i in (10, 12, 9)], nothing, patience_seconds=0)  # 3, 4, 6 to 8 and 11 are missing
    arrive("soc_change", "seq", [_change(i, 50) for i in (7, 2, 13, 7, 5, 15)], nothing)
    arrive("soc_change", "seq", [_change(i, 50) for i in (7, 8, 12)], nothing)
    assert _published(spark, tmp_path) == [[1, 2], [5, 9, 10, 12], [7, 13], [8]]
    gaps = spark.read.parquet(str(tmp_path / "feed/gaps/batch_id=3")).collect()
    assert sorted(map(tuple, gaps)) == [(3, 4), (6, 6), (11, 11)]


def test_updates_merge_alike_in_any_order(spark):
    nodes = _table(spark, "grid_node", [{"node_id": 1, "node_status": "NORMAL", "current_load_mw": D(1)}, {"node_id": 2}])
    rows = [(1, 1, "STRESSED", None), (1, 2, None, D(5)), (1, 3, "MAINTENANCE", D(-1)), (9, 4, "NORMAL", D(2)), (1, 5, None, None)]
    schema = "node_id long, seq long, node_status string, current_load_mw decimal(10,3)"
    for batches in ([rows], [[r] for r in reversed(rows)], [rows[2:], rows[:2], rows]):
        merged = nodes
        for batch in batches:
            merged = updates.merge_node_updates(merged, spark.createDataFrame(batch, schema))
        got = {r["node_id"]: r for r in merged.collect()}
        assert set(got) == {1, 2} and got[2]["node_status"] is None
        assert (got[1]["node_status"], got[1]["current_load_mw"], got[1]["current_load_mw_seq"]) == ("MAINTENANCE", D(5), 2)


def test_the_change_time_moves_only_with_the_status(spark):
    assets = _table(spark, "energy_asset", [{"asset_id": i, "asset_status": "ACTIVE"} for i in (1, 2)])
    storage = _table(spark, "storage_asset", [{"asset_id": 1, "current_soc": D(10), "cycle_count": 3}])
    changes = spark.createDataFrame(
        [(1, 1, "ACTIVE", D(200), 4), (2, 2, "IDLE", None, 9), (1, 3, None, D(30), None)],
        "asset_id long, seq long, asset_status string, current_soc decimal(5,2), cycle_count long")
    new, batteries = updates.merge_asset_updates(assets, storage, changes, F.lit("2026-02-01").cast("timestamp"))
    assert {r["asset_id"]: r["updated_at"] is not None for r in new.collect()} == {1: False, 2: True}
    assert [(r["current_soc"], r["cycle_count"]) for r in batteries.collect()] == [(D(30), 4)]


def test_a_late_load_update_does_not_replace_a_newer_one(spark, tmp_path):
    nodes = _table(spark, "grid_node", [{"node_id": 1, "node_status": "NORMAL", "current_load_mw": D(1), "max_load_mw": D(10)}])
    events, inbox, out = _table(spark, "grid_event", []), str(tmp_path / "inbox"), str(tmp_path / "out")
    for seq, load in ((2, 5), (1, 9)):
        row = {"seq": seq, "node_id": 1, "current_load_mw": D(load)}
        _table(spark, "load_change", [row]).withColumn("ts", F.lit("2026-02-01").cast("timestamp")).write.mode("append").parquet(inbox)
        drain(lambda: start_grid_monitor(spark, inbox, nodes, events, out, str(tmp_path / "c")))
    assert spark.read.parquet(f"{out}/grid_node/batch_id=1").first()["current_load_mw"] == D(5)
