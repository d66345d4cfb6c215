"""No input row disappears: late transactions, readings without an id, generators without
readings, and files that lack a column. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattline.operators import billing, models
from wattline.sources import stores, tables
from wattline.sources.schemas import SCHEMAS
from wattline.sources.tables import SchemaMismatch, read_table
from wattline.streaming.ordering import in_order, start_ordering
from wattline.streaming.replay import drain
from wattline.streaming.state import final_wallets, start_wallet_ledger

NOW = dt.datetime(2026, 2, 1, 12)


def _rows(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def _sale(txn_id):
    return {"txn_id": txn_id, "prosumer_id": 1, "asset_id": 1, "txn_type": "ENERGY_IN", "energy_kwh": Decimal(10),
            "unit_price": Decimal(1), "tariff_period": "PEAK", "txn_ts": NOW, "txn_status": "PENDING"}


def test_late_transaction_is_posted_once(spark, tmp_path):
    accounts = _rows(spark, "prosumer_account", [{"prosumer_id": 1, "wallet_balance": Decimal(0)}])
    assets = _rows(spark, "energy_asset", [{"asset_id": 1}])
    inbox, out = f"{tmp_path}/inbox", f"{tmp_path}/out"
    for ids in ([1, 3], [2, 3], [2]):
        _rows(spark, "energy_transaction", [_sale(i) for i in ids]).coalesce(1).write.mode("append").parquet(inbox)
        drain(lambda: start_ordering(spark, inbox, "energy_transaction", "txn_id", f"{tmp_path}/feed", f"{tmp_path}/order"))
        drain(lambda: start_wallet_ledger(spark, in_order(f"{tmp_path}/feed"), accounts, assets, out, f"{tmp_path}/checkpoint"))
    posted = spark.read.parquet(f"{out}/postings").collect()
    assert sorted(r["txn_id"] for r in posted) == [1, 2, 3]
    assert final_wallets(spark, out, accounts).first()["wallet_balance"] == 30


def test_reading_without_id_is_quarantined(spark, tmp_path):
    reading = {"asset_id": 1, "ts": NOW, "voltage": Decimal(230), "frequency_hz": Decimal(50)}
    rows = _rows(spark, "telemetry", [reading | {"reading_id": 1}, reading])
    stores.ingest_readings(rows, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert stores.read_store(spark, f"{tmp_path}/store").count() == 1
    assert [r["reasons"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [["READING_ID_NULL"]]


def test_generator_without_readings_gets_a_forecast(spark):
    assets = _rows(spark, "energy_asset", [{"asset_id": i, "asset_type": "SOLAR"} for i in (1, 2)])
    rated = _rows(spark, "generation_asset", [{"asset_id": i, "max_output_kw": Decimal(10)} for i in (1, 2)])
    readings = _rows(spark, "telemetry", [{"reading_id": 1, "asset_id": 1, "ts": NOW, "voltage": Decimal(230),
                                           "frequency_hz": Decimal(50), "active_power_kw": Decimal(5)}])
    got = models.hourly_output_forecast(readings, rated, assets, F.to_date(F.lit("2026-02-02"))).collect()
    assert len(got) == 48
    assert {r["forecast_kw"] for r in got if r["asset_id"] == 2} == {5.0}


def test_every_file_must_have_the_declared_columns(spark, tmp_path):
    rows = _rows(spark, "soc_change", [{"seq": 1}])
    path = f"{tmp_path}/soc_change.parquet"
    rows.coalesce(1).write.parquet(path)
    rows.drop("new_soc").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "soc_change")


def test_a_remote_table_is_checked_once_per_listing(spark, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.grid.link./tables", f"file://{tmp_path}")
    rows, path = _rows(spark, "soc_change", [{"seq": 1}, {"seq": 2}]), f"{tmp_path}/soc_change.parquet"
    rows.repartition(2).write.parquet(path)
    checked = []
    check = tables.check_schema
    monkeypatch.setattr(tables, "check_schema", lambda df, *at: (checked.append(at), check(df, *at)))
    for _ in range(2):
        assert read_table(spark, "viewfs://grid/tables", "soc_change").count() == 2
        assert len(checked) == 3  # the dataset and its two files, once
    rows.drop("ts").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, "viewfs://grid/tables", "soc_change")


def test_mean_price_is_rounded_once(spark):
    accounts = _rows(spark, "prosumer_account", [{"prosumer_id": 1}])
    prices = [Decimal("0.1")] * 10_000 + [Decimal("0.100001")] * 10_000 + [Decimal("0.1")]
    rows = _rows(spark, "energy_transaction", [
        _sale(i) | {"unit_price": p, "txn_status": "COMMITTED"} for i, p in enumerate(prices)])
    day = F.to_date(F.lit("2026-02-01"))
    got = billing.net_meter_invoice(rows, accounts, day, day, None).collect()
    assert [r["avg_unit_price"] for r in got] == [Decimal("0.100000")]
