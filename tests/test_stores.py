"""Reading store round trips: every row lands in the store or the quarantine,
re-runs add nothing, and range reads prune month partitions."""

import os

from pyspark.sql import functions as F

from compare import duck
from wattline.functions.readings import month_key
from wattline.jobs import stores as jobs
from wattline.operators.telemetry import valid_readings
from wattline.sources import stores
from wattline.sources.tables import Tables


def test_ingest_partitions_every_row_once(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    store = jobs.telemetry_batch_ingest(spark, odd, out_dir=out)
    t = Tables(spark, odd).telemetry
    q = spark.read.parquet(f"{out}/quarantine")
    assert store.count() + q.count() == t.count()
    assert store.select("reading_id").distinct().count() == store.count()
    assert store.join(q, "reading_id").count() == 0
    again = jobs.telemetry_batch_ingest(spark, odd, out_dir=out)
    assert again.count() == store.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == q.count()
    bad = store.where(F.col("ym") != F.year("ts") * 100 + F.month("ts")).count()
    assert bad == 0


def test_a_run_with_new_ids_reads_no_stored_id(spark, sf001, tmp_path):
    readings, store = Tables(spark, sf001).telemetry.cache(), str(tmp_path / "store")
    middle = readings.agg(F.expr("median(reading_id)")).first()[0]
    first, second = readings.where(F.col("reading_id") <= middle), readings.where(F.col("reading_id") > middle)

    def stored_ids_read(new):
        new = valid_readings(new).withColumn("ym", month_key(F.col("ts")))
        found = stores.possible_repeats(new, stores.read_store(spark, store), "reading_id", "ym").select("reading_id")
        assert "GreaterThanOrEqual(reading_id" in found._jdf.queryExecution().executedPlan().toString()
        return found.count()

    stores.ingest_readings(first, store, str(tmp_path / "bad"))
    assert stored_ids_read(second) == 0
    assert stored_ids_read(first) == valid_readings(first).count()
    stores.ingest_readings(readings, store, str(tmp_path / "bad"))
    got = stores.read_store(spark, store)
    assert got.count() == got.select("reading_id").distinct().count() == valid_readings(readings).count()


def test_range_read_prunes_months(spark, sf001, tmp_path):
    out = str(tmp_path / "range")
    got = jobs.telemetry_range_read(spark, sf001, out_dir=out)
    t = valid_readings(Tables(spark, sf001).telemetry)
    want = t.where((F.col("ts") >= F.to_timestamp(F.lit("2026-01-31 00:00:00")))
                   & (F.col("ts") < F.to_timestamp(F.lit("2026-02-02 00:00:00"))))
    assert sorted(r[0] for r in got.select("reading_id").collect()) == sorted(
        r[0] for r in want.select("reading_id").collect())
    plan = stores.read_range(spark, f"{out}/store", "2026-01-31 00:00:00", "2026-02-02 00:00:00")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "ym" in text
    assert "PushedFilters" in text


def test_reload_counts_and_orphans(spark, odd, tmp_path):
    out = str(tmp_path / "reload")
    res = {r["table_name"]: (r["row_count"], r["orphan_count"]) for r in jobs.tables_reload(spark, odd, out).collect()}
    con = duck(odd)
    orphan_sql = {
        "energy_transaction": """SELECT count(*) FROM energy_transaction WHERE
            (prosumer_id IS NOT NULL AND prosumer_id NOT IN (SELECT prosumer_id FROM prosumer_account WHERE prosumer_id IS NOT NULL))
            OR (asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL))""",
        "grid_event": """SELECT count(*) FROM grid_event WHERE
            (node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM grid_node WHERE node_id IS NOT NULL))
            OR (asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM energy_asset WHERE asset_id IS NOT NULL))""",
        "telemetry": "SELECT 0",
    }
    for table, sql in orphan_sql.items():
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert res[table] == (rows, con.execute(sql).fetchone()[0]), table
    assert len(res) == 9
    assert os.path.isdir(f"{out}/tables/grid_node.parquet")


def test_ledger_posting_rerun_posts_nothing_twice(spark, odd, tmp_path):
    out = str(tmp_path / "ledger")
    first = jobs.ledger_posting(spark, odd, out_dir=out).count()
    second = jobs.ledger_posting(spark, odd, out_dir=out).count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert first == second
    total = Tables(spark, odd).energy_transaction.select("txn_id").distinct().count()
    assert first + rejected.count() == total
