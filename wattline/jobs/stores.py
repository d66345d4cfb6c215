"""Jobs that write: ingestion, ledger posting, settlement, reloads, retirement,
snapshot refresh, the monitor tick, blackout response and the invoice run.

Each run writes under a fresh folder of the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless an output folder is given, and returns its main
result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.tariff import enum_position
from wattline.jobs.common import NIGHTLY_AS_OF, PERIOD_END, date, open_tables, ts
from wattline.operators import billing, monitor, quality, spatial
from wattline.operators import telemetry as tel
from wattline.plans.numbering import number_rows
from wattline.session import new_run_dir, prepare
from wattline.sources import stores
from wattline.sources.conform import conform
from wattline.sources.tables import table_path
from wattline.sources.schemas import STORED_TABLES, TARIFF_PERIODS, TXN_TYPES


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def _write_tables(out: str, **tables: DataFrame) -> None:
    """Write changed tables to ``<out>/tables``, named and shaped so that the next run can read them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(f"{out}/tables", name))


def telemetry_batch_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every reading; store the valid ones by month and quarantine the
    rest with reasons. Returns the store's content."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "telemetry_batch_ingest", out_dir)
    stores.ingest_readings(t.telemetry, f"{out}/store", f"{out}/quarantine")
    return stores.read_store(spark, f"{out}/store")


def telemetry_month_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the month-partitioned store and report each month's contents."""
    store = telemetry_batch_ingest(spark, tables_dir, _out(spark, "telemetry_month_layout", out_dir))
    return tel.month_layout(store)


def telemetry_range_read(spark: SparkSession, tables_dir: str, from_ts: str = "2026-01-31 00:00:00",
                         to_ts: str = "2026-02-02 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Stored valid readings with from_ts <= ts < to_ts, reading only the months
    the range overlaps."""
    out = _out(spark, "telemetry_range_read", out_dir)
    telemetry_batch_ingest(spark, tables_dir, out)
    return stores.read_range(spark, f"{out}/store", from_ts, to_ts).drop("ym")


def ledger_posting(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post unique transactions with positive energy and known prosumer and asset:
    COMMITTED with gross amounts. Others go to a reject list with reasons. A re-run
    posts nothing twice."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "ledger_posting", out_dir)
    checked = billing.posting_rejections(t.energy_transaction, t.prosumer_account, t.energy_asset)
    posted = billing.ledger_rows(checked.where(F.size("reasons") == 0))
    ledger_schema = posted.schema
    stores.append_new(posted, f"{out}/ledger", "txn_id", ledger_schema)
    rejects = checked.where(F.size("reasons") > 0).select("txn_id", "prosumer_id", "asset_id", "reasons")
    stores.append_new(rejects, f"{out}/rejected", "txn_id", rejects.schema)
    return spark.read.schema(ledger_schema).parquet(f"{out}/ledger")


def daily_settlement(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Commit the day's PENDING postings and write the updated ledger; returns the
    settled postings."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "daily_settlement", out_dir)
    at = ts(as_of)
    ledger = billing.unique_transactions(t.energy_transaction)
    _write_tables(out, energy_transaction=ledger.withColumn("txn_status", billing.settled_status(at)))
    settled = billing.settled_rows(t.energy_transaction, at)
    return stores.write_table(settled, f"{out}/settled")


def tables_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the nine stored tables with the given files, then count each and
    audit dangling references. Files are conformed to the declared schemas (loosely
    typed or partial files load too); references are not checked while loading and
    rows whose values did not fit their column are listed, not dropped."""
    prepare(spark)
    out = _out(spark, "tables_reload", out_dir)
    for name in STORED_TABLES:
        loaded = conform(spark.read.parquet(table_path(tables_dir, name)), name)
        written = stores.write_table(loaded, f"{out}/staged/{name}")
        written.drop("conform_errors").write.mode("overwrite").parquet(f"{out}/tables/{name}.parquet")
        written.where(F.size("conform_errors") > 0).write.mode("overwrite").parquet(f"{out}/conform_errors/{name}")
    reloaded = open_tables(spark, f"{out}/tables")
    counts = quality.table_row_counts(reloaded, STORED_TABLES)
    orphans = quality.orphan_row_counts(reloaded, STORED_TABLES)
    return counts.join(orphans, "table_name").select("table_name", "row_count", "orphan_count")


def monthly_invoice_run(spark: SparkSession, tables_dir: str, from_date: str = "2026-02-01",
                        to_date: str = "2026-02-28", out_dir: str | None = None) -> DataFrame:
    """Invoice lines for every prosumer over the month, written as one data set."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "monthly_invoice_run", out_dir)
    inv = billing.net_meter_invoice(t.energy_transaction, t.prosumer_account, date(from_date), date(to_date))
    written = stores.write_table(inv, f"{out}/invoices")
    return written.orderBy(
        "prosumer_id", enum_position(F.col("txn_type"), TXN_TYPES),
        enum_position(F.col("tariff_period"), TARIFF_PERIODS), "txn_type", "tariff_period",
    )


def asset_retirement(spark: SparkSession, tables_dir: str, asset_ids=None, out_dir: str | None = None) -> DataFrame:
    """Delete the requested assets (default: all in FAULT) and their subtype rows,
    refusing those still owned, billed or named in events."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "asset_retirement", out_dir)
    if asset_ids is None:
        requested = t.energy_asset.where(F.col("asset_status") == "FAULT").select("asset_id")
    else:
        requested = spark.createDataFrame([(int(a),) for a in asset_ids], "asset_id long")
    plan = stores.write_table(
        quality.retirement_plan(t.energy_asset, t.generation_asset, t.storage_asset, t.prosumer_asset,
                                t.energy_transaction, t.grid_event, requested),
        f"{out}/outcome",
    )
    deleted = plan.where(F.col("outcome") == "DELETED").select("asset_id")
    for name in ["energy_asset", "generation_asset", "storage_asset"]:
        t[name].join(deleted, "asset_id", "left_anti").select(*t[name].columns).write.mode("overwrite").parquet(
            f"{out}/tables/{name}.parquet"
        )
    return plan


def snapshot_refresh(spark: SparkSession, tables_dir: str, as_of: str = PERIOD_END,
                     out_dir: str | None = None) -> DataFrame:
    """Apply the charge and load feeds to the battery and node snapshots and write
    both; returns one row per battery and node with the value before and after."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "snapshot_refresh", out_dir)
    at = ts(as_of)
    sto = monitor.apply_soc_updates(t.storage_asset, t.soc_change, at)
    nod = monitor.apply_load_updates(t.grid_node, t.load_change, at)
    sto = stores.write_table(sto, f"{out}/changes/storage_asset")
    nod = stores.write_table(nod, f"{out}/changes/grid_node")
    sto.select(*t.storage_asset.columns).write.mode("overwrite").parquet(f"{out}/tables/storage_asset.parquet")
    nod.select(*t.grid_node.columns).write.mode("overwrite").parquet(f"{out}/tables/grid_node.parquet")
    before_s = t.storage_asset.select("asset_id", F.col("current_soc").alias("_b"))
    before_n = t.grid_node.select("node_id", F.col("current_load_mw").alias("_b"))
    b = sto.join(before_s, "asset_id").select(
        F.lit("BATTERY").alias("entity"), F.col("asset_id").alias("entity_id"),
        F.col("_b").cast("decimal(10,3)").alias("value_before"),
        F.col("current_soc").cast("decimal(10,3)").alias("value_after"), "last_seq",
    )
    n = nod.join(before_n, "node_id").select(
        F.lit("NODE").alias("entity"), F.col("node_id").alias("entity_id"),
        F.col("_b").cast("decimal(10,3)").alias("value_before"),
        F.col("current_load_mw").cast("decimal(10,3)").alias("value_after"), "last_seq",
    )
    return b.unionByName(n)


def grid_monitor_tick(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """One monitor run: OVERLOAD events (appended to the event log with new ids),
    refreshed node statuses and auto-resolved events, in that order."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "grid_monitor_tick", out_dir)
    at = ts(as_of)
    overloads = monitor.overload_events(t.grid_node, at)
    top = t.grid_event.agg(F.max("event_id").alias("m")).first()["m"] or 0
    numbered = number_rows(overloads, [F.col("source_id")], int(top), "event_id")
    stores.write_table(numbered, f"{out}/new_events")
    raised = spark.read.parquet(f"{out}/new_events").select(*t.grid_event.columns)
    _write_tables(out, grid_node=t.grid_node.withColumn("node_status", monitor.refreshed_status()),
                  grid_event=monitor.resolve_events(t.grid_event, at).unionByName(raised))
    return spark.read.parquet(f"{out}/new_events").drop("event_id").select(*overloads.columns)


def blackout_response(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Handle reported blackouts in incident order: reject unknown nodes, mark
    nodes BLACKOUT, discharge nearby charged batteries and log one event per
    accepted incident. Returns one row per accepted incident."""
    t = open_tables(spark, tables_dir)
    out = _out(spark, "blackout_response", out_dir)
    per_incident, dispatched, rejected = spatial.blackout_response(
        t.energy_asset, t.storage_asset, t.grid_node, t.blackout_incident
    )
    result = stores.write_table(per_incident, f"{out}/incidents")
    stores.write_table(rejected, f"{out}/rejected_incidents")
    events = spatial.blackout_events(result, t.blackout_incident)
    top = t.grid_event.agg(F.max("event_id").alias("m")).first()["m"] or 0
    events = number_rows(events, [F.col("source_id")], int(top), "event_id").select(*t.grid_event.columns)
    _write_tables(
        out,
        energy_asset=monitor.with_status(t.energy_asset, "asset_id", "asset_status", dispatched, "DISCHARGING"),
        grid_node=monitor.with_status(t.grid_node, "node_id", "node_status", result, "BLACKOUT"),
        grid_event=t.grid_event.unionByName(events),
    )
    return result
