"""Read-only queries over a table directory.

Each function takes ``(spark, tables_dir)`` plus optional parameters, reads the
tables it needs with their declared schemas and returns a lazy DataFrame in the
documented column layout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.tariff import enum_position
from wattline.jobs.common import NIGHTLY_AS_OF, PERIOD_END, date, node_location, open_tables, ts
from wattline.operators import billing, context, health, metering, monitor, quality, rules, spatial
from wattline.operators import telemetry as tel
from wattline.plans.numbering import number_rows
from wattline.sources.schemas import ALL_TABLES, EVENT_TYPES

EVENT_OUT = ["source_id", "event_type", "node_id", "asset_id", "severity", "event_ts", "resolved_ts",
             "description", "triggered_by"]
SOC_EVENT_OUT = ["source_id", "event_type", "asset_id", "node_id", "severity", "old_soc", "new_soc", "event_ts"]


# ---- telemetry -------------------------------------------------------------

def efficiency_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generator reading: efficiency, its 10-reading mean, the gap and a flag."""
    t = open_tables(spark, tables_dir)
    return tel.efficiency_decay(t.telemetry, t.energy_asset, t.generation_asset)


def thermal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: neighbouring temperatures, time gap, rise and thermal flag."""
    t = open_tables(spark, tables_dir)
    return tel.thermal_anomalies(t.telemetry)


def telemetry_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that break a NOT NULL or range rule, with every broken rule."""
    return tel.reading_violations(open_tables(spark, tables_dir).telemetry)


def telemetry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each set of re-delivered readings, with the copy count."""
    return tel.dedup_readings(open_tables(spark, tables_dir).telemetry)


def late_arrival_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Per asset: readings arriving behind a newer reading by more than the threshold."""
    return tel.late_arrivals(open_tables(spark, tables_dir).telemetry, threshold_seconds)


def telemetry_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and hour: counts and voltage, frequency, temperature and power statistics."""
    return tel.hourly_rollup(open_tables(spark, tables_dir).telemetry)


def asset_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: efficiency anomalies, thermal spikes and over-temperature readings."""
    t = open_tables(spark, tables_dir)
    e = tel.efficiency_decay(t.telemetry, t.energy_asset, t.generation_asset)
    th = tel.thermal_anomalies(t.telemetry)
    return tel.asset_anomaly_summary(e, th)


def soc_feed_from_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery readings' charge snapshots as a charge change feed."""
    t = open_tables(spark, tables_dir)
    return tel.soc_feed_from_readings(t.telemetry, t.storage_asset)


def chatty_sensor_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Assets sending more than ``share`` of all readings, with counts and shares.

    Counts are exact (a map-side combined count per asset); only the total is
    brought to the driver, as a single number.
    """
    return tel.heavy_hitters(open_tables(spark, tables_dir).telemetry, share)


def node_voltage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate voltage percentiles per node and day, with exact counts."""
    t = open_tables(spark, tables_dir)
    return tel.node_voltage_quantiles(t.telemetry, t.energy_asset)


def reporting_assets_per_node_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting assets per node and hour."""
    t = open_tables(spark, tables_dir)
    return tel.reporting_assets_per_node_hour(t.telemetry, t.energy_asset)


# ---- reading and charge rules ----------------------------------------------

def undervoltage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.undervoltage_events(t.telemetry, t.energy_asset, t.grid_node).select(*EVENT_OUT)


def overvoltage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.overvoltage_events(t.telemetry, t.energy_asset).select(*EVENT_OUT)


def frequency_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.frequency_events(t.telemetry, t.energy_asset).select(*EVENT_OUT)


def telemetry_rule_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-balance, over-voltage and frequency events from one pass over readings."""
    t = open_tables(spark, tables_dir)
    return rules.telemetry_rule_events(t.telemetry, t.energy_asset, t.grid_node).select(*EVENT_OUT)


def node_daily_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and UTC day: how many events of each reading rule were raised."""
    e = telemetry_rule_events(spark, tables_dir)
    et = F.col("event_type")
    g = e.groupBy("node_id", F.to_date("event_ts").alias("day")).agg(
        F.count_if(et == "LOAD_BALANCE").alias("load_balance"),
        F.count_if(et == "VOLTAGE_SAG").alias("voltage_sag"),
        F.count_if(et == "FREQ_DEVIATION").alias("freq_deviation"),
    )
    return g.withColumn("total", F.col("load_balance") + F.col("voltage_sag") + F.col("freq_deviation"))


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number new reading-rule events above the log's largest event id, ordered by
    event time, source and declared event type."""
    t = open_tables(spark, tables_dir)
    new = rules.telemetry_rule_events(t.telemetry, t.energy_asset, t.grid_node)
    top = t.grid_event.agg(F.max("event_id").alias("m")).first()["m"] or 0
    pos = enum_position(F.col("event_type"), EVENT_TYPES)
    numbered = number_rows(new, [F.col("event_ts"), F.col("source_id"), pos], int(top), "event_id")
    return numbered.select("source_id", "event_type", "event_id")


def load_balance_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three eligible batteries per node with a load-balance event."""
    t = open_tables(spark, tables_dir)
    return rules.load_balance_dispatch(t.telemetry, t.energy_asset, t.grid_node, t.storage_asset)


def battery_low_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.battery_low_events(t.soc_change, t.storage_asset).select(*SOC_EVENT_OUT)


def battery_full_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.battery_full_events(t.soc_change, t.storage_asset).select(*SOC_EVENT_OUT)


def battery_force_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    low = rules.battery_low_events(t.soc_change, t.storage_asset)
    return rules.battery_force_idle(low, t.energy_asset)


def soc_replay_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each battery's final charge, accepted and rejected changes, events and status."""
    t = open_tables(spark, tables_dir)
    return rules.soc_final_state(t.soc_change, t.storage_asset, t.energy_asset)


# ---- monitoring ------------------------------------------------------------

def overload_events(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return monitor.overload_events(t.grid_node, ts(as_of)).select(*EVENT_OUT)


def node_status_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.node_status_refresh(open_tables(spark, tables_dir).grid_node)


def auto_resolve_events(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return monitor.auto_resolve_events(open_tables(spark, tables_dir).grid_event, ts(as_of))


def apply_soc_updates(spark: SparkSession, tables_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return monitor.apply_soc_updates(t.storage_asset, t.soc_change, ts(as_of))


def apply_load_updates(spark: SparkSession, tables_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return monitor.apply_load_updates(t.grid_node, t.load_change, ts(as_of))


def open_event_backlog(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return monitor.open_event_backlog(open_tables(spark, tables_dir).grid_event, ts(as_of))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.alert_incidents(open_tables(spark, tables_dir).grid_event)


def event_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.event_resolution_times(open_tables(spark, tables_dir).grid_event)


# ---- ledger and billing ----------------------------------------------------

def post_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.post_transactions(open_tables(spark, tables_dir).energy_transaction)


def wallet_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return billing.wallet_balances(t.prosumer_account, t.energy_transaction)


def wallet_overdraft_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    g = billing.wallet_overdraft_guard(t.energy_transaction, t.prosumer_account, t.energy_asset)
    return g.select("txn_id", "prosumer_id", "accepted", "balance_after")


def settle_pending(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return billing.settle_pending(open_tables(spark, tables_dir).energy_transaction, ts(as_of))


def tou_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return billing.tou_billing(t.energy_transaction, t.prosumer_account)


def net_meter_invoice(spark: SparkSession, tables_dir: str, prosumer_id: int | None = 1,
                      from_date: str = "2026-01-26", to_date: str = "2026-02-08") -> DataFrame:
    """Invoice lines for one prosumer (or every prosumer when ``prosumer_id`` is None)."""
    t = open_tables(spark, tables_dir)
    ids = None if prosumer_id is None else [prosumer_id]
    return billing.net_meter_invoice(t.energy_transaction, t.prosumer_account, date(from_date), date(to_date), ids)


def prosumer_ledger(spark: SparkSession, tables_dir: str, prosumer_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return billing.prosumer_ledger(t.energy_transaction, list(prosumer_ids))


def prosumer_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return billing.monthly_statement(t.energy_transaction, t.prosumer_account)


def tariff_period_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.tariff_period_mismatch(open_tables(spark, tables_dir).energy_transaction)


def transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    out = billing.transaction_dedup(t.energy_transaction)
    return out.select(*t.energy_transaction.columns, "copies")


# ---- health ----------------------------------------------------------------

def grid_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return health.grid_dashboard(t.grid_node, t.energy_asset, t.storage_asset, t.grid_event)


def grid_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return health.grid_health_score(t.grid_node, t.energy_asset, t.storage_asset, t.grid_event)


def battery_health_ranking(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return health.battery_health_ranking(t.energy_asset, t.storage_asset, t.grid_node, ts(as_of))


def stressed_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.stressed_node_count(open_tables(spark, tables_dir).grid_node)


def dispatchable_energy_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return health.dispatchable_energy_by_node(t.grid_node, t.energy_asset, t.storage_asset)


# ---- spatial ---------------------------------------------------------------

def nearest_batteries(spark: SparkSession, tables_dir: str, lat0: float | None = None, lon0: float | None = None,
                      min_soc=50, top_n: int = 5) -> DataFrame:
    """Top-N nearest available batteries to a point (default: node 1's location)."""
    t = open_tables(spark, tables_dir)
    if lat0 is None or lon0 is None:
        lat0, lon0 = node_location(t.grid_node, 1)
    return spatial.nearest_batteries(t.energy_asset, t.storage_asset, t.grid_node, lat0, lon0, min_soc, top_n)


def nearest_batteries_per_node(spark: SparkSession, tables_dir: str, min_soc=50, top_n: int = 3) -> DataFrame:
    """Every node's location as a search point, with its three nearest batteries."""
    t = open_tables(spark, tables_dir)
    points = t.grid_node.select(F.col("node_id").alias("point_id"), F.col("lat").alias("p_lat"),
                                F.col("lon").alias("p_lon"))
    out = spatial.nearest_batteries_per_point(t.energy_asset, t.storage_asset, t.grid_node, points, min_soc, top_n)
    return out.withColumnRenamed("point_id", "node_id")


def generator_backup_batteries(spark: SparkSession, tables_dir: str, min_soc=50, top_n: int = 5) -> DataFrame:
    """For every generator, the nearest available charged batteries at any distance, to stand in when it fails."""
    t = open_tables(spark, tables_dir)
    generators = t.energy_asset.join(t.generation_asset, "asset_id", "left_semi")
    points = generators.select(F.col("asset_id").alias("point_id"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    return spatial.nearest_batteries_per_point(
        t.energy_asset, t.storage_asset, t.grid_node, points, min_soc, top_n, box_deg=None).withColumnRenamed("point_id", "generator_id")


def telemetry_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading with the node load, battery charge and open events of its time."""
    t = open_tables(spark, tables_dir)
    return context.readings_in_context(
        t.telemetry, t.energy_asset, t.grid_node, t.storage_asset, t.load_change, t.soc_change, t.grid_event)


def blackout_dispatch(spark: SparkSession, tables_dir: str, lat: float | None = None, lon: float | None = None,
                      node_id: int = 1) -> DataFrame:
    """Batteries one blackout call would set discharging (default: node 1)."""
    t = open_tables(spark, tables_dir)
    if lat is None or lon is None:
        lat, lon = node_location(t.grid_node, 1)
    return spatial.blackout_dispatch(t.energy_asset, t.storage_asset, t.grid_node, lat, lon, node_id)


# ---- data quality ----------------------------------------------------------

def transaction_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.transaction_violations(open_tables(spark, tables_dir).energy_transaction)


def account_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.account_violations(open_tables(spark, tables_dir).prosumer_account)


def event_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_violations(open_tables(spark, tables_dir).grid_event)


def asset_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return quality.asset_violations(t.grid_node, t.energy_asset, t.generation_asset, t.storage_asset)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(open_tables(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_references(open_tables(spark, tables_dir))


def ownership_share_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return quality.ownership_share_audit(t.prosumer_asset, t.energy_asset)


def subtype_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return quality.subtype_mismatch_audit(t.energy_asset, t.generation_asset, t.storage_asset)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_row_counts(open_tables(spark, tables_dir), ALL_TABLES)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of every table; a table whose
    file schema differs from its declaration fails the job."""
    return quality.column_profile(open_tables(spark, tables_dir), ALL_TABLES)


def meter_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy measured against energy sold, per generator and day."""
    t = open_tables(spark, tables_dir)
    return metering.meter_ledger_reconciliation(t.telemetry, t.generation_asset, t.energy_transaction)
