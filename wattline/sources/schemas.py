"""Declared schemas, enum domains and reference keys of the grid tables.

Every table is read with an explicit StructType; nothing is inferred.
Enum domains are listed in their declared order, which is also their sort order.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DecimalType
L = T.LongType()
S = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grid_node": _schema(
        ("node_id", L), ("node_name", S), ("node_type", S), ("lon", DBL), ("lat", DBL),
        ("service_radius_km", D(8, 3)), ("max_load_mw", D(10, 3)),
        ("current_load_mw", D(10, 3)), ("node_status", S),
    ),
    "energy_asset": _schema(
        ("asset_id", L), ("asset_type", S), ("manufacturer", S), ("model_number", S),
        ("installation_date", DATE), ("lon", DBL), ("lat", DBL), ("grid_node_id", L),
        ("asset_status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "generation_asset": _schema(
        ("asset_id", L), ("max_output_kw", D(10, 3)), ("panel_efficiency", D(5, 2)),
        ("panel_count", L), ("orientation_deg", D(5, 2)),
    ),
    "storage_asset": _schema(
        ("asset_id", L), ("capacity_kwh", D(10, 3)), ("current_soc", D(5, 2)),
        ("cycle_count", L), ("chemistry", S), ("max_charge_rate_kw", D(8, 3)),
        ("max_discharge_rate_kw", D(8, 3)),
    ),
    "telemetry": _schema(
        ("reading_id", L), ("asset_id", L), ("ts", TS), ("voltage", D(7, 3)),
        ("frequency_hz", D(6, 3)), ("temperature_c", D(6, 2)), ("active_power_kw", D(10, 3)),
        ("reactive_power_kvar", D(10, 3)), ("soc_snapshot", D(5, 2)),
    ),
    "prosumer_account": _schema(
        ("prosumer_id", L), ("full_name", S), ("email", S), ("grid_node_id", L),
        ("wallet_balance", D(12, 4)), ("tariff_class", S), ("enrollment_date", DATE),
        ("is_active", T.BooleanType()),
    ),
    "prosumer_asset": _schema(
        ("prosumer_id", L), ("asset_id", L), ("ownership_pct", D(5, 2)), ("since_date", DATE),
    ),
    "energy_transaction": _schema(
        ("txn_id", L), ("prosumer_id", L), ("asset_id", L), ("txn_type", S),
        ("energy_kwh", D(10, 4)), ("unit_price", D(8, 6)), ("tariff_period", S),
        ("txn_ts", TS), ("txn_status", S), ("reference_id", S),
    ),
    "grid_event": _schema(
        ("event_id", L), ("event_type", S), ("node_id", L), ("asset_id", L), ("severity", S),
        ("event_ts", TS), ("resolved_ts", TS), ("description", S), ("triggered_by", S),
    ),
    "soc_change": _schema(("seq", L), ("asset_id", L), ("ts", TS), ("new_soc", D(5, 2))),
    "load_change": _schema(("seq", L), ("node_id", L), ("ts", TS), ("current_load_mw", D(10, 3))),
    "blackout_incident": _schema(
        ("incident_id", L), ("node_id", L), ("lat", DBL), ("lon", DBL), ("reported_ts", TS),
    ),
}

# Outcome of one visit per asset, and the readings of the two days before it.
SCHEMAS["asset_inspection"] = _schema(("asset_id", L), ("inspected_ts", TS), ("found_fault", T.BooleanType()))
SCHEMAS["inspection_reading"] = SCHEMAS["telemetry"]

# The nine tables of the stored model, in their load order.
STORED_TABLES = [
    "grid_node", "energy_asset", "generation_asset", "storage_asset", "telemetry",
    "prosumer_account", "prosumer_asset", "energy_transaction", "grid_event",
]
# The stored tables plus the three feeds that replace row updates and procedure calls.
ALL_TABLES = STORED_TABLES + ["soc_change", "load_change", "blackout_incident"]

# Enum domains, in declared order.
NODE_TYPES = ["SUBSTATION", "TRANSFORMER", "DISTRIBUTION"]
NODE_STATUSES = ["NORMAL", "STRESSED", "BLACKOUT", "MAINTENANCE"]
ASSET_TYPES = ["SOLAR", "WIND", "BATTERY", "INVERTER"]
ASSET_STATUSES = ["ACTIVE", "IDLE", "FAULT", "MAINTENANCE", "DISCHARGING"]
CHEMISTRIES = ["LFP", "NMC", "NCA", "VRLA"]
TARIFF_CLASSES = ["RESIDENTIAL", "COMMERCIAL", "INDUSTRIAL"]
TXN_TYPES = ["ENERGY_IN", "ENERGY_OUT", "ADJUSTMENT", "FEE"]
TARIFF_PERIODS = ["PEAK", "OFF_PEAK", "SHOULDER"]
TXN_STATUSES = ["PENDING", "COMMITTED", "REVERSED"]
EVENT_TYPES = [
    "BLACKOUT", "OVERLOAD", "VOLTAGE_SAG", "FREQ_DEVIATION",
    "BATTERY_LOW", "BATTERY_FULL", "LOAD_BALANCE", "MAINTENANCE",
]
SEVERITIES = ["INFO", "WARNING", "CRITICAL"]
TRIGGER_SOURCES = ["TRIGGER", "EVENT_SCHEDULER", "MANUAL", "API"]

# Shape of every raised event before it is given an event_id: source_id names the
# reading, change, node or incident that raised it.
EVENT_COLUMNS = [
    "source_id", "event_type", "node_id", "asset_id", "severity",
    "event_ts", "resolved_ts", "description", "triggered_by",
]

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("energy_asset", "grid_node_id", "grid_node", "node_id"),
    ("prosumer_account", "grid_node_id", "grid_node", "node_id"),
    ("grid_event", "node_id", "grid_node", "node_id"),
    ("generation_asset", "asset_id", "energy_asset", "asset_id"),
    ("storage_asset", "asset_id", "energy_asset", "asset_id"),
    ("prosumer_asset", "asset_id", "energy_asset", "asset_id"),
    ("energy_transaction", "asset_id", "energy_asset", "asset_id"),
    ("grid_event", "asset_id", "energy_asset", "asset_id"),
    ("prosumer_asset", "prosumer_id", "prosumer_account", "prosumer_id"),
    ("energy_transaction", "prosumer_id", "prosumer_account", "prosumer_id"),
]
