"""Conforming loosely typed input to the declared schemas.

Incoming files may carry numbers as text, miss optional columns or add columns of
their own. ``conform`` casts every declared column with ``try_cast`` (a value
that does not fit becomes NULL and is reported), gives omitted columns their
declared defaults (an explicit NULL stays NULL), and drops undeclared columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.sources.schemas import SCHEMAS

AS_OF = object()

# Column defaults of the stored tables; AS_OF stands for the load time.
DEFAULTS: dict[str, dict[str, object]] = {
    "grid_node": {"node_type": "SUBSTATION", "service_radius_km": Decimal("5"), "current_load_mw": Decimal("0"),
                  "node_status": "NORMAL"},
    "energy_asset": {"asset_status": "ACTIVE", "created_at": AS_OF, "updated_at": AS_OF},
    "generation_asset": {"panel_count": 1},
    "storage_asset": {"current_soc": Decimal("100"), "cycle_count": 0, "chemistry": "LFP"},
    "telemetry": {"frequency_hz": Decimal("50")},
    "prosumer_account": {"wallet_balance": Decimal("0"), "tariff_class": "RESIDENTIAL", "is_active": True},
    "prosumer_asset": {"ownership_pct": Decimal("100")},
    "energy_transaction": {"txn_ts": AS_OF, "txn_status": "PENDING"},
    "grid_event": {"severity": "INFO", "event_ts": AS_OF, "triggered_by": "TRIGGER"},
}


def conform(df: DataFrame, table: str, as_of: Column | None = None) -> DataFrame:
    """The declared columns of ``table`` plus ``conform_errors``, the names of the
    columns whose given value could not be cast."""
    now = as_of if as_of is not None else F.current_timestamp()
    cols, errors = [], []
    for field in SCHEMAS[table].fields:
        name, dtype = field.name, field.dataType
        if name in df.columns:
            cast = F.col(name).try_cast(dtype)
            errors.append(F.when(F.col(name).isNotNull() & cast.isNull(), F.lit(name)))
        else:
            default = DEFAULTS.get(table, {}).get(name)
            value = now if default is AS_OF else F.lit(default)
            cast = value.cast(dtype)
        cols.append(cast.alias(name))
    err = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return df.select(*cols, err.alias("conform_errors"))
