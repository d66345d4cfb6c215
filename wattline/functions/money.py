"""Exact decimal helpers. Money and measures never pass through doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int, precision: int = 18, scale: int | None = None) -> Column:
    """A decimal literal; a Python float would turn the expression into a double."""
    d = Decimal(str(value))
    if scale is None:
        scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def round_to(col: Column, places: int, precision: int) -> Column:
    """Round half away from zero and fix the result type."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def gross(energy: Column, price: Column) -> Column:
    """energy_kwh * unit_price at 4 places, the ledger's gross amount."""
    return round_to(energy * price, 4, 12)
