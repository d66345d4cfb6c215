"""Column expressions for sensor readings: validity rules and month keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table rules of a reading: NOT NULL columns and the inclusive voltage and frequency ranges.
VOLTAGE_MIN, VOLTAGE_MAX = Decimal("190"), Decimal("250")
FREQUENCY_MIN, FREQUENCY_MAX = Decimal("45"), Decimal("55")


def reading_rule_breaks() -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs in reporting order. A NULL value fails only its NULL rule."""
    v, f = F.col("voltage"), F.col("frequency_hz")
    return [
        ("ASSET_ID_NULL", F.col("asset_id").isNull()),
        ("TS_NULL", F.col("ts").isNull()),
        ("VOLTAGE_NULL", v.isNull()),
        ("FREQUENCY_NULL", f.isNull()),
        ("VOLTAGE_RANGE", v.isNotNull() & ~v.between(VOLTAGE_MIN, VOLTAGE_MAX)),
        ("FREQUENCY_RANGE", f.isNotNull() & ~f.between(FREQUENCY_MIN, FREQUENCY_MAX)),
    ]


def ingest_rule_breaks() -> list[tuple[str, Column]]:
    """What keeps a reading out of the store: the table rules, and a missing key."""
    return [("READING_ID_NULL", F.col("reading_id").isNull()), *reading_rule_breaks()]


def rule_reasons(breaks: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in the given order, in one pass."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in breaks]))


def is_valid_reading() -> Column:
    """A reading the readings table accepts."""
    v, f = F.col("voltage"), F.col("frequency_hz")
    return (
        F.col("reading_id").isNotNull()
        & F.col("asset_id").isNotNull()
        & F.col("ts").isNotNull()
        & v.between(VOLTAGE_MIN, VOLTAGE_MAX)
        & f.between(FREQUENCY_MIN, FREQUENCY_MAX)
    )


def month_key(ts: Column) -> Column:
    """year * 100 + month of a UTC timestamp, the store's partition key."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
