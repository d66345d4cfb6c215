"""Time-of-use tariff: period and price from the hour of a posting, and local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.money import dec

# Tariff bands: PEAK 17:00-21:59 at 0.25, SHOULDER 07:00-16:59 at 0.15,
# OFF_PEAK 22:00-06:59 at 0.08 (price per kWh).
PEAK_HOURS = (17, 21)
SHOULDER_HOURS = (7, 16)
PEAK_PRICE, SHOULDER_PRICE, OFF_PEAK_PRICE = "0.25", "0.15", "0.08"


def local_time(at: str | Column, tz: str) -> Column:
    """What clocks in ``tz`` show at a UTC time."""
    return F.from_utc_timestamp(at, tz)


def local_day_start(day: Column, tz: str) -> Column:
    """The UTC time at which a date begins in ``tz``. As a bound of ``txn_ts`` it reaches the table scan."""
    return F.to_utc_timestamp(day, tz)


def tou_period(hour: Column) -> Column:
    return (
        F.when(hour.between(*PEAK_HOURS), F.lit("PEAK"))
        .when(hour.between(*SHOULDER_HOURS), F.lit("SHOULDER"))
        .otherwise(F.lit("OFF_PEAK"))
    )


def tou_price(hour: Column) -> Column:
    return (
        F.when(hour.between(*PEAK_HOURS), dec(PEAK_PRICE, 3, 2))
        .when(hour.between(*SHOULDER_HOURS), dec(SHOULDER_PRICE, 3, 2))
        .otherwise(dec(OFF_PEAK_PRICE, 3, 2))
    )


def enum_position(col: Column, domain: list[str]) -> Column:
    """1-based declared position of an enum value (0 when outside the domain)."""
    return F.array_position(F.array(*[F.lit(v) for v in domain]), col)
