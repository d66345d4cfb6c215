"""Comparing what the meters measured with what the ledger sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.money import dec, round_to
from wattline.operators.billing import unique_transactions
from wattline.operators.telemetry import DEFAULT_BUCKET_SECONDS, valid_readings
from wattline.plans.sequence import time_bucket, with_neighbours

MICROS_PER_HOUR = 3_600_000_000


def meter_ledger_reconciliation(telemetry: DataFrame, generation: DataFrame, txns: DataFrame,
                                max_hold_seconds: int = 300) -> DataFrame:
    """Per generator and UTC day: energy measured, energy sold, and their difference.

    A reading's power holds until the generator's next reading, for ``max_hold_seconds`` at
    most, and counts for the day of the reading; a copy delivered again holds for no time. Sold
    are committed ENERGY_IN postings. A day with only one side has 0 on the other.
    """
    generators = generation.select("asset_id").distinct()
    r = valid_readings(telemetry).where(F.col("active_power_kw").isNotNull()).select(
        "reading_id", "asset_id", "ts", "active_power_kw").join(generators, "asset_id", "left_semi")
    r = with_neighbours(r, ["asset_id"], ["ts", "reading_id"], time_bucket(F.col("ts"), DEFAULT_BUCKET_SECONDS),
                        ["ts"], after=1)
    until_next = F.unix_micros(F.get("next_rows", F.lit(0))["ts"]) - F.unix_micros("ts")
    held = F.least(until_next, F.lit(max_hold_seconds * 1_000_000)).cast("decimal(12,0)")
    measured = r.groupBy("asset_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.col("active_power_kw") * held).cast("decimal(24,3)").alias("_kw_micros"))
    # 14 places separate any quotient from a rounding tie, so rounding it again to 4 is exact.
    measured = measured.select("asset_id", "day", (F.col("_kw_micros") / dec(MICROS_PER_HOUR, 10)).alias("_measured"))

    committed = txns.where((F.col("txn_type") == "ENERGY_IN") & (F.col("txn_status") == "COMMITTED"))
    sold = unique_transactions(committed).join(generators, "asset_id", "left_semi").groupBy(
        "asset_id", F.to_date("txn_ts").alias("day")).agg(F.sum("energy_kwh").alias("_sold"))

    m, s = F.coalesce("_measured", dec(0)), F.coalesce("_sold", dec(0))
    return measured.join(sold, ["asset_id", "day"], "full").select(
        "asset_id", "day", round_to(m, 4, 20).alias("measured_kwh"), round_to(s, 4, 20).alias("sold_kwh"),
        round_to(m - s, 4, 20).alias("difference_kwh"))
