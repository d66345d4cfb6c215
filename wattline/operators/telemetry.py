"""Telemetry analytics: generator efficiency decay, thermal anomalies, rollups and
reading-stream hygiene (de-duplication, lateness, month layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.money import dec, round_to
from wattline.functions.readings import ingest_rule_breaks, is_valid_reading, reading_rule_breaks, rule_reasons
from wattline.plans.sequence import running_aggregate, time_bucket, with_neighbours

READING_COLUMNS = [
    "reading_id", "asset_id", "ts", "voltage", "frequency_hz", "temperature_c",
    "active_power_kw", "reactive_power_kvar", "soc_snapshot",
]

# Width of the time slices that per-asset windows are partitioned by.
DEFAULT_BUCKET_SECONDS = 3600


def valid_readings(telemetry: DataFrame) -> DataFrame:
    """Readings that satisfy the readings table's NOT NULL and range rules."""
    return telemetry.where(is_valid_reading())


def reading_violations(telemetry: DataFrame) -> DataFrame:
    """(reading_id, reasons) for every reading that breaks at least one rule."""
    return (
        telemetry.select("reading_id", rule_reasons(reading_rule_breaks()).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def refused_readings(telemetry: DataFrame) -> DataFrame:
    """(reading_id, reasons) for every reading that the store does not take, those without an id included."""
    return telemetry.select("reading_id", rule_reasons(ingest_rule_breaks()).alias("reasons")).where(F.size("reasons") > 0)


def efficiency_decay(
    telemetry: DataFrame,
    assets: DataFrame,
    generation: DataFrame,
    window: int = 10,
    drop_points: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per generator reading: output as percent of rating, the mean over this and up
    to ``window - 1`` earlier readings, their gap, and an ANOMALY flag when the
    reading lies more than ``drop_points`` points below the mean.

    The mean is kept as an exact (sum, count) pair; the rating is constant per
    asset, so every quotient is formed once from exact decimals and the flag is
    decided by cross-multiplying, never from rounded values.
    """
    r = valid_readings(telemetry).where(F.col("active_power_kw").isNotNull()).select(
        "reading_id", "asset_id", "ts", "active_power_kw"
    ).join(generation.select("asset_id"), "asset_id", "left_semi")
    # Only generators' readings are sorted into windows. The rating is constant per asset,
    # so it and the asset's type are joined to the windowed result.
    j = with_neighbours(
        r, ["asset_id"], ["ts", "reading_id"], time_bucket(F.col("ts"), bucket_seconds),
        ["active_power_kw"], before=window - 1,
    )
    j = j.join(assets.select("asset_id", "asset_type"), "asset_id").join(
        generation.select("asset_id", "max_output_kw"), "asset_id"
    )
    powers = F.concat(F.transform("prior_rows", lambda x: x["active_power_kw"]), F.array("active_power_kw"))
    s = F.aggregate(powers, dec(0, 12, 3), lambda acc, x: (acc + x).cast("decimal(12,3)"))
    c = F.size(powers).cast("decimal(2,0)")
    p, rating = F.col("active_power_kw"), F.col("max_output_kw")
    hundred = dec(100, 3, 0)
    j = j.withColumn("_s", s).withColumn("_c", c)
    s, c = F.col("_s"), F.col("_c")
    eff = F.try_divide(p * hundred, rating)
    mean = F.try_divide(s * hundred, c * rating)
    delta = F.try_divide((p * c - s) * hundred, c * rating)
    pts = dec(drop_points, 4, 0)
    lhs, rhs = pts * p * c, pts * s - c * rating
    anomaly = F.when(rating > 0, lhs < rhs).when(rating < 0, lhs > rhs).otherwise(F.lit(False))
    return j.select(
        "reading_id", "asset_id", "asset_type", "ts", "active_power_kw", "max_output_kw",
        round_to(eff, 2, 12).alias("efficiency_pct"),
        round_to(mean, 2, 12).alias("rolling_avg_eff_10"),
        round_to(delta, 2, 12).alias("efficiency_delta"),
        F.when(anomaly, F.lit("ANOMALY")).otherwise(F.lit("NORMAL")).alias("efficiency_flag"),
    )


def thermal_anomalies(
    telemetry: DataFrame,
    spike_c: int = 5,
    spike_within_s: int = 60,
    over_temp_c: int = 80,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per reading: neighbouring temperatures, whole seconds since the previous
    reading, the rise, and THERMAL_SPIKE / OVER_TEMP / NORMAL."""
    r = valid_readings(telemetry).where(F.col("temperature_c").isNotNull()).select(
        "reading_id", "asset_id", "ts", "temperature_c"
    )
    r = with_neighbours(
        r, ["asset_id"], ["ts", "reading_id"], time_bucket(F.col("ts"), bucket_seconds),
        ["temperature_c", "ts"], before=1, after=1,
    )
    prev = F.get(F.col("prior_rows"), 0)
    nxt = F.get(F.col("next_rows"), 0)
    out = r.select(
        "reading_id", "asset_id", "ts", "temperature_c",
        prev["temperature_c"].alias("prev_temp"),
        nxt["temperature_c"].alias("next_temp"),
        F.timestamp_diff("SECOND", prev["ts"], F.col("ts")).cast("long").alias("secs_since_prev"),
        (F.col("temperature_c") - prev["temperature_c"]).cast("decimal(7,2)").alias("temp_delta_c"),
    )
    flag = (
        F.when((F.col("temp_delta_c") > spike_c) & (F.col("secs_since_prev") <= spike_within_s), F.lit("THERMAL_SPIKE"))
        .when(F.col("temperature_c") > over_temp_c, F.lit("OVER_TEMP"))
        .otherwise(F.lit("NORMAL"))
    )
    return out.withColumn("thermal_flag", flag)


def asset_anomaly_summary(efficiency: DataFrame, thermal: DataFrame) -> DataFrame:
    """Per asset: counts of efficiency anomalies, thermal spikes and over-temperature
    readings, and the latest flagged reading time."""
    e = efficiency.where(F.col("efficiency_flag") == "ANOMALY").select(
        "asset_id", "ts", F.lit(1).alias("ea"), F.lit(0).alias("sp"), F.lit(0).alias("ot")
    )
    t = thermal.where(F.col("thermal_flag").isin("THERMAL_SPIKE", "OVER_TEMP")).select(
        "asset_id", "ts", F.lit(0).alias("ea"),
        (F.col("thermal_flag") == "THERMAL_SPIKE").cast("int").alias("sp"),
        (F.col("thermal_flag") == "OVER_TEMP").cast("int").alias("ot"),
    )
    return e.unionByName(t).groupBy("asset_id").agg(
        F.sum("ea").cast("long").alias("efficiency_anomalies"),
        F.sum("sp").cast("long").alias("thermal_spikes"),
        F.sum("ot").cast("long").alias("over_temp"),
        F.max("ts").alias("last_anomaly_ts"),
    )


def hourly_rollup(telemetry: DataFrame) -> DataFrame:
    """Per asset and UTC hour: counts and voltage, frequency, temperature and power
    statistics. Aggregation is partial per task first, so a hot asset costs no more
    than any other."""
    r = valid_readings(telemetry).withColumn("hour", F.date_trunc("hour", "ts"))
    g = r.groupBy("asset_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        F.sum("voltage").alias("_sv"),
        F.sum("frequency_hz").alias("_sf"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.sum("active_power_kw").alias("_sp"),
        F.count("active_power_kw").alias("_np"),
    )
    return g.select(
        "asset_id", "hour", "readings", "min_voltage", "max_voltage",
        round_to(F.col("_sv") / F.col("readings"), 3, 7).alias("avg_voltage"),
        round_to(F.col("_sf") / F.col("readings"), 3, 6).alias("avg_frequency_hz"),
        "max_temperature_c",
        round_to(F.try_divide(F.col("_sp"), F.col("_np")), 3, 10).alias("avg_active_power_kw"),
    )


def dedup_readings(telemetry: DataFrame) -> DataFrame:
    """Keep the first arrival (lowest reading_id) of each set of readings equal in
    every field but reading_id (NULL equals NULL), with the size of the set.

    Grouping on the value columns treats NULLs as equal and aggregates partially
    before the shuffle.
    """
    fields = [c for c in READING_COLUMNS if c != "reading_id"]
    return telemetry.groupBy(*fields).agg(
        F.min("reading_id").alias("reading_id"), F.count(F.lit(1)).alias("copies")
    ).select("reading_id", *fields, "copies")


def late_arrivals(
    telemetry: DataFrame, threshold_seconds: int = 60, bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Per asset, readings that arrived (by reading_id) after a newer reading of the
    same asset by more than ``threshold_seconds``."""
    r = telemetry.where(F.col("ts").isNotNull()).select("reading_id", "asset_id", "ts")
    r = r.withColumn("_us", F.unix_micros("ts"))
    r = running_aggregate(
        r, ["asset_id"], ["reading_id"], F.floor(F.col("reading_id") / bucket_rows).cast("long"),
        "_us", "max", "_prior_max", include_current=False,
    )
    lag_us = F.col("_prior_max") - F.col("_us")
    late = lag_us > F.lit(threshold_seconds * 1_000_000)
    g = r.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, lag_us)).alias("_max_lag_us"),
    )
    return g.where(F.col("late") > 0).select(
        "asset_id", "readings", "late", F.floor(F.col("_max_lag_us") / 1_000_000).cast("long").alias("max_lag_seconds")
    )


def month_layout(store: DataFrame) -> DataFrame:
    """Per month partition: readings, distinct assets and time span."""
    return store.groupBy("ym").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("asset_id").alias("assets"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def soc_feed_from_readings(telemetry: DataFrame, storage: DataFrame) -> DataFrame:
    """Battery readings' charge snapshots as a state-of-charge change feed."""
    r = valid_readings(telemetry).where(F.col("soc_snapshot").isNotNull())
    r = r.join(storage.select("asset_id"), "asset_id", "left_semi")
    return r.select(
        F.col("reading_id").alias("seq"), "asset_id", "ts", F.col("soc_snapshot").alias("new_soc")
    )


def heavy_hitters(telemetry: DataFrame, share: float) -> DataFrame:
    """Assets sending more than ``share`` of all readings, with exact counts and
    shares. Counts per asset are combined map-side; the total is a single number
    taken from the same aggregate, so only that number reaches the driver."""
    counts = telemetry.groupBy("asset_id").agg(F.count(F.lit(1)).alias("readings_est"))
    n = counts.agg(F.sum("readings_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("readings_est") > F.lit(share * n)).select(
        "asset_id", "readings_est", (F.col("readings_est") / F.lit(float(max(n, 1)))).alias("share_est"))


def node_voltage_quantiles(telemetry: DataFrame, assets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile voltage per node and UTC day,
    with exact counts. The quantile sketch merges partial sketches, so a hot node
    is summarised in parallel."""
    r = valid_readings(telemetry).select("asset_id", "ts", "voltage")
    r = r.join(assets.select("asset_id", F.col("grid_node_id").alias("node_id")), "asset_id", "left")
    g = r.groupBy("node_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("voltage", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return g.select(
        "node_id", "day", "readings",
        F.col("q")[0].cast("decimal(7,3)").alias("p05"),
        F.col("q")[1].cast("decimal(7,3)").alias("p50"),
        F.col("q")[2].cast("decimal(7,3)").alias("p95"),
    )


def reporting_assets_per_node_hour(telemetry: DataFrame, assets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reading counts and a HyperLogLog estimate of distinct reporting assets
    per node and UTC hour."""
    r = valid_readings(telemetry).select("asset_id", "ts")
    r = r.join(assets.select("asset_id", F.col("grid_node_id").alias("node_id")), "asset_id", "left")
    return r.groupBy("node_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("asset_id", rsd).cast("long").alias("assets_est"),
    )
