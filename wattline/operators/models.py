"""Learned and forecast views of the fleet: per-asset reading features with a
fault-risk classifier learned from inspections, and a next-day hourly output forecast per generator.

Features are built with grouped aggregations (partial per task, so a hot asset
costs no more than others) and models are trained with Spark ML, so neither
training nor scoring passes through one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.telemetry import valid_readings
from wattline.sources.schemas import ASSET_TYPES

def _spread(value: Column, name: str) -> list[Column]:
    """Level and spread of a measurement: mean, logarithm of the deviation, and distance of the extremes from the mean."""
    return [
        F.avg(value).alias(f"{name}_mean"),
        F.log(F.stddev_pop(value) + 0.01).alias(f"{name}_spread"),
        (F.max(value) - F.avg(value)).alias(f"{name}_peak"),
        (F.avg(value) - F.min(value)).alias(f"{name}_dip"),
    ]


def asset_features(readings: DataFrame, assets: DataFrame, generation: DataFrame, storage: DataFrame) -> DataFrame:
    """One feature row per energy_asset from how its readings behave.

    Power counts as a share of the asset's rating. A feature that an asset's readings cannot give
    (no readings, no rating, a constant value) is NULL. All aggregates are partial per task.
    """
    ratings = generation.select("asset_id", F.col("max_output_kw").alias("rating")).unionByName(
        storage.select("asset_id", F.col("max_discharge_rate_kw").alias("rating"))).where(F.col("rating") > 0)
    r = valid_readings(readings).join(ratings.groupBy("asset_id").agg(F.max("rating").alias("rating")), "asset_id", "left")
    load = (F.col("active_power_kw") / F.col("rating")).cast("double")
    heat = F.col("temperature_c").cast("double")
    behaviour = r.groupBy("asset_id").agg(
        *_spread(F.col("voltage").cast("double"), "voltage"),
        *_spread(F.col("frequency_hz").cast("double"), "frequency"),
        *_spread(heat, "temperature"),
        *_spread(load, "load"),
        F.regr_slope(heat, load).alias("heat_per_load"),
        F.avg(F.try_divide("reactive_power_kvar", "active_power_kw").cast("double")).alias("reactive_share"),
        F.avg(F.col("soc_snapshot").cast("double")).alias("charge_mean"),
        F.avg(F.col("active_power_kw").isNull().cast("double")).alias("power_missing"),
        F.avg(F.coalesce(F.col("active_power_kw") == 0, F.lit(False)).cast("double")).alias("power_zero"),
    )
    types = [F.coalesce(F.col("asset_type") == t, F.lit(False)).cast("double").alias(f"is_{t.lower()}") for t in ASSET_TYPES]
    return assets.select("asset_id", "asset_type", "asset_status", *types).join(behaviour, "asset_id", "left")


def holdout_flag(asset_id: Column, share: float = 0.25) -> Column:
    """Deterministic split: about ``share`` of assets are held out from training."""
    return F.pmod(F.xxhash64(asset_id), F.lit(1000)) < int(share * 1000)


def fault_risk(features: DataFrame, inspections: DataFrame, holdout_share: float = 0.25, reg: float = 0.01) -> DataFrame:
    """Learn from inspected assets which readings go with a fault, and score every asset.

    A logistic regression is fitted to the inspections with a recorded outcome, but for the held-out
    share, with both outcomes weighing the same. Missing features take the mean of the inspected
    assets; a feature that none of them has is left out. An asset without readings gets the risk of its type's mean behaviour.
    """
    names = [c for c in features.columns if c not in ("asset_id", "asset_type", "asset_status")]
    d = features.join(inspections.select("asset_id", "found_fault"), "asset_id", "left").withColumn(
        "label", F.col("found_fault").cast("double")).withColumn("holdout", holdout_flag(F.col("asset_id"), holdout_share))
    train = d.where(~F.col("holdout") & F.col("label").isNotNull())
    known = train.agg(F.avg("label").alias("label"), *[F.count(c).alias(c) for c in names]).first()
    share, names = known["label"], [c for c in names if known[c]]
    if share in (None, 0.0, 1.0):
        raise ValueError("the inspections must hold both faulty and sound assets")
    weighted = train.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    model = Pipeline(stages=[
        Imputer(inputCols=names, outputCols=[f"{c}_filled" for c in names]),
        VectorAssembler(inputCols=[f"{c}_filled" for c in names], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(regParam=reg, weightCol="weight"),
    ]).fit(weighted)
    return model.transform(d).select(
        "asset_id", "asset_type", "asset_status", "found_fault",
        vector_to_array("probability")[1].alias("fault_risk"),
        (F.col("prediction") == 1.0).alias("predicted_fault"),
        F.when(F.col("holdout"), "holdout").when(F.col("label").isNull(), "unlabelled").otherwise("train").alias("split"),
    )


def hourly_output_forecast(telemetry: DataFrame, generation: DataFrame, assets: DataFrame, forecast_day: Column,
                           history_days: int = 14, half_life_days: float = 3.0) -> DataFrame:
    """Next-day hourly output per generator.

    For every generator and hour of day, the output as a share of rating is
    averaged over the previous ``history_days`` days with weights halving every
    ``half_life_days``; the forecast is that share times the rating, capped to
    0..rating. An hour the generator has no history for takes the fleet's share
    for that hour and generator type (solar output follows the sun for all
    panels), failing that the generator's all-hours mean, then its type's, then 0.
    Every rated generator gets a forecast, with readings or without.
    """
    start = F.date_sub(forecast_day, history_days)
    gens = assets.where(F.col("asset_type").isin("SOLAR", "WIND")).select("asset_id", "asset_type").join(
        generation.where(F.col("max_output_kw") > 0).select("asset_id", "max_output_kw"), "asset_id")
    r = valid_readings(telemetry).where(
        F.col("active_power_kw").isNotNull()
        & (F.col("ts") >= F.to_timestamp(start)) & (F.col("ts") < F.to_timestamp(forecast_day))
    ).join(gens, "asset_id")
    age = F.datediff(forecast_day, F.to_date("ts")).cast("double")
    w = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    share = (F.col("active_power_kw") / F.col("max_output_kw")).cast("double")
    r = r.withColumn("_w", w).withColumn("_s", share).withColumn("hour_of_day", F.hour("ts"))
    by_hour = r.groupBy("asset_id", "hour_of_day").agg(
        (F.sum(F.col("_w") * F.col("_s")) / F.sum("_w")).alias("_share_h"), F.count(F.lit(1)).alias("samples"))
    overall = r.groupBy("asset_id").agg((F.sum(F.col("_w") * F.col("_s")) / F.sum("_w")).alias("_share_all"),
                                        F.countDistinct(F.to_date("ts")).alias("history_days"))
    fleet = r.groupBy("asset_type", "hour_of_day").agg(
        (F.sum(F.col("_w") * F.col("_s")) / F.sum("_w")).alias("_share_fleet"))
    of_type = r.groupBy("asset_type").agg((F.sum(F.col("_w") * F.col("_s")) / F.sum("_w")).alias("_share_type"))
    hours = gens.select("asset_id", "asset_type", "max_output_kw").join(overall, "asset_id", "left").withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    f = hours.join(by_hour, ["asset_id", "hour_of_day"], "left").join(
        fleet, ["asset_type", "hour_of_day"], "left").join(of_type, "asset_type", "left")
    share_f = F.coalesce(F.col("_share_h"), F.col("_share_fleet"), F.col("_share_all"), F.col("_share_type"), F.lit(0.0))
    share_f = F.least(F.greatest(share_f, F.lit(0.0)), F.lit(1.0))
    return f.select(
        "asset_id", "asset_type",
        (F.to_timestamp(forecast_day) + F.make_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
        F.round(share_f * F.col("max_output_kw").cast("double"), 3).alias("forecast_kw"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce("history_days", F.lit(0)).alias("history_days"),
    )
