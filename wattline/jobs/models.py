"""Open-ended jobs: fault-risk scoring, output forecasting and the row-by-row
trigger replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.common import date, open_tables
from wattline.operators import models, trigger_replay
from wattline.session import shared_root


def fault_risk_model(spark: SparkSession, tables_dir: str, holdout_share: float = 0.25) -> DataFrame:
    """Learn from the readings before each inspection which assets have a fault and score
    every asset's fault risk (probability), with its inspection outcome and its split."""
    t = open_tables(spark, tables_dir)
    features = models.asset_features(t.inspection_reading, t.energy_asset, t.generation_asset, t.storage_asset)
    shared_root(spark)
    return models.fault_risk(features.checkpoint(), t.asset_inspection, holdout_share)


def solar_output_forecast(spark: SparkSession, tables_dir: str, forecast_day: str = "2026-02-09") -> DataFrame:
    """Each generator's hourly output forecast for ``forecast_day`` from the
    readings of the days before it and its rating."""
    t = open_tables(spark, tables_dir)
    return models.hourly_output_forecast(t.telemetry, t.generation_asset, t.energy_asset, date(forecast_day))


def row_by_row_trigger_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and charge changes replayed one at a time per node, each seeing
    the effects of all earlier ones; returns every event and the batteries each
    load-balance event dispatched."""
    t = open_tables(spark, tables_dir)
    return trigger_replay.trigger_replay(t.telemetry, t.soc_change, t.energy_asset, t.storage_asset, t.grid_node)
