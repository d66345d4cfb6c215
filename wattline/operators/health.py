"""Grid health reporting: node dashboard, health score, battery ranking, counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.money import dec, round_to
from wattline.operators.monitor import load_ratio

# Health score weights: 40 points for full load, 5 per open fault, and a battery
# penalty of 30 below 20 % mean charge or 15 below 50 %.
LOAD_WEIGHT = 40
FAULT_WEIGHT = 5
LOW_SOC, LOW_SOC_PENALTY = 20, 30
MID_SOC, MID_SOC_PENALTY = 50, 15

# Battery ranking: 0.4 points per percent of charge, up to 30 points for cycle life
# (0.005 per cycle below 6000), plus points by status.
SOC_WEIGHT = Decimal("0.4")
CYCLE_LIFE = 6000
CYCLE_WEIGHT = Decimal("0.005")
STATUS_POINTS = {"ACTIVE": 30, "IDLE": 25, "DISCHARGING": 20, "MAINTENANCE": 10}


def _asset_counts(assets: DataFrame) -> DataFrame:
    st = F.col("asset_status")
    return assets.groupBy(F.col("grid_node_id").alias("node_id")).agg(
        F.count_distinct("asset_id").alias("total_assets"),
        F.count_if(st == "ACTIVE").alias("assets_active"),
        F.count_if(st == "DISCHARGING").alias("batteries_discharging"),
        F.count_if(st == "FAULT").alias("assets_in_fault"),
    )


def _mean_soc(assets: DataFrame, storage: DataFrame, battery_type_only: bool) -> DataFrame:
    a = assets.where(F.col("asset_type") == "BATTERY") if battery_type_only else assets
    j = a.select("asset_id", F.col("grid_node_id").alias("node_id")).join(
        storage.select("asset_id", "current_soc"), "asset_id"
    )
    return j.groupBy("node_id").agg(
        F.sum("current_soc").alias("_soc_sum"), F.count("current_soc").alias("_soc_n")
    ).select("node_id", F.try_divide(F.col("_soc_sum"), F.col("_soc_n")).alias("_mean_soc"))


def _open_events(events: DataFrame, severities: list[str], name: str) -> DataFrame:
    e = events.where(F.col("resolved_ts").isNull() & F.col("severity").isin(*severities) & F.col("node_id").isNotNull())
    return e.groupBy("node_id").agg(F.count(F.lit(1)).alias(name))


def grid_dashboard(nodes: DataFrame, assets: DataFrame, storage: DataFrame, events: DataFrame) -> DataFrame:
    """Per node: load utilisation, asset counts by status, mean battery charge and
    open critical events. Each side is aggregated before it meets the nodes."""
    j = (
        nodes.join(_asset_counts(assets), "node_id", "left")
        .join(_mean_soc(assets, storage, battery_type_only=False), "node_id", "left")
        .join(_open_events(events, ["CRITICAL"], "open_critical_events"), "node_id", "left")
    )
    z = F.lit(0).cast("long")
    return j.select(
        "node_id", "node_name", "node_status", "current_load_mw", "max_load_mw",
        round_to(load_ratio() * 100, 1, 12).alias("load_utilisation_pct"),
        F.coalesce("total_assets", z).alias("total_assets"),
        F.coalesce("assets_active", z).alias("assets_active"),
        F.coalesce("batteries_discharging", z).alias("batteries_discharging"),
        F.coalesce("assets_in_fault", z).alias("assets_in_fault"),
        round_to(F.col("_mean_soc"), 1, 6).alias("avg_battery_soc_pct"),
        F.coalesce("open_critical_events", z).alias("open_critical_events"),
    )


def grid_health_score(nodes: DataFrame, assets: DataFrame, storage: DataFrame, events: DataFrame) -> DataFrame:
    """A 0-100 score per node from load, battery charge and open faults, lowest first."""
    j = (
        nodes.withColumn("_ratio", load_ratio())
        .join(_mean_soc(assets, storage, battery_type_only=True), "node_id", "left")
        .join(_open_events(events, ["WARNING", "CRITICAL"], "_faults"), "node_id", "left")
    )
    faults = F.coalesce(F.col("_faults"), F.lit(0)).cast("long")
    m = F.col("_mean_soc")
    penalty = F.when(m < LOW_SOC, F.lit(LOW_SOC_PENALTY)).when(m < MID_SOC, F.lit(MID_SOC_PENALTY)).otherwise(F.lit(0))
    raw = round_to(dec(100, 3, 0) - dec(LOAD_WEIGHT, 2, 0) * F.col("_ratio") - penalty - FAULT_WEIGHT * faults, 1, 12)
    score = F.when(raw < 0, dec(0, 12, 1)).otherwise(raw)
    return j.select(
        "node_id", "node_name", "node_status",
        round_to(F.col("_ratio") * 100, 1, 12).alias("load_pct"),
        round_to(m, 1, 6).alias("avg_battery_soc"),
        faults.alias("open_faults"),
        score.alias("health_score"),
    ).orderBy(F.col("health_score").asc_nulls_first(), "node_id")


def battery_base_score() -> Column:
    """0.4 * charge + 0.005 * max(0, 6000 - cycles); NULL without a cycle count."""
    cycles_left = F.lit(CYCLE_LIFE) - F.col("cycle_count")
    life = F.when(cycles_left < 0, F.lit(0)).otherwise(cycles_left)
    return (F.lit(SOC_WEIGHT) * F.col("current_soc") + F.lit(CYCLE_WEIGHT) * life).cast("decimal(26,3)")


def status_points() -> Column:
    expr = F.lit(0)
    for status, pts in reversed(list(STATUS_POINTS.items())):
        expr = F.when(F.col("asset_status") == status, F.lit(pts)).otherwise(expr)
    return expr


def battery_health_ranking(assets: DataFrame, storage: DataFrame, nodes: DataFrame, as_of: Column) -> DataFrame:
    """Composite battery score, fleet-wide rank by the base score, and age.

    A fleet-wide RANK() would send every battery to one task. Instead the batteries
    are counted per distinct base score (a table bounded by the number of distinct
    scores, not batteries), a running count over that table gives each score's rank,
    and the rank is joined back on the score.
    """
    b = assets.join(storage, "asset_id").join(
        nodes.select(F.col("node_id").alias("grid_node_id"), "node_name"), "grid_node_id"
    ).withColumn("_base", battery_base_score())
    per_score = b.groupBy("_base").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(F.col("_base").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.withColumn("health_rank", (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int"))
    b = b.join(ranks.select("_base", "health_rank"), b["_base"].eqNullSafe(ranks["_base"]), "left").drop(ranks["_base"])
    return b.select(
        "asset_id", "manufacturer", "node_name", "current_soc", "capacity_kwh", "cycle_count", "chemistry",
        "asset_status",
        round_to(F.col("_base") + status_points(), 1, 8).alias("battery_health_score"),
        "health_rank",
        F.col("installation_date").alias("install_date"),
        F.datediff(F.to_date(as_of), F.col("installation_date")).cast("int").alias("age_days"),
    )


def stressed_node_count(nodes: DataFrame) -> DataFrame:
    """Nodes whose status is STRESSED (or CRITICAL, were it ever present)."""
    return nodes.agg(F.count_if(F.col("node_status").isin("STRESSED", "CRITICAL")).alias("stressed_nodes"))


def dispatchable_energy_by_node(nodes: DataFrame, assets: DataFrame, storage: DataFrame,
                                floor_pct: int = 10) -> DataFrame:
    """Per node: available batteries, the energy above the charge floor, and the
    summed discharge rate."""
    a = assets.where(F.col("asset_status").isin("ACTIVE", "IDLE")).select(
        "asset_id", F.col("grid_node_id").alias("node_id")
    )
    s = storage.where(F.col("current_soc") > floor_pct)
    j = a.join(s, "asset_id")
    g = j.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("batteries"),
        F.sum(F.col("capacity_kwh") * (F.col("current_soc") - floor_pct) / 100).alias("_kwh"),
        F.sum("max_discharge_rate_kw").alias("_kw"),
    )
    out = nodes.select("node_id").join(g, "node_id", "left")
    return out.select(
        "node_id",
        F.coalesce(F.col("batteries"), F.lit(0)).cast("long").alias("batteries"),
        F.coalesce(round_to(F.col("_kwh"), 2, 20), dec(0, 20, 2)).alias("dispatchable_kwh"),
        F.coalesce(F.col("_kw"), dec(0, 18, 3)).cast("decimal(18,3)").alias("max_discharge_kw"),
    )
