"""Spatial battery search and blackout dispatch.

Points are matched to batteries with a grid-cell equi-join: each battery lies in
one cell of ``cell_deg`` degrees, and each search point expands to the few cells
its search area overlaps. Only batteries in those cells are compared exactly, so
the join never pairs every point with every battery.

A search without a box first finds out how far each point has to look: the nearest of a small
sample of the batteries bound the distance of the nearest of all. The sample grows eightfold
from pass to pass while the reach shrinks, so a point in a dense city looks at small cells and
one in the country at large ones, and neither meets many batteries.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.geo import EARTH_RADIUS_M, cell_of, cells_covering, degree_disc, haversine_m, metres_to_lat_deg
from wattline.operators.rules import event_frame
from wattline.session import new_run_dir
from wattline.sources.stores import write_table

# Search box half-width in degrees (strictly inside) for the nearest-battery search.
BOX_DEG = 0.05
# Blackout response: batteries above 50 % charge within 5000 m of the incident and
# inside a 0.045-degree disc around it.
BLACKOUT_MIN_SOC = Decimal("50")
BLACKOUT_RADIUS_M = 5000.0
BLACKOUT_DISC_DEG = 0.045
AVAILABLE = ("ACTIVE", "IDLE")


def _dispatchable(floor_pct: int = 10):
    return F.round(F.col("capacity_kwh") * (F.col("current_soc") - floor_pct) / 100, 2).cast("decimal(14,2)")


def _range_prefilter(lat0: float, lon0: float, half_deg: float):
    """Plain range bounds (slightly widened) that Parquet can use to skip data; the
    exact test follows."""
    h = half_deg + 1e-9
    return (
        (F.col("lat") > lat0 - h) & (F.col("lat") < lat0 + h)
        & (F.col("lon") > lon0 - h) & (F.col("lon") < lon0 + h)
    )


def available_batteries(assets: DataFrame, storage: DataFrame, min_soc, strict: bool = False) -> DataFrame:
    """ACTIVE or IDLE assets with a storage row and enough charge."""
    soc = F.col("current_soc")
    s = storage.where(soc > min_soc if strict else soc >= min_soc)
    a = assets.where(F.col("asset_status").isin(*AVAILABLE))
    return a.join(s, "asset_id")


def nearest_batteries(assets: DataFrame, storage: DataFrame, nodes: DataFrame,
                      lat0: float, lon0: float, min_soc=50, top_n: int = 5,
                      box_deg: float | None = BOX_DEG) -> DataFrame:
    """The ``top_n`` closest available batteries to one point, at any distance if ``box_deg`` is None.

    The box test uses literal bounds, so it is pushed into the asset scan; the
    ordering is a bounded top-k (TakeOrderedAndProject)."""
    a = assets if box_deg is None else assets.where(_range_prefilter(lat0, lon0, box_deg)).where(
        (F.abs(F.col("lat") - F.lit(lat0)) < box_deg) & (F.abs(F.col("lon") - F.lit(lon0)) < box_deg)
    )
    b = available_batteries(a, storage, Decimal(str(min_soc))).join(
        nodes.select(F.col("node_id").alias("grid_node_id"), "node_name"), "grid_node_id"
    )
    dist = F.round(haversine_m(F.lit(lat0), F.lit(lon0), F.col("lat"), F.col("lon")) / 1000, 3)
    return b.select(
        "asset_id", "manufacturer", "asset_status", "current_soc", "capacity_kwh", "max_discharge_rate_kw",
        "node_name", dist.alias("distance_km"), _dispatchable().alias("dispatchable_kwh"),
    ).orderBy("distance_km", "asset_id").limit(top_n)


def _cell_pairs(points: DataFrame, batteries: DataFrame, half_lat_deg: float, half_lon_deg: float,
                cell_deg: float) -> DataFrame:
    """Candidate (point, battery) pairs sharing a cell of the point's search area.

    ``points`` has point_id, p_lat, p_lon; ``batteries`` has lat, lon. Each point is
    exploded to the covering cells (a handful per point), each battery sits in one.
    """
    pc = points.select(
        "*",
        F.explode(cells_covering(F.col("p_lat"), half_lat_deg, cell_deg)).alias("cy"),
    ).select("*", F.explode(cells_covering(F.col("p_lon"), half_lon_deg, cell_deg)).alias("cx"))
    bc = batteries.withColumn("cy", cell_of(F.col("lat"), cell_deg)).withColumn("cx", cell_of(F.col("lon"), cell_deg))
    return pc.join(bc, ["cy", "cx"]).drop("cy", "cx")


def within_reach(points: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of a point and a place at most the point's ``reach_km`` apart, with ``distance_km``.

    ``points`` has ``p_lat`` and ``p_lon``, ``places`` ``lat`` and ``lon``. Both are put into cubes around the unit
    sphere, where neither the poles nor the 180th meridian is a border. A point looks into the few
    cubes that its reach touches, of a size that suits the reach.
    """
    def axes(lat: str, lon: str) -> dict:
        phi, lam = F.radians(lat), F.radians(lon)
        return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}

    # The straight line through the sphere; a metre more than the rounded reach.
    chord = 2 * F.sin(F.least((F.col("reach_km") * 1000 + 1) / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2))) + 1e-12
    looking = points.withColumn("_chord", chord).withColumn("_level", F.floor(-F.log2("_chord")).cast("int"))
    size = F.pow(F.lit(2.0), -F.col("_level"))
    for name, at in axes("p_lat", "p_lon").items():
        first, last = (F.floor((at + sign * F.col("_chord")) / size) for sign in (-1, 1))
        looking = looking.withColumn(f"_{name}", F.explode(F.sequence(first, last)))
    levels = [r["_level"] for r in points.select(F.floor(-F.log2(chord)).cast("int").alias("_level")).distinct().collect()]
    lying = places.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    lying = lying.withColumns({f"_{name}": F.floor(at / size) for name, at in axes("lat", "lon").items()})
    cube = ["_level", "_x", "_y", "_z"]
    distance = F.round(haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon")) / 1000, 3)
    return looking.join(lying, cube).withColumn("distance_km", distance).where("distance_km <= reach_km").drop(*cube, "_chord")


def nearest_at_any_distance(points: DataFrame, places: DataFrame, top_n: int) -> DataFrame:
    """Each point's ``top_n`` nearest places as pairs with ``distance_km`` and ``rank``; equal distances by ``asset_id``.

    ``points`` has ``point_id``, ``p_lat`` and ``p_lon``, ``places`` ``asset_id``, ``lat`` and ``lon``. A place is never near
    to the point that has its own id. Of the places at one spot only the first few ids can be among
    the nearest of any point; the others are left out at once.
    """
    spark = points.sparkSession
    spot = Window.partitionBy("lat", "lon").orderBy("asset_id")
    places = places.withColumn("_place", F.row_number().over(spot)).where(F.col("_place") <= top_n + 1).drop("_place")
    places = write_table(places, new_run_dir(spark, "nearest"))
    passes = max(0, int(math.log(max(1, places.count()) / (16 * top_n), 8)))
    nearest = Window.partitionBy("point_id").orderBy("distance_km", "asset_id")
    points = points.withColumn("reach_km", F.lit(math.pi * EARTH_RADIUS_M / 1000))
    for k in range(passes, -1, -1):
        sample = places.where(F.pmod(F.xxhash64("asset_id"), F.lit(8**k)) == 0)
        pairs = within_reach(points, sample).where("asset_id != point_id")
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top_n)
        if k:
            reach = ranked.where(F.col("rank") == top_n).select("point_id", F.col("distance_km").alias("_reach"))
            points = write_table(points.join(reach, "point_id", "left").withColumn(
                "reach_km", F.coalesce("_reach", "reach_km")).drop("_reach"), new_run_dir(spark, "nearest"))
    return ranked.drop("reach_km")


def nearest_batteries_per_point(assets: DataFrame, storage: DataFrame, nodes: DataFrame, points: DataFrame,
                                min_soc=50, top_n: int = 3, box_deg: float | None = BOX_DEG) -> DataFrame:
    """For many search points at once: each point's ``top_n`` nearest available
    batteries, by a cell join and a per-point top-k. With ``box_deg`` None they may be at any
    distance, and a battery is not near to a point that has its own id."""
    b = available_batteries(assets, storage, Decimal(str(min_soc))).join(
        nodes.select(F.col("node_id").alias("grid_node_id")), "grid_node_id", "left_semi"
    ).select("asset_id", "lat", "lon", "capacity_kwh", "current_soc")
    if box_deg is None:
        return nearest_at_any_distance(points, b, top_n).select(
            "point_id", F.col("rank").cast("int"), "asset_id", "distance_km", _dispatchable().alias("dispatchable_kwh"))
    pairs = _cell_pairs(points, b, box_deg, box_deg, box_deg)
    pairs = pairs.where(
        (F.abs(F.col("lat") - F.col("p_lat")) < box_deg) & (F.abs(F.col("lon") - F.col("p_lon")) < box_deg)
    )
    dist = F.round(haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon")) / 1000, 3)
    pairs = pairs.withColumn("distance_km", dist)
    w = Window.partitionBy("point_id").orderBy("distance_km", "asset_id")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("point_id", F.col("rank").cast("int"), "asset_id", "distance_km",
                         _dispatchable().alias("dispatchable_kwh"))


def _blackout_pairs(points: DataFrame, batteries: DataFrame, radius_m: float, disc_deg: float | None) -> DataFrame:
    """(point, battery) pairs within the metric radius and, if given, the degree disc."""
    if disc_deg is None:
        near = within_reach(points.withColumn("reach_km", F.lit(radius_m / 1000 + 0.001)), batteries)
        return near.where(haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon")) <= radius_m)
    # The degree disc bounds the search in both axes; the metric radius bounds
    # latitude. Cells are as wide as the disc.
    half_lat = min(disc_deg, metres_to_lat_deg(radius_m) * 1.0001)
    pairs = _cell_pairs(points, batteries, half_lat, disc_deg, disc_deg)
    d = haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
    pairs = pairs.withColumn("_dist_m", d)
    return pairs.where(
        (F.col("_dist_m") <= radius_m)
        & (degree_disc(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon")) < disc_deg)
    )


def blackout_dispatch(assets: DataFrame, storage: DataFrame, nodes: DataFrame, lat0: float, lon0: float,
                      node_id: int, radius_m: float = BLACKOUT_RADIUS_M,
                      disc_deg: float | None = BLACKOUT_DISC_DEG) -> DataFrame:
    """One blackout call: the batteries it would set DISCHARGING (none for an
    unknown node). The battery's own node does not matter. With ``disc_deg`` None the
    radius alone decides."""
    b = available_batteries(assets, storage, BLACKOUT_MIN_SOC, strict=True)
    if disc_deg is not None:
        b = b.where(_range_prefilter(lat0, lon0, disc_deg)).where(
            degree_disc(F.col("lat"), F.col("lon"), F.lit(lat0), F.lit(lon0)) < disc_deg)
    d = haversine_m(F.lit(lat0), F.lit(lon0), F.col("lat"), F.col("lon"))
    b = b.withColumn("_d", d).where(F.col("_d") <= radius_m)
    # An unknown node is rejected before anything is dispatched (a check of the
    # call's argument, not of the data).
    if nodes.where(F.col("node_id") == node_id).limit(1).count() == 0:
        b = b.limit(0)
    return b.select(
        "asset_id", "grid_node_id", F.round(F.col("_d") / 1000, 3).cast("decimal(10,3)").alias("distance_km")
    )


def blackout_response(assets: DataFrame, storage: DataFrame, nodes: DataFrame, incidents: DataFrame,
                      radius_m: float = BLACKOUT_RADIUS_M, disc_deg: float | None = BLACKOUT_DISC_DEG
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply incidents in id order: reject unknown nodes; each accepted incident
    marks its node BLACKOUT and dispatches every battery still eligible.

    Dispatch only ever removes eligibility, so a battery goes to the earliest
    accepted incident that covers it; that is a per-battery minimum over the
    candidate pairs, with no sequential loop.

    Returns (per accepted incident: node_id, dispatched, dispatched_assets;
    dispatched batteries: asset_id, incident_id; rejected incidents).
    """
    known = nodes.select("node_id")
    accepted = incidents.join(known, "node_id", "left_semi")
    rejected = incidents.join(known, "node_id", "left_anti")
    b = available_batteries(assets, storage, BLACKOUT_MIN_SOC, strict=True).select("asset_id", "lat", "lon")
    pts = accepted.select("incident_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    pairs = _blackout_pairs(pts.withColumnRenamed("incident_id", "point_id"), b, radius_m, disc_deg)
    # Both results need it; stored, the pairs are made only once.
    first = write_table(pairs.groupBy("asset_id").agg(F.min("point_id").alias("incident_id")),
                        new_run_dir(assets.sparkSession, "blackout_response"))
    per_incident = first.groupBy("incident_id").agg(F.array_sort(F.collect_list("asset_id")).alias("_ids"))
    out = accepted.join(per_incident, "incident_id", "left").select(
        "incident_id", "node_id",
        F.coalesce(F.size("_ids"), F.lit(0)).cast("int").alias("dispatched"),
        F.coalesce(F.col("_ids"), F.array().cast("array<bigint>")).alias("dispatched_assets"),
    )
    return out, first, rejected


def blackout_events(accepted: DataFrame, incidents: DataFrame) -> DataFrame:
    """One BLACKOUT / CRITICAL event per accepted incident, at the time it was reported."""
    j = accepted.join(incidents.select("incident_id", "reported_ts"), "incident_id")
    desc = F.concat(F.lit("Blackout at node "), F.col("node_id").cast("string"), F.lit(": "),
                    F.col("dispatched").cast("string"), F.lit(" batteries dispatched"))
    return event_frame(j, F.col("incident_id"), "BLACKOUT", "CRITICAL", F.col("reported_ts"), desc, "MANUAL",
                       node_id=F.col("node_id"))
