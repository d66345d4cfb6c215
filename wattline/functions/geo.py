"""Great-circle distance and planar degree tests on lon/lat columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius, in metres, used for great-circle distances.
EARTH_RADIUS_M = 6370986.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres by the haversine formula, in double precision."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def degree_disc(lat: Column, lon: Column, lat0: Column, lon0: Column) -> Column:
    """sqrt(dlon^2 + dlat^2) in degrees."""
    return F.sqrt(F.pow(lon - lon0, 2) + F.pow(lat - lat0, 2))


def cell_of(coord: Column, size_deg: float) -> Column:
    """Index of the grid cell of width ``size_deg`` degrees holding ``coord``."""
    return F.floor(coord / F.lit(size_deg)).cast("long")


def cells_covering(center: Column, half_width_deg: float, size_deg: float) -> Column:
    """Array of the cell indexes that an interval center +- half_width touches."""
    return F.sequence(cell_of(center - F.lit(half_width_deg), size_deg),
                      cell_of(center + F.lit(half_width_deg), size_deg))


def metres_to_lat_deg(metres: float) -> float:
    """Latitude span, in degrees, of a north-south distance."""
    return math.degrees(metres / EARTH_RADIUS_M)
