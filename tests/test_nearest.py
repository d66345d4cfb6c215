"""Nearest places at any distance, against comparing every pair."""

import random
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

import pytest

from wattline.operators import spatial
from wattline.sources.schemas import SCHEMAS


def _km(a, b):
    p, q = radians(a[0]), radians(b[0])
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin((radians(b[1]) - radians(a[1])) / 2) ** 2
    return round(2 * 6370.986 * asin(sqrt(min(1.0, max(0.0, h)))), 3)


@pytest.mark.parametrize("places", [0, 2, 3000])
def test_nearest_at_any_distance(spark, places):
    rnd = random.Random(places)
    city = [(52.5 + rnd.gauss(0, 0.01), 13.4 + rnd.gauss(0, 0.01)) for _ in range(places // 3)]
    tower = [(48.1, 11.5)] * (places // 6)  # many at one spot
    wide = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(places - len(city) - len(tower))]
    found = list(enumerate(city + tower + wide, 1))
    asked = [(1, found[0][1])] if places else []
    asked += [(10_000 + i, p) for i, p in enumerate([(52.5, 13.4), (48.1, 11.5), (0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (-89.9, 50.0), (49, 12)])]
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in asked], "point_id long, p_lat double, p_lon double")
    table = spark.createDataFrame([(i, *p) for i, p in found], "asset_id long, lat double, lon double")
    got = {(r["point_id"], r["rank"]): (r["distance_km"], r["asset_id"]) for r in spatial.nearest_at_any_distance(points, table, 4).collect()}
    want = {}
    for i, p in asked:
        for rank, pair in enumerate(sorted((_km(p, q), j) for j, q in found if j != i)[:4], 1):
            want[i, rank] = pair
    assert got.keys() == want.keys()
    assert all(got[k][0] == pytest.approx(want[k][0], abs=0.0011) for k in want)
    assert sum(got[k] != want[k] for k in want) <= 1  # a distance may round the other way


def test_blackouts_by_radius_alone(spark):
    def table(name, rows):
        names = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])

    # 4 km east of the point at 60 degrees north is 0.07 degrees of longitude.
    assets = table("energy_asset", [{"asset_id": i, "lat": 60.0, "lon": lon, "asset_status": "IDLE", "grid_node_id": 1}
                                    for i, lon in ((1, 10.07), (2, 10.1), (3, 10.01))])
    storage = table("storage_asset", [{"asset_id": i, "current_soc": Decimal(80)} for i in (1, 2, 3)])
    nodes = table("grid_node", [{"node_id": 1}])
    for disc, want in ((None, {1, 3}), (0.045, {3})):
        got = spatial.blackout_dispatch(assets, storage, nodes, 60.0, 10.0, 1, disc_deg=disc)
        assert {r["asset_id"] for r in got.collect()} == want
        incidents = table("blackout_incident", [{"incident_id": 5, "node_id": 1, "lat": 60.0, "lon": 10.0}])
        response = spatial.blackout_response(assets, storage, nodes, incidents, disc_deg=disc)[0].first()
        assert set(response["dispatched_assets"]) == want
