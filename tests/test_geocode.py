"""Grid-keyed geocoding equals a brute-force search, for boxes, polygons and nearest centres."""

import math
import random

import pytest

from pestwatch.functions.geo import EARTH_RADIUS_KM
from pestwatch.operators.geocode import DENSE_CANDS, geocode_within, nearest_place, place_cells

PLACE_SCHEMA = (
    "place_id bigint, place_type string, city string, town string, village string, municipality string, county string, "
    "state_district string, state string, country_code string, boundary array<array<double>>, center_lon double, center_lat double"
)


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def inside(ring, x, y):
    # Brute force: on an edge, or inside by the even-odd rule.
    n = len(ring)
    hit = False
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if abs(cross) <= 1e-12 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            hit = not hit
    return hit


def area(ring):
    s = sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1] for i in range(len(ring)))
    return abs(s) / 2


@pytest.mark.parametrize("dense", [DENSE_CANDS, 2, 0])
def test_within_equals_brute_force(spark, dense):
    rnd = random.Random(7)
    places = []
    for pid in range(1, 60):
        x0, y0 = rnd.uniform(-130, -60), rnd.uniform(30, 70)
        w, h = rnd.choice([0.3, 1.5, 4.0, 12.0]), rnd.choice([0.2, 1.0, 3.0, 9.0])
        if pid % 5 == 0:
            ring = [[x0, y0], [x0 + w, y0], [x0 + w / 2, y0 + h], [x0, y0]]  # triangle
        else:
            ring = box(x0, y0, x0 + w, y0 + h)
        places.append((pid, "t", f"c{pid}", None, None, None, None, None, f"s{pid}", " CA ", ring, x0, y0))
    places.append((999, "t", "", "", "v", None, None, None, None, "us", box(-100.0, 40.0, -99.0, 41.0), -99.5, 40.5))
    pts = [(i, rnd.uniform(-135, -55), rnd.uniform(25, 75)) for i in range(400)]
    pts += [(1000, -100.0, 40.0), (1001, -99.0, 41.0), (1002, None, None)]
    # Points on sub-cell and cell edges, where rounding of the cell index could go either way.
    pts += [(1100 + k, -100.0 + k / 10, 40.0 + k / 10) for k in range(11)] + [(1200, -99.99999999999999, 40.30000000000001)]
    pdf = spark.createDataFrame(places, PLACE_SCHEMA)
    rows = spark.createDataFrame(pts, "id long, lon double, lat double")
    got = {r["id"]: (r["place_id"], r["city"], r["province"], r["country"]) for r in geocode_within(rows, pdf, dense=dense).collect()}
    for i, x, y in pts:
        if x is None:
            assert got[i] == (None, None, None, None)
            continue
        cands = sorted((area(p[10]) if p[0] % 5 == 0 else (p[10][1][0] - p[10][0][0]) * (p[10][2][1] - p[10][1][1]), p[0], p)
                       for p in places if inside(p[10], x, y))
        if not cands:
            assert got[i] == (None, "", "", "")
        else:
            p = cands[0][2]
            city = next((v for v in p[2:8] if v), "")
            assert got[i] == (p[0], city, p[8] or "", p[9].strip().lower())


def test_dense_city_has_short_lists(spark):
    rnd = random.Random(3)
    corners = [(rnd.randrange(900) / 1000, rnd.randrange(900) / 1000) for _ in range(600)]
    blocks = [box(10 + x, 50 + y, 10 + x + 0.012, 50 + y + 0.012) for x, y in corners]
    blocks += [box(5.0 - i, 45.0 - i, 15.0 + i, 55.0 + i) for i in range(100)]  # cover the whole city
    places = spark.createDataFrame([(i, "t", f"c{i}", None, None, None, None, None, "s", "ca", b, 0.0, 0.0) for i, b in enumerate(blocks)], PLACE_SCHEMA)
    levels = place_cells(places, dense=20)
    assert len(levels) > 1
    assert max(level.selectExpr("max(size(cands))").first()[0] or 0 for level in levels) <= 20
    pts = [(i, 10 + rnd.random(), 50 + rnd.random()) for i in range(300)]
    got = {r["id"]: r["place_id"] for r in geocode_within(spark.createDataFrame(pts, "id long, lon double, lat double"), places, dense=20).collect()}
    for i, x, y in pts:
        sizes = {p: (b[1][0] - b[0][0]) * (b[2][1] - b[1][1]) for p, b in enumerate(blocks) if inside(b, x, y)}
        assert got[i] == min(sizes, key=lambda p: (sizes[p], p))


def test_rewritten_gazetteer_is_read_again(spark, tmp_path):
    rows, path = spark.createDataFrame([(1, 0.5, 0.5)], "id long, lon double, lat double"), str(tmp_path / "places.parquet")
    for city in ("before", "after"):
        spark.createDataFrame([(1, "t", city, None, None, None, None, None, "s", "ca", box(0.0, 0.0, 1.0, 1.0), 0.5, 0.5)], PLACE_SCHEMA).write.mode("overwrite").parquet(path)
        assert geocode_within(rows, spark.read.schema(PLACE_SCHEMA).parquet(path)).first()["city"] == city


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_equals_brute_force_near_pole_and_antimeridian(spark):
    rnd = random.Random(11)
    centres = [(pid, rnd.uniform(-180, 180), rnd.uniform(-89.9, 89.9)) for pid in range(300)]
    centres += [(900, 179.9, 10.0), (901, -179.95, 10.0), (902, 0.0, 89.8), (903, 120.0, 89.7)]
    pts = [(i, rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(600)]
    pts += [(1000, -179.99, 10.0), (1001, 60.0, 89.9), (1002, 179.99, 10.2)]
    places = spark.createDataFrame(
        [(p, "t", None, None, None, None, None, None, None, "ca", box(x, y, x, y), x, y) for p, x, y in centres], PLACE_SCHEMA
    )
    rows = spark.createDataFrame(pts, "id long, lon double, lat double")
    for radius in (50.0, 400.0):
        got = {r["id"]: (r["place_id"], r["distance_km"]) for r in nearest_place(rows, places, radius).collect()}
        for i, x, y in pts:
            best = min(((haversine(y, x, cy, cx), p) for p, cx, cy in centres), default=None)
            within = sorted((d, p) for d, p in [(haversine(y, x, cy, cx), p) for p, cx, cy in centres] if d <= radius)
            if not within:
                assert got[i] == (None, None), (i, best)
            else:
                assert got[i][0] == within[0][1]
                assert abs(got[i][1] - within[0][0]) < 1e-6


def test_geocode_plan_has_no_nested_loop(spark):
    places = spark.createDataFrame([(1, "t", None, None, None, None, None, None, "s", "ca", box(0.0, 0.0, 1.0, 1.0), 0.5, 0.5)], PLACE_SCHEMA)
    rows = spark.createDataFrame([(1, 0.5, 0.5)], "id long, lon double, lat double")
    plan = geocode_within(rows, places)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "BroadcastHashJoin" in plan or "HashJoin" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_place_query_equals_brute_force_on_the_tables(spark, data_dir, folder):
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from pestwatch.plans import records

    base = os.path.join(data_dir, folder)
    radius = 50.0
    pts = [
        (r["id"], r["lon"], r["lat"])
        for r in records.observation_points(spark, base).collect()
        if r["lon"] is not None and r["lat"] is not None and -90.0 <= r["lat"] <= 90.0
    ]
    places = pq.read_table(os.path.join(base, "places.parquet"), columns=["place_id", "center_lon", "center_lat"]).to_pandas()
    places = places.dropna().sort_values("place_id")
    pid = places["place_id"].to_numpy()
    plat, plon = np.radians(places["center_lat"].to_numpy()), np.radians(places["center_lon"].to_numpy())
    got = {r["id"]: (r["place_id"], r["distance_km"]) for r in records.nearest_place(spark, base, radius).collect()}
    assert set(got) == {i for i, _, _ in pts}
    for i, x, y in pts:
        lat, lon = math.radians(y), math.radians(x)
        h = np.sin((plat - lat) / 2) ** 2 + math.cos(lat) * np.cos(plat) * np.sin((plon - lon) / 2) ** 2
        d = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))
        if d.min() > radius:
            assert got[i] == (None, None), i
            continue
        best = d.min()
        tied = set(pid[np.abs(d - best) <= 1e-9].tolist())
        assert got[i][0] in tied and (len(tied) == 1 or got[i][0] == min(tied)), i
        assert abs(got[i][1] - best) < 1e-6, i
