"""Geometry as Spark expressions: rings, areas, containment and distances.

A ring is ``array<array<double>>`` of [lon, lat] vertices; it may repeat the
first vertex at the end. Everything here is a built-in expression, so it runs
on executors next to the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def ring_xs(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.get(p, 0))


def ring_ys(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.get(p, 1))


def ring_area(ring: Column) -> Column:
    """Planar area of a ring in square degrees (shoelace formula)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def step(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return acc + F.get(a, 0) * F.get(b, 1) - F.get(b, 0) * F.get(a, 1)

    return F.abs(F.aggregate(idx, F.lit(0.0), step)) / F.lit(2.0)


def ring_is_box(ring: Column) -> Column:
    """True when the ring is an axis-aligned rectangle, so its bounding box is exact."""
    xs, ys = ring_xs(ring), ring_ys(ring)
    x0, x1, y0, y1 = F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def corner_ok(i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        on_corner = (F.get(a, 0).isin(x0, x1)) & (F.get(a, 1).isin(y0, y1))
        axis_edge = (F.get(a, 0) == F.get(b, 0)) | (F.get(a, 1) == F.get(b, 1))
        return on_corner & axis_edge

    return (n >= 4) & (n <= 5) & F.forall(idx, corner_ok)


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as an array of (ax, ay, bx, by)."""
    n = F.size(ring)

    def edge(i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return F.struct(F.get(a, 0).alias("ax"), F.get(a, 1).alias("ay"), F.get(b, 0).alias("bx"), F.get(b, 1).alias("by"))

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def point_in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Point inside the ring or on its boundary (even-odd rule plus an edge test)."""
    edges = ring_edges(ring)

    def on_edge(e):
        cross = (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])
        within = (
            (x >= F.least(e["ax"], e["bx"]))
            & (x <= F.greatest(e["ax"], e["bx"]))
            & (y >= F.least(e["ay"], e["by"]))
            & (y <= F.greatest(e["ay"], e["by"]))
        )
        return (F.abs(cross) <= F.lit(1e-12)) & within

    def crosses(e):
        straddles = (e["ay"] > y) != (e["by"] > y)
        x_cut = (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return straddles & (x < x_cut)

    n_cross = F.size(F.filter(edges, crosses))
    return F.exists(edges, on_edge) | (F.pmod(n_cross, F.lit(2)) == 1)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def km_to_lat_degrees(km: float) -> float:
    return math.degrees(km / EARTH_RADIUS_KM)
