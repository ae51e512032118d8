"""Reverse geocoding against a gazetteer, as grid-keyed equi-joins.

Spark has no spatial index, and a join on a pure range condition becomes a
nested loop. So the small gazetteer side is expanded to the grid cells it
covers and grouped into one sorted candidate list per cell. Cells with many
candidates are split again and again until their lists are short; a place that
covers a whole cell is noted there and goes no deeper. Each point computes its
cell of each size, takes the lists in equi-joins, and picks its answer from
them with array functions. No shuffle of the observations is
needed when the cell table is broadcast, and a point never fans out into
several rows that would have to be grouped again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestwatch.functions import geo
from pestwatch.session import broadcast_if_small, file_stamp

CELL_DEGREES = 1.0
ADDRESS_KEYS = ("city", "town", "village", "municipality", "county", "state_district")


def address_columns() -> list[Column]:
    """City, province and country strings of a gazetteer row."""
    city = F.coalesce(*[F.nullif(F.col(k), F.lit("")) for k in ADDRESS_KEYS], F.lit(""))
    province = F.coalesce(F.col("state"), F.lit(""))
    country = F.coalesce(F.lower(F.trim(F.col("country_code"))), F.lit(""))
    return [city.alias("city"), province.alias("province"), country.alias("country")]


def place_addresses(places: DataFrame) -> DataFrame:
    """(place_id, city, province, country): first non-empty city-like key, state, lower-cased code."""
    return places.select("place_id", *address_columns())


def place_shapes(places: DataFrame) -> DataFrame:
    """Places with bounding box, area and a flag for plain rectangles."""
    ring = F.col("boundary")
    xs, ys = geo.ring_xs(ring), geo.ring_ys(ring)
    boxed = places.select(
        "place_id",
        *address_columns(),
        ring.alias("ring"),
        F.array_min(xs).alias("x0"),
        F.array_max(xs).alias("x1"),
        F.array_min(ys).alias("y0"),
        F.array_max(ys).alias("y1"),
        geo.ring_is_box(ring).alias("is_box"),
    )
    # A rectangle's area is exact as width * height; other rings use the shoelace formula.
    area = F.when(F.col("is_box"), (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))).otherwise(geo.ring_area(F.col("ring")))
    return boxed.withColumn("area", area)


# A grid cell with more candidate places than DENSE_CANDS is split into SPLIT x SPLIT cells, at most DEPTH times (cells of
# about 1 km), so the list a point filters stays short where the gazetteer is dense.
DENSE_CANDS = 64
SPLIT = 10
DEPTH = 2
ANSWER = ("area", "place_id", "city", "province", "country")


def _edge_is_near(x: Column, y: Column, half: float):
    """Whether an edge may touch the square cell with centre (``x``, ``y``) and sides of twice ``half``."""

    def near(e: Column) -> Column:
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        boxes_meet = (F.abs(e["ax"] + e["bx"] - 2 * x) <= F.abs(dx) + 2 * half) & (F.abs(e["ay"] + e["by"] - 2 * y) <= F.abs(dy) + 2 * half)
        return boxes_meet & (F.abs(dx * (y - e["ay"]) - dy * (x - e["ax"])) <= half * (F.abs(dx) + F.abs(dy)))

    return near


def place_cells(places: DataFrame, cell: float = CELL_DEGREES, dense: int = DENSE_CANDS) -> list[DataFrame]:
    """The gazetteer's cell index: (cx, cy, cover, cands) for each size of cells, largest first.

    ``cover`` is the smallest place that covers the whole cell. ``cands`` are
    the places that cover a part of it, smallest area first, or null where
    there are more than ``dense`` of them: then the next size lists them.
    Cell numbers of all sizes derive from those of the smallest one, for
    points and places alike, so that the sizes nest exactly.
    """
    smallest = cell / SPLIT**DEPTH
    number = lambda c: F.floor(F.col(c) / F.lit(smallest)).alias(f"{c}_cell")
    inside = place_shapes(places).select("*", *map(number, ("x0", "x1", "y0", "y1")))
    inside = inside.withColumns({"cx": F.lit(0).cast("long"), "cy": F.lit(0).cast("long")})
    levels = []
    for depth in range(DEPTH + 1):
        step = SPLIT ** (DEPTH - depth)

        def touched(axis: str, depth: int = depth, step: int = step) -> Column:
            first, last = F.floor(F.col(f"{axis}0_cell") / step), F.floor(F.col(f"{axis}1_cell") / step)
            if depth:  # only the parts of the cell that is being split
                first, last = F.greatest(first, F.col(f"c{axis}") * SPLIT), F.least(last, F.col(f"c{axis}") * SPLIT + SPLIT - 1)
            return F.explode(F.sequence(first, last))

        cells = inside.withColumn("cx", touched("x")).withColumn("cy", touched("y"))
        spans = {axis: (F.col(f"c{axis}") * step, F.col(f"c{axis}") * step + step - 1) for axis in ("x", "y")}

        # Where no edge comes near a cell, its centre decides for all of it; a rectangle's own bounds tell the same sooner.
        centre = [(spans[axis][0] + step / 2) * smallest for axis in ("x", "y")]
        whole_box = F.lit(True)
        for axis, (first, last) in spans.items():
            whole_box &= (F.col(f"{axis}0_cell") < first) & (F.col(f"{axis}1_cell") > last)
        near = F.exists(geo.ring_edges(F.col("ring")), _edge_is_near(*centre, 0.501 * step * smallest))  # a little more, for rounding
        cells = cells.withColumn("part", F.when(F.col("is_box"), ~whole_box).otherwise(near))
        cells = cells.where(F.col("part") | F.col("is_box") | F.coalesce(geo.point_in_ring(F.col("ring"), *centre), F.lit(False)))
        counted = cells.groupBy("cx", "cy").agg(F.min(F.when(~F.col("part"), F.struct(*ANSWER))).alias("cover"), F.count_if("part").alias("n"))
        # A rectangle is decided by its bounding box, so only other shapes carry their ring into the lists.
        shape = ("x0", "x1", "y0", "y1", "is_box", F.when(~F.col("is_box"), F.col("ring")).alias("ring"))
        candidate = F.struct("area", "place_id", *shape, "city", "province", "country")
        crowded = counted.where(F.col("n") > dense).select("cx", "cy")
        split = depth < DEPTH and not crowded.isEmpty()
        listed = cells.where("part").join(crowded, ["cx", "cy"], "left_anti") if split else cells.where("part")
        lists = listed.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(candidate)).alias("cands"))
        levels.append(counted.drop("n").join(lists, ["cx", "cy"], "left"))
        if not split:
            break
        inside = cells.where("part").join(crowded, ["cx", "cy"]).drop("part").checkpoint()
    return levels


MAX_CELL_ROWS = 2_000_000
MAX_CELL_VERTICES = 20_000_000


# Cell indexes built in this application, by gazetteer plan, cell size and density bound, each with the stamp of its files.
_CELL_INDEX: dict = {}


def broadcast_cells(cells: DataFrame) -> DataFrame:
    """Broadcast a cell table when one pass proves both its row and its vertex count small."""
    lists = F.coalesce(F.col("cands"), F.array())
    vertices = F.aggregate(lists, F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(F.size(c["ring"]), F.lit(0)))
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(vertices).alias("v")).first()
    small = stats["n"] <= MAX_CELL_ROWS and (stats["v"] or 0) <= MAX_CELL_VERTICES
    return F.broadcast(cells) if small else cells


def cell_index(places: DataFrame, cell: float = CELL_DEGREES, dense: int = DENSE_CANDS) -> list[DataFrame]:
    """The gazetteer's cell index, built and size-checked once per application and state of the gazetteer's files.

    The gazetteer is a fixed dimension shared by every job, so its derived
    index is kept in executor memory (recomputed from the gazetteer if lost).
    """
    key = (places.sparkSession.sparkContext.applicationId, places.semanticHash(), cell, dense)
    stamp = file_stamp(places)
    known, levels = _CELL_INDEX.get(key, (None, []))
    if known != stamp:
        for level in levels:
            level.unpersist()
        levels = [level.cache() for level in place_cells(places, cell, dense)]
        _CELL_INDEX[key] = (stamp, levels)
    return levels


def geocode_within(
    rows: DataFrame,
    places: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    cell: float = CELL_DEGREES,
    dense: int = DENSE_CANDS,
) -> DataFrame:
    """Add place_id, city, province and country of the smallest place containing the point.

    Containment includes edges; ties in area go to the lowest place_id. No
    point gives nulls; a point no place contains gives a null place_id and
    three empty strings.
    """
    x, y = F.col(lon), F.col(lat)

    def contains(p):
        in_box = (p["x0"] <= x) & (x <= p["x1"]) & (p["y0"] <= y) & (y <= p["y1"])
        return in_box & (p["is_box"] | F.coalesce(geo.point_in_ring(p["ring"], x, y), F.lit(False)))

    smallest = F.lit(cell / SPLIT**DEPTH)
    joined, lists, found = rows.withColumns({"_fx": F.floor(x / smallest), "_fy": F.floor(y / smallest)}), [], []
    for depth, level in enumerate(cell_index(places, cell, dense)):
        step = SPLIT ** (DEPTH - depth)
        level = broadcast_cells(level).toDF(f"_cx{depth}", f"_cy{depth}", f"_cover{depth}", f"_cands{depth}")
        here = (F.floor(F.col("_fx") / step) == F.col(f"_cx{depth}")) & (F.floor(F.col("_fy") / step) == F.col(f"_cy{depth}"))
        joined = joined.join(level, here, "left")
        lists.append(F.col(f"_cands{depth}"))
        found.append(F.col(f"_cover{depth}"))
    # Only one size lists the candidates of a point: that at which its cell was not split.
    first = F.get(F.filter(F.coalesce(*lists), contains), 0)
    found.append(F.when(first.isNotNull(), F.struct(*(first[field].alias(field) for field in ANSWER))))
    joined = joined.withColumn("_hit", F.array_min(F.array(*found)))
    hit, has_point = F.col("_hit"), x.isNotNull() & y.isNotNull()

    def text(field: str) -> Column:
        return F.when(~has_point, F.lit(None).cast("string")).otherwise(F.coalesce(hit[field], F.lit("")))

    return joined.select(
        *[F.col(f"`{name}`") for name in rows.columns],
        hit["place_id"].alias("place_id"),
        text("city").alias("city"),
        text("province").alias("province"),
        text("country").alias("country"),
    )


def disc_cells(places: DataFrame, radius_km: float) -> tuple[DataFrame, float, int]:
    """Place centres expanded to every cell their search disc can reach.

    Cells are square in degrees, sized to the radius, and tile the full
    circle of longitude so that they wrap at the antimeridian. A disc's
    longitude reach widens towards the poles (asin(sin r / cos lat)) and
    becomes the whole circle when the disc covers a pole.
    """
    r_deg = geo.km_to_lat_degrees(radius_km)
    nx = max(1, math.ceil(360.0 / r_deg))
    cell = 360.0 / nx
    ny = math.ceil(180.0 / cell)
    sin_r = math.sin(radius_km / geo.EARTH_RADIUS_KM)
    clat, clon = F.col("center_lat"), F.pmod(F.col("center_lon") + 180.0, F.lit(360.0)) - 180.0
    cos_lat = F.cos(F.radians(clat))
    covers_pole = (F.abs(clat) + F.lit(r_deg) >= 90.0) | (cos_lat <= F.lit(sin_r))
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(sin_r) / cos_lat))) + F.lit(1e-9)
    lo = F.floor((clon - dlon + 180.0) / cell)
    hi = F.floor((clon + dlon + 180.0) / cell)
    full = covers_pole | (hi - lo + 1 >= nx)
    xs = F.when(full, F.sequence(F.lit(0).cast("long"), F.lit(nx - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lo, hi), lambda v: F.pmod(v, F.lit(nx).cast("long")))
    )
    y_lo = F.greatest(F.lit(0).cast("long"), F.floor((clat - r_deg + 90.0) / cell))
    y_hi = F.least(F.lit(ny - 1).cast("long"), F.floor((clat + r_deg + 90.0) / cell))
    centres = places.filter(clat.isNotNull() & F.col("center_lon").isNotNull()).select(
        "place_id", clat.alias("clat"), clon.alias("clon"), xs.alias("xs"), y_lo.alias("y_lo"), y_hi.alias("y_hi")
    )
    cells = (
        centres.select("*", F.explode(F.array_distinct("xs")).alias("cx"))
        .select("*", F.explode(F.sequence("y_lo", "y_hi")).alias("cy"))
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct("place_id", "clat", "clon")).alias("cands"))
    )
    return cells, cell, nx


def nearest_place(
    rows: DataFrame,
    places: DataFrame,
    radius_km: float = 50.0,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Add place_id and distance_km of the nearest place centre within the radius.

    Ties in distance go to the lowest place_id; nothing within reach gives nulls.
    """
    cells, cell, nx = disc_cells(places, radius_km)
    cells = broadcast_if_small(cells)
    x = F.pmod(F.col(lon) + 180.0, F.lit(360.0)) - 180.0
    y = F.col(lat)
    pts = rows.withColumn("_cx", F.least(F.floor((x + 180.0) / cell), F.lit(nx - 1).cast("long"))).withColumn(
        "_cy", F.floor((y + 90.0) / cell)
    )
    joined = pts.join(cells, (F.col("cx") == F.col("_cx")) & (F.col("cy") == F.col("_cy")), "left")
    dists = F.transform(
        F.col("cands"),
        lambda p: F.struct(geo.haversine_km(y, x, p["clat"], p["clon"]).alias("d"), p["place_id"].alias("place_id")),
    )
    best = F.array_min(F.filter(dists, lambda d: d["d"] <= F.lit(float(radius_km))))
    return joined.select(
        *[F.col(f"`{name}`") for name in rows.columns],
        best["place_id"].alias("place_id"),
        best["d"].alias("distance_km"),
    )
