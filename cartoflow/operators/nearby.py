"""Near-me search over the point store: points within a radius, k nearest.

Store points are keyed on a few grid levels (cells of 0.005 to 5 degrees,
plus one cell for the whole globe). A request is keyed on the one level
whose cells are about the size of its search box, so the equi-join on
``(category, level, cell)`` pairs it only with points near it, whatever its
radius, and the exact great-circle distance is computed on those pairs
alone. Adaptive execution splits hot cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G

# Cell sizes, in degrees, of the grid levels; the last level is one cell.
LEVELS = (0.005, 0.05, 0.5, 5.0, 360.0)
# A request's search box spans at most this many cells per axis.
MAX_CELLS_PER_AXIS = 4
# Cells named by requests are broadcast up to this number, to sift the points before the join.
MAX_BROADCAST_CELLS = 2_000_000
# Cells of the search for the nearest points are divided by STEP along each axis, from 45 degrees
# down to about 750 m.
STEP = 3
STEPS = tuple(45.0 / STEP ** i for i in range(9))


def _cols(size: float) -> int:
    return max(1, int(math.ceil(360.0 / size)))


def _cell_x(lon: Column, size: float) -> Column:
    return F.pmod(F.floor((lon + 180.0) / size), F.lit(_cols(size)))


def _cell_y(lat: Column, size: float) -> Column:
    return F.floor((lat + 90.0) / size)


def keyed_points(store: DataFrame) -> DataFrame:
    """Store rows repeated once per grid level with their cell key."""
    levels = F.array(*[F.lit(i) for i in range(len(LEVELS))])
    rows = store.select("*", F.explode(levels).alias("_level"))
    cx = F.lit(0).cast("long")
    cy = F.lit(0).cast("long")
    for i, size in enumerate(LEVELS):
        cx = F.when(F.col("_level") == i, _cell_x(F.col("longitude"), size)).otherwise(cx)
        cy = F.when(F.col("_level") == i, _cell_y(F.col("latitude"), size)).otherwise(cy)
    return rows.withColumn("_cx", cx.cast("long")).withColumn("_cy", cy.cast("long"))


def _search_box(lat: Column, lon: Column, radius_m: Column):
    """Half-height and half-width, in degrees, of a circle's bounding box."""
    delta = radius_m / F.lit(G.EARTH_RADIUS_M)
    dlat = F.degrees(delta) * (1 + 1e-9) + 1e-9
    ratio = F.sin(F.least(delta, F.lit(math.pi / 2))) / F.cos(F.radians(lat))
    dlon = F.when((F.abs(lat) + dlat >= 90) | (delta >= math.pi / 2) | (ratio >= 1),
                  F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) * (1 + 1e-9) + 1e-9)
    return dlat, dlon


def keyed_requests(requests: DataFrame) -> DataFrame:
    """Each request row repeated over the cells of its search box.

    The level is the finest whose cells keep the box within
    ``MAX_CELLS_PER_AXIS`` cells per axis.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    dlat, dlon = _search_box(lat, lon, F.col("radius_m").cast("double"))
    span = F.greatest(2 * dlat, 2 * dlon)
    level = F.lit(len(LEVELS) - 1)
    for i in reversed(range(len(LEVELS) - 1)):
        level = F.when(span <= LEVELS[i] * (MAX_CELLS_PER_AXIS - 1), F.lit(i)).otherwise(level)
    rows = requests.select("*", level.alias("_level"), dlat.alias("_dlat"), dlon.alias("_dlon"))
    size = F.element_at(F.array(*[F.lit(s) for s in LEVELS]), F.col("_level") + 1)
    ncols = F.element_at(F.array(*[F.lit(_cols(s)) for s in LEVELS]), F.col("_level") + 1)
    y0 = F.floor((F.greatest(lat - F.col("_dlat"), F.lit(-90.0)) + 90.0) / size)
    y1 = F.floor((F.least(lat + F.col("_dlat"), F.lit(90.0)) + 90.0) / size)
    full = F.col("_dlon") >= 180
    x0 = F.when(full, F.lit(0)).otherwise(F.floor((lon - F.col("_dlon") + 180.0) / size))
    x1 = F.when(full, ncols - 1).otherwise(F.floor((lon + F.col("_dlon") + 180.0) / size))
    rows = rows.select("*", F.explode(F.sequence(y0, y1)).alias("_cy"))
    rows = rows.select("*", F.explode(F.sequence(x0, x1)).alias("_xr"))
    return (rows.withColumn("_cx", F.pmod(F.col("_xr"), ncols).cast("long"))
            .withColumn("_cy", F.col("_cy").cast("long"))
            .drop("_xr", "_dlat", "_dlon").dropDuplicates(["request_id", "_level", "_cy", "_cx"]))


def _answerable(requests: DataFrame) -> DataFrame:
    return requests.where(G.is_finite(F.col("latitude")) & G.is_finite(F.col("longitude")))


def _on_sphere(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same place with a latitude in [-90, 90] and a longitude in [-180, 180).

    A latitude beyond a pole continues down the opposite meridian. Distances
    need no such change: the haversine formula is periodic.
    """
    over_pole = F.cos(F.radians(lat)) < 0
    inside = F.abs(lat) <= 90
    turned = F.when(~inside & over_pole, lon + 180.0).otherwise(lon)
    return (F.when(inside, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat))))),
            F.when((turned >= -180) & (turned < 180), turned).otherwise(
                F.pmod(turned + 180.0, F.lit(360.0)) - 180.0))


def nearby_pois(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Every stored point of the requested category within the radius.

    One row per (distinct request, store row) with ``distance_m`` by the
    haversine formula.
    """
    key_lat, key_lon = _on_sphere(F.col("latitude"), F.col("longitude"))
    reqs = _answerable(requests.dropDuplicates(["request_id"])).where(
        F.col("radius_m").isNotNull() & (F.col("radius_m") > 0)).select(
        "request_id", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"),
        "radius_m", "category", key_lat.alias("latitude"), key_lon.alias("longitude"))
    rk = keyed_requests(reqs).drop("latitude", "longitude")
    pk = keyed_points(store)
    named = rk.select(F.col("category").alias("condition"), "_level", "_cy", "_cx").distinct()
    if named.count() <= MAX_BROADCAST_CELLS:
        # Only copies of a point in a cell that some request names are shuffled.
        pk = pk.join(F.broadcast(named), ["condition", "_level", "_cy", "_cx"], "left_semi")
    j = rk.join(pk, (rk["category"] == pk["condition"]) & (rk["_level"] == pk["_level"])
                & (rk["_cy"] == pk["_cy"]) & (rk["_cx"] == pk["_cx"]), "inner")
    dist = G.haversine_m(F.col("r_lat"), F.col("r_lon"), F.col("latitude"), F.col("longitude"))
    return (j.select("request_id", "latitude", "longitude", "country", "condition",
                     dist.alias("distance_m"), "radius_m")
            .where(F.col("distance_m") <= F.col("radius_m")).drop("radius_m"))


def _counted_cells(places: DataFrame, step: int) -> DataFrame:
    """Cells of one step that hold places: their number of points and the cell of the step before."""
    size = STEPS[step]
    lat, lon = _on_sphere(F.col("latitude"), F.col("longitude"))
    cells = places.groupBy("condition", _cell_y(lat, size).alias("_y"), _cell_x(lon, size).alias("_x")).agg(F.sum("_n").alias("_n"))
    return cells.select("condition", "_y", "_x", "_n", F.floor(F.col("_y") / STEP).alias("_cy"), F.floor(F.col("_x") / STEP).alias("_cx"))


def _in_reach(cells: DataFrame, size: float, k: int) -> DataFrame:
    """The cells of each request that can hold one of its ``k`` nearest points.

    A cell's points lie within a fixed distance of its centre. Counting cells
    from the nearest on gives a distance within which ``k`` points surely
    lie; cells wholly beyond it are left out.
    """
    centre = G.haversine_m(F.col("r_lat"), F.col("r_lon"), (F.col("_cy") + 0.5) * size - 90, (F.col("_cx") + 0.5) * size - 180)
    radius = G.EARTH_RADIUS_M * math.radians(size) * 0.75  # over half the diagonal
    nearer = Window.partitionBy("request_id").orderBy("_centre").rangeBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("_centre", centre).withColumn("_upto", F.sum("_n").over(nearer))
    enough = F.min(F.when(F.col("_upto") >= k, F.col("_centre"))).over(Window.partitionBy("request_id"))
    return cells.withColumn("_enough", enough).where(
        F.col("_enough").isNull() | (F.col("_centre") <= F.col("_enough") + 2 * radius)).select(
        "request_id", "category", "r_lat", "r_lon", "_cy", "_cx")


def nearest_pois(requests: DataFrame, store: DataFrame, k: int = 5,
                 checkpoint=None) -> DataFrame:
    """The ``k`` closest stored points of the requested category, any radius.

    Each request starts with the few largest cells of the globe and goes on to
    the smaller cells inside those that can hold its nearest points, by the
    number of points in each. Only points of the last, smallest cells are
    compared, so work for a request hardly depends on the size of the store.
    Of points at one place, no more than ``k`` take part. ``checkpoint`` (a
    function of a DataFrame) cuts the lineage after every third step, as long
    plans take long to optimise; by default ``DataFrame.checkpoint`` is used.
    """
    cut = checkpoint or (lambda df: df.checkpoint())
    places = store.groupBy("condition", "latitude", "longitude", "country").agg(
        F.least(F.count(F.lit(1)), F.lit(k)).alias("_n"))
    found = _answerable(requests.dropDuplicates(["request_id"])).select(
        "request_id", "category", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    for step, size in enumerate(STEPS):
        cells = _counted_cells(places, step)
        inside = found["category"] == cells["condition"]
        if step:
            inside &= (found["_cy"] == cells["_cy"]) & (found["_cx"] == cells["_cx"])
        found = _in_reach(found.join(cells, inside).select(
            "request_id", "category", "r_lat", "r_lon", F.col("_y").alias("_cy"), F.col("_x").alias("_cx"), "_n"), size, k)
        if step % 3 == 2:
            found = cut(found)
    lat, lon = _on_sphere(F.col("latitude"), F.col("longitude"))
    points = places.withColumn("_y", _cell_y(lat, STEPS[-1])).withColumn("_x", _cell_x(lon, STEPS[-1]))
    near = found.join(points, (found["category"] == points["condition"]) & (found["_cy"] == points["_y"]) & (found["_cx"] == points["_x"]))
    near = near.select("request_id", "latitude", "longitude", "country", G.haversine_m(
        F.col("r_lat"), F.col("r_lon"), F.col("latitude"), F.col("longitude")).alias("distance_m"),
        F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("distance_m", "latitude", "longitude"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "latitude", "longitude", "country", "distance_m")
