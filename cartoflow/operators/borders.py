"""Nearest region border of points that lie in no region.

Points and border edges are both put into grid cells, each with the box that
its members really span. Pairs of cells are then refined from one cell for
the whole map down to small ones. At every level a pair stays only while its
least possible distance is not above the greatest distance at which the
points' cell surely has a border. Only the edges of the last pairs are
measured, so a point meets few edges however far from land it is, and no
step compares all points with all edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G

# Halvings of 512 degrees down to the smallest cells, and how many of them a level takes.
HALVINGS = 12
STEP = 2
# Bounds give way by this share, so that rounding never drops the nearest edge.
SLACK = 1e-9


def border_edges(regions: DataFrame) -> DataFrame:
    """``region_id, country, x1, y1, x2, y2`` of every ring edge, holes included.

    Each edge runs from its smaller to its larger end, so that a border that
    two regions share has the same distance in both.
    """
    edges = regions.select("region_id", "country", F.explode(F.flatten("polygons")).alias("ring")).select(
        "region_id", "country", F.explode(G.ring_edges(F.col("ring"))).alias("e"))
    ends = [F.struct(F.col(f"e.x{i}").alias("x"), F.col(f"e.y{i}").alias("y")) for i in (1, 2)]
    ordered = edges.select("region_id", "country", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    sound = reduce(Column.__and__, [G.is_finite(F.col(c)) for c in ("a.x", "a.y", "b.x", "b.y")])
    return ordered.where(sound).select(
        "region_id", "country", F.col("a.x").alias("x1"), F.col("a.y").alias("y1"),
        F.col("b.x").alias("x2"), F.col("b.y").alias("y2"))


def edge_distance_m(lat: Column, lon: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Metres from a point to the nearest position of a straight edge.

    Degrees of longitude are as long as they are at the point's latitude.
    """
    scale = F.cos(F.radians(lat))
    dx, dy = (x2 - x1) * scale, y2 - y1
    length2 = dx * dx + dy * dy
    along = ((lon - x1) * scale * dx + (lat - y1) * dy) / F.nullif(length2, F.lit(0.0))
    # Past an end, or on an edge without length, the nearest position is that end itself.
    near_x = F.when(along >= 1, x2).when(along > 0, x1 + along * (x2 - x1)).otherwise(x1)
    near_y = F.when(along >= 1, y2).when(along > 0, y1 + along * (y2 - y1)).otherwise(y1)
    return G.EARTH_RADIUS_M * F.hypot(F.radians(lat - near_y), F.radians(lon - near_x) * scale)


def _cell(lat: Column, lon: Column) -> Column:
    """The smallest cell of a position; positions off the map belong to its outermost cells."""
    side = 512.0 / 2 ** HALVINGS

    def at(value: Column, limit: int) -> Column:
        return F.floor((F.greatest(F.least(value, F.lit(float(limit))), F.lit(-float(limit))) + limit) / side).cast("int")
    return F.struct(at(lon, 180).alias("x"), at(lat, 90).alias("y"))


def _up(cell: str, halvings: int) -> Column:
    """The cell that many halvings larger around ``cell``."""
    return F.struct(F.shiftright(f"{cell}.x", halvings).alias("x"), F.shiftright(f"{cell}.y", halvings).alias("y"))


def _level(cells: DataFrame, side: str, halvings: int) -> DataFrame:
    """Cells of one level with their own key, their parent's and their box."""
    return cells.groupBy(_up("cell", halvings).alias(side)).agg(
        F.struct(F.min("box.s").alias("s"), F.max("box.n").alias("n"),
                 F.min("box.w").alias("w"), F.max("box.e").alias("e")).alias(f"{side}_box")).withColumn(
        f"{side}_parent", _up(side, STEP))


def _bounds(p: str, b: str) -> tuple[Column, Column]:
    """Least and greatest distance, in degrees, from any point of box ``p`` to the borders in box ``b``."""
    def c(box: str, side: str) -> Column:
        return F.col(f"{box}_box.{side}")

    def gap(low: str, high: str) -> Column:
        return F.greatest(F.lit(0.0), c(b, low) - c(p, high), c(p, low) - c(b, high))

    def reach(low: str, high: str) -> Column:
        return F.greatest(c(b, high) - c(p, low), c(p, high) - c(b, low))
    on_map = (c(p, "s") >= -90) & (c(p, "n") <= 90)
    ends = [F.cos(F.radians(c(p, side))) for side in ("s", "n")]
    narrow = F.when(on_map, F.greatest(F.least(*ends), F.lit(0.0))).otherwise(0.0)
    wide = F.when(on_map & ((c(p, "s") > 0) | (c(p, "n") < 0)), F.greatest(*ends)).otherwise(1.0)
    return F.hypot(gap("s", "n"), gap("w", "e") * narrow), F.hypot(reach("s", "n"), reach("w", "e") * wide)


def _near_cells(points: DataFrame, edges: DataFrame) -> DataFrame:
    """``p, b``: for each smallest cell of points, the cells that may hold their nearest edge."""
    pairs = None
    for halvings in range(HALVINGS, -1, -STEP):
        p, b = _level(points, "p", halvings), _level(edges, "b", halvings)
        if pairs is None:  # one cell on either side
            met = p.join(b, F.col("p") == F.col("b"))
        else:
            above = pairs.select(F.col("p").alias("p_parent"), F.col("b").alias("b_parent"))
            met = above.join(p, "p_parent").join(b, "b_parent")
        least, greatest = _bounds("p", "b")
        surely = F.min("greatest").over(Window.partitionBy("p"))
        pairs = met.select("p", "b", least.alias("least"), greatest.alias("greatest")).withColumn(
            "surely", surely).where(F.col("least") <= F.col("surely") * (1 + SLACK)).select("p", "b")
    return pairs


def nearest_border(points: DataFrame, regions: DataFrame) -> DataFrame:
    """``points`` with ``region_id, country, distance_m`` of the region whose border is nearest.

    ``points`` has ``latitude`` and ``longitude``; all its rows and columns
    stay, repeated rows too. However far the border is, it is found; of equally near
    regions the highest id counts. All three columns are null for a
    position that is null, NaN or infinite, and where no region has a border.
    Each distinct position is searched once.
    """
    spot = ["latitude", "longitude"]
    spots = points.select(*spot).where(G.is_finite(F.col("latitude")) & G.is_finite(F.col("longitude"))).distinct() \
        .withColumn("cell", _cell(F.col("latitude"), F.col("longitude"))).checkpoint()
    edges = border_edges(regions).withColumn(
        "cell", _cell((F.col("y1") + F.col("y2")) / 2, (F.col("x1") + F.col("x2")) / 2)).checkpoint()
    point_cells = spots.select("cell", F.struct(
        F.col("latitude").alias("s"), F.col("latitude").alias("n"),
        F.col("longitude").alias("w"), F.col("longitude").alias("e")).alias("box"))
    edge_cells = edges.select("cell", F.struct(
        F.least("y1", "y2").alias("s"), F.greatest("y1", "y2").alias("n"),
        F.col("x1").alias("w"), F.col("x2").alias("e")).alias("box"))
    near = _near_cells(point_cells, edge_cells)
    distance = edge_distance_m(*(F.col(c) for c in ("latitude", "longitude", "x1", "y1", "x2", "y2")))
    best = F.min(F.struct(distance.alias("distance_m"), (-F.col("region_id")).alias("_order"), "region_id", "country"))
    found = spots.withColumnRenamed("cell", "p").join(near, "p").join(
        edges.withColumnRenamed("cell", "b"), "b").groupBy(*spot).agg(best.alias("_best"))
    return points.join(found, spot, "left").select(
        *points.columns, *(F.col(f"_best.{c}").alias(c) for c in ("region_id", "country", "distance_m")))
