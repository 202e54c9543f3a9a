"""Approximate region assignment by scan lines 0.01 degree apart.

The region index is turned into one row per scan line, with the longitudes
at which the line crosses each ring. A point takes the answer of the scan
line through the middle of its 0.01 degree strip, so it meets a few numbers
instead of every edge near it, and points are not shuffled. The answer can
differ from the exact one only when a region edge passes between the point
and its scan line, that is, within 0.01 degree of the edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G
from cartoflow.operators import spatial as SP

CELL_DEG = 0.01


def scan_lines(index: SP.RegionIndex, cell_deg: float = CELL_DEG) -> DataFrame:
    """``_line, _regions``: where each scan line crosses the regions of a crossing index."""
    if index.method != "crossing" or index.cell:
        raise ValueError("scan lines need an index of the crossing method without longitude cells")
    first = F.floor(F.col("_band") * index.band / cell_deg) - 1
    last = F.ceil((F.col("_band") + 1) * index.band / cell_deg)
    lines = index.table.select("_band", "_cands", F.explode(F.sequence(first, last)).alias("_line"))
    y = (F.col("_line") + 0.5) * cell_deg
    lines = lines.where(F.floor(y / index.band) == F.col("_band"))

    def crossed(ring: Column) -> Column:
        spanning = F.filter(ring["edges"], lambda e: (e["ylo"] <= y) & (y < e["yhi"]))
        return F.transform(spanning, lambda e: e["dx"] * (y - e["y1"]) / e["dy"] + e["x1"])

    def region(c: Column) -> Column:
        return F.struct(
            c["priority"].alias("priority"), c["region_id"].alias("region_id"), c["country"].alias("country"),
            F.flatten(F.transform(F.filter(c["rings"], lambda r: r["ring"] == 0), crossed)).alias("shell"),
            F.transform(F.filter(c["rings"], lambda r: r["ring"] > 0), crossed).alias("holes"))

    return lines.select("_line", F.filter(F.transform("_cands", region), lambda r: F.size(r["shell"]) > 0).alias("_regions"))


def assign_region_grid(points: DataFrame, index: SP.RegionIndex, cell_deg: float = CELL_DEG,
                       max_broadcast_bytes: int = SP.DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Point rows with ``country`` of their scan line at their longitude, or null.

    The scan lines are broadcast when their measured size allows.
    """
    lines = scan_lines(index, cell_deg)
    numbers = F.aggregate("_regions", F.lit(0), lambda n, r: n + 16 + F.size(r["shell"]) + F.size(F.flatten(r["holes"])))
    size = 8 * (lines.agg(F.sum(numbers)).first()[0] or 0)
    ok = G.is_keyable(F.col("latitude")) & G.is_keyable(F.col("longitude"))
    keyed = points.withColumn("_line", F.when(ok, F.floor(F.col("latitude") / cell_deg)))
    x = F.col("longitude")

    def inside(crossings: Column) -> Column:
        return F.size(F.filter(crossings, lambda at: x < at)) % 2 == 1

    held = F.filter("_regions", lambda r: inside(r["shell"]) & ~F.exists(r["holes"], inside))
    best = F.array_max(F.transform(held, lambda r: F.struct(r["priority"], r["region_id"], r["country"].alias("country"))))
    joined = keyed.join(F.broadcast(lines) if size <= max_broadcast_bytes else lines, "_line", "left")
    return joined.select(*points.columns, best["country"].alias("country"))
