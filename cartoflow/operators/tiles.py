"""Counts of stored points per web-map tile, for every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The deepest zoom level of the map.
MAX_ZOOM = 18
# The Web Mercator square ends at this latitude.
MAX_LATITUDE = 85.0511287798


def _tile(share: Column, zoom: int) -> Column:
    """Tile number of a position given as a share of the map's width or height."""
    last = F.lit((1 << zoom) - 1).cast("long")
    return F.least(F.greatest(F.floor(share * float(1 << zoom)), F.lit(0).cast("long")), last).cast("int")


def map_tiles(store: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """One row per selection, zoom level and tile that holds any of its points.

    ``n_points`` counts repeated points; ``center_lat`` and ``center_lon``
    are the means of its points. Points are grouped on the deepest level
    first; a tile's parent is its number without the last bit, so the other
    levels add up those groups and never see the points again.
    """
    phi = F.radians(F.least(F.greatest(F.col("latitude"), F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE)))
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2
    deepest = store.groupBy("country", "condition", _tile(across, max_zoom).alias("_x"),
                            _tile(down, max_zoom).alias("_y")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("latitude").alias("_lat"), F.sum("longitude").alias("_lon"))
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))

    def parent(tile: str) -> Column:
        return F.expr(f"shiftright({tile}, {max_zoom} - zoom)")

    return levels.groupBy("country", "condition", "zoom", parent("_x").alias("tile_x"), parent("_y").alias("tile_y")).agg(
        F.sum("_n").alias("n_points"), (F.sum("_lat") / F.sum("_n")).alias("center_lat"),
        (F.sum("_lon") / F.sum("_n")).alias("center_lon"))
