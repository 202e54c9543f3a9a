"""Per-selection summaries over point-store rows.

A selection is one (country, condition) pair. All summaries are plain
grouped aggregations: each task pre-aggregates its rows before the shuffle,
so even a selection holding a third of all rows moves one partial row per
task. Empty selections produce no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("country", "condition")


def poi_counts(rows: DataFrame) -> DataFrame:
    """Number of rows in each selection."""
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_points"))


def poi_center(rows: DataFrame) -> DataFrame:
    """Centre of each selection: the arithmetic mean of its points."""
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


def poi_extent(rows: DataFrame) -> DataFrame:
    """Extent of each selection: min and max of each axis."""
    return rows.groupBy(*KEYS).agg(
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))


def selection_summary(rows: DataFrame) -> DataFrame:
    """Count, centre and extent of every selection in one pass."""
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))


def poi_extent_robust(rows: DataFrame, low: float = 0.01, high: float = 0.99,
                      accuracy: int = 10000) -> DataFrame:
    """1st and 99th percentiles of each axis, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group, so a huge
    selection never gathers its values; with ``accuracy`` 10,000 the rank
    error is at most 1/10,000 of the group size.
    """
    lat = F.percentile_approx("latitude", [low, high], accuracy)
    lon = F.percentile_approx("longitude", [low, high], accuracy)
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_points"), lat.alias("_lat"), lon.alias("_lon")).select(
        *KEYS, "n_points",
        F.col("_lat")[0].alias("lat_p01"), F.col("_lat")[1].alias("lat_p99"),
        F.col("_lon")[0].alias("lon_p01"), F.col("_lon")[1].alias("lon_p99"))


def poi_distinct_locations_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (latitude, longitude) pairs per selection.

    HyperLogLog++ with a relative standard deviation of 1% keeps the error
    well inside 5%; its sketches merge across tasks.
    """
    loc = F.struct("latitude", "longitude")
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct(loc, rsd).cast("double").alias("n_distinct"))
