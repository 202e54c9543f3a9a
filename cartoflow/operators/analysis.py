"""Analyses built on the spatial join: extracts, method comparisons, overlaps.

Every analysis attaches the list of containing regions to each point row
(one broadcast join per containment method, all in the same scan stage) and
then works on that list row by row, so points are never regrouped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.operators import spatial as SP


def _own(matches: str, own_country: str):
    return F.exists(F.col(matches), lambda m: m["country"] == F.col(own_country))


def extract_neighbour_points(extracts: DataFrame, index: SP.RegionIndex) -> DataFrame:
    """Extract rows outside the extract's own country, with the country
    (highest region id) that does contain them, or null."""
    m = SP.with_region_matches(extracts, index, name="_m")
    return (m.where(~_own("_m", "extract"))
            .select("extract", "id", "latitude", "longitude",
                    SP.winner(F.col("_m"))["country"].alias("actual_country")))


def method_coverage(extracts: DataFrame, indexes: Mapping[str, SP.RegionIndex]) -> DataFrame:
    """Share of each extract's points inside its own country, per method.

    The methods' joins are chained on the same rows, so the extract table is
    scanned once; the per-extract sums are aggregated map-side.
    """
    rows = extracts
    for method, index in indexes.items():
        rows = SP.with_region_matches(rows, index, name=f"_m_{method}")
    flags = [F.sum(_own(f"_m_{m}", "extract").cast("long")).alias(m) for m in indexes]
    sums = rows.groupBy("extract").agg(F.count(F.lit(1)).alias("n_points"), *flags)
    stack = ", ".join(f"'{m}', {m}" for m in indexes)
    return (sums.selectExpr("extract", "n_points",
                            f"stack({len(indexes)}, {stack}) as (method, n_inside)")
            .select("extract", "method", "n_points", "n_inside",
                    (F.col("n_inside") / F.col("n_points")).alias("share")))


def method_regions(points: DataFrame, indexes: Mapping[str, SP.RegionIndex]) -> DataFrame:
    """Each point row with ``region_<method>``: the winning region per method."""
    rows = points
    for method, index in indexes.items():
        rows = SP.with_region_matches(rows, index, name=f"_m_{method}")
    return rows.select(*points.columns, *[
        SP.winner(F.col(f"_m_{m}"))["region_id"].alias(f"region_{m}") for m in indexes])


def method_disagreement(points: DataFrame, indexes: Mapping[str, SP.RegionIndex]) -> DataFrame:
    """Point rows whose winning region is not the same under every method."""
    rows = method_regions(points, indexes)
    cols = [f"region_{m}" for m in indexes]
    same = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        same = same & F.col(a).eqNullSafe(F.col(b))
    return rows.where(~same)


def country_diff(points: DataFrame, left: SP.RegionIndex, right: SP.RegionIndex,
                 left_name: str, right_name: str) -> DataFrame:
    """Point rows whose winning country differs between two rule sets."""
    rows = SP.with_region_matches(points, left, name="_ml")
    rows = SP.with_region_matches(rows, right, name="_mr")
    rows = rows.select(*points.columns,
                       SP.winner(F.col("_ml"))["country"].alias(left_name),
                       SP.winner(F.col("_mr"))["country"].alias(right_name))
    return rows.where(~F.col(left_name).eqNullSafe(F.col(right_name)))


def region_overlap_pairs(points: DataFrame, index: SP.RegionIndex) -> DataFrame:
    """Point rows contained in both regions of each pair of regions.

    Pairs are formed within one row's short match list (the regions that
    overlap at that point), then counted with map-side partial sums.
    """
    m = SP.with_region_matches(points, index, name="_m").where(F.size("_m") >= 2)
    ms = F.array_sort(F.col("_m"), lambda a, b: F.when(a["region_id"] < b["region_id"], -1)
                      .when(a["region_id"] > b["region_id"], 1).otherwise(0))
    n = F.size(F.col("_s"))
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j > i),
        lambda j: F.struct(F.col("_s")[i].alias("a"), F.col("_s")[j].alias("b")))))
    exploded = m.select(ms.alias("_s")).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(
        F.col("p.a.region_id").alias("region_a"), F.col("p.b.region_id").alias("region_b"),
        F.col("p.a.country").alias("country_a"), F.col("p.b.country").alias("country_b"),
    ).agg(F.count(F.lit(1)).alias("n_points"))
