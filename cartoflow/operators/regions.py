"""Boundary preparation: parse GeoJSON, explode rings, build the region table.

The boundary table is small and fixed (one row per country), so every
function here is a cheap narrow transformation; the only join, with the
country names, broadcasts the name table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G

# Lower-case names of the 42 European countries the point store covers.
DEFAULT_COUNTRIES = (
    "albania", "andorra", "austria", "belarus", "belgium",
    "bosnia and herzegovina", "bulgaria", "croatia", "czechia", "denmark",
    "estonia", "finland", "france", "germany", "greece", "hungary", "iceland",
    "ireland", "italy", "latvia", "liechtenstein", "lithuania", "luxembourg",
    "malta", "moldova", "monaco", "montenegro", "netherlands",
    "north macedonia", "norway", "poland", "portugal", "romania",
    "san marino", "serbia", "slovakia", "slovenia", "spain", "sweden",
    "switzerland", "ukraine", "united kingdom",
)


def parse_boundaries(shapes: DataFrame) -> DataFrame:
    """``geonameid, geom_type, coordinates`` (part / ring / vertex / [lon, lat]).

    The id stays on its row, so no positional re-join is needed. Malformed
    JSON gives a null type and null coordinates; other geometry types keep
    their type with null coordinates. Rings are not closed here.
    """
    return shapes.select(
        "geonameid",
        F.inline(F.array(F.struct(
            G.geom_type(F.col("geojson")).alias("geom_type"),
            G.geojson_parts(F.col("geojson")).alias("coordinates")))),
    )


def boundary_rings(parsed: DataFrame) -> DataFrame:
    """One row per closed ring: ``geonameid, part, ring, vertices``."""
    parts = parsed.select("geonameid", F.posexplode("coordinates").alias("part", "rings"))
    return parts.select(
        "geonameid", "part",
        F.posexplode("rings").alias("ring", "vertices"),
    ).select("geonameid", F.col("part").cast("int"), F.col("ring").cast("int"),
             G.close_ring(F.col("vertices")).alias("vertices"))


def legacy_polygons(geom_type: Column, coordinates: Column) -> Column:
    """Plain polygons without holes: the legacy, flattened ring rules.

    A Polygon gives one polygon whose vertices are all its rings joined end
    to end; every ring of a MultiPolygon is a polygon of its own, so its
    holes become filled polygons. Nothing is closed or removed.
    """
    return (F.when(geom_type == "Polygon",
                   F.array(F.flatten(F.element_at(coordinates, 1))))
            .when(geom_type == "MultiPolygon", F.flatten(coordinates)))


def boundary_rings_legacy(parsed: DataFrame) -> DataFrame:
    """One row per legacy polygon: ``geonameid, poly, vertices``."""
    return parsed.select(
        "geonameid",
        F.posexplode(legacy_polygons(F.col("geom_type"), F.col("coordinates")))
        .alias("poly", "vertices"),
    ).select("geonameid", F.col("poly").cast("int"), "vertices")


def ring_bboxes(rings: DataFrame) -> DataFrame:
    """Bounding box of every ring, for cheap candidate filtering."""
    box = G.ring_box(F.col("vertices"))
    return rings.select("geonameid", "part", "ring",
                        box["min_lon"].alias("min_lon"), box["max_lon"].alias("max_lon"),
                        box["min_lat"].alias("min_lat"), box["max_lat"].alias("max_lat"))


def named_boundaries(shapes: DataFrame, country_info: DataFrame) -> DataFrame:
    """Boundaries with their lower-cased country name (inner join on id)."""
    names = country_info.select("geonameid", F.lower("country").alias("country"))
    return shapes.join(F.broadcast(names), "geonameid", "inner")


def regions_allowlist(shapes: DataFrame, country_info: DataFrame,
                      names: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """``region_id, country`` of the named boundaries whose name is listed."""
    named = named_boundaries(shapes.select("geonameid"), country_info)
    return (named.where(F.col("country").isin(list(names)) if names else F.lit(False))
            .select(F.col("geonameid").alias("region_id"), "country"))


def build_regions(shapes: DataFrame, country_info: DataFrame,
                  countries: Sequence[str] = DEFAULT_COUNTRIES,
                  keep_raw: bool = False) -> DataFrame:
    """The named, allow-listed region table.

    ``region_id, country, border_type, polygons`` with every ring closed.
    Boundaries without a country row, and country rows without a boundary,
    are dropped. Malformed boundaries stay, with null polygons, and match
    nothing. ``keep_raw`` adds the unclosed ``coordinates`` as parsed, which
    the legacy ring rules need.
    """
    allowed = (F.col("country").isin(list(countries)) if countries else F.lit(False))
    named = named_boundaries(shapes, country_info).where(allowed)
    # The one-row generator parses each text once: filters on the parsed
    # columns cannot be pushed below it and copy the parse into them.
    parsed = named.select(
        F.col("geonameid").alias("region_id"), "country",
        F.inline(F.array(F.struct(
            G.geom_type(F.col("geojson")).alias("border_type"),
            G.geojson_parts(F.col("geojson")).alias("coordinates")))))
    cols = ["region_id", "country", "border_type",
            G.close_rings(F.col("coordinates")).alias("polygons")]
    if keep_raw:
        cols.append("coordinates")
    return parsed.select(*cols)


def unmatched_boundaries(shapes: DataFrame, country_info: DataFrame) -> DataFrame:
    """Ids the join between boundaries and country names loses on either side.

    ``geonameid, side, country``: side is ``shapes_only`` for a boundary
    without a country row (country null) and ``country_info_only`` for a
    country row without a boundary (its name unchanged).
    """
    s = shapes.select("geonameid", F.lit(True).alias("_s")).distinct()
    c = country_info.select("geonameid", "country", F.lit(True).alias("_c"))
    both = s.join(c, "geonameid", "full_outer")
    return both.where(F.col("_s").isNull() | F.col("_c").isNull()).select(
        "geonameid",
        F.when(F.col("_s").isNull(), F.lit("country_info_only"))
        .otherwise(F.lit("shapes_only")).alias("side"),
        "country")


def boundary_validation(shapes: DataFrame, country_info: DataFrame) -> DataFrame:
    """Boundaries with defects: ``geonameid, problems`` (sorted, distinct).

    Problems: malformed_json, unsupported_type, unclosed_ring, short_ring
    (fewer than 4 vertices once closed), repeated_vertex (two consecutive
    equal vertices), hole_same_winding (a hole whose shoelace area has the
    same sign as its shell's) and no_country_info.
    """
    known = country_info.select("geonameid", F.lit(True).alias("_known")).distinct()
    parsed = shapes.select(
        "geonameid", "geojson",
        F.inline(F.array(F.struct(
            G.geom_type(F.col("geojson")).alias("geom_type"),
            G.geojson_parts(F.col("geojson")).alias("coordinates"))))
    ).join(F.broadcast(known), "geonameid", "left")
    parts = F.coalesce(F.col("coordinates"), F.array().cast(G.MULTIPOLYGON))
    rings = F.flatten(parts)

    def any_ring(pred):
        return F.exists(rings, pred)

    unclosed = any_ring(lambda r: (F.size(r) > 0) & ~(F.element_at(r, 1) == F.element_at(r, -1)))
    short = any_ring(lambda r: F.size(G.close_ring(r)) < 4)
    repeated = any_ring(lambda r: F.exists(
        G.ring_edges(r), lambda e: (e["x1"] == e["x2"]) & (e["y1"] == e["y2"])))

    def part_same_winding(part):
        shell_area = G.signed_ring_area2(G.close_ring(F.element_at(part, 1)))
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        return F.exists(holes, lambda h: F.signum(G.signed_ring_area2(G.close_ring(h)))
                        * F.signum(shell_area) > 0)

    same_winding = F.exists(parts, lambda p: (F.size(p) > 1) & part_same_winding(p))
    malformed = F.get_json_object(F.col("geojson"), "$").isNull()
    checks = [
        ("malformed_json", malformed),
        ("unsupported_type", ~malformed & ~F.coalesce(
            F.col("geom_type").isin("Polygon", "MultiPolygon"), F.lit(False))),
        ("unclosed_ring", unclosed),
        ("short_ring", short),
        ("repeated_vertex", repeated),
        ("hole_same_winding", same_winding),
        ("no_country_info", F.col("_known").isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    problems = F.array_sort(F.array_distinct(F.filter(flags, lambda p: p.isNotNull())))
    return (parsed.select("geonameid", problems.alias("problems"))
            .where(F.size("problems") > 0))
