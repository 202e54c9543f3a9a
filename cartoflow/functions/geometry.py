"""Column expressions over GeoJSON boundaries and planar coordinates.

Geometry is kept as nested arrays: part / ring / vertex / ``[lon, lat]``.
Degrees are treated as plane coordinates, as the boundary data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX = "array<double>"
RING = "array<array<double>>"
POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"

# Largest coordinate magnitude that is given a band or cell key; anything
# larger (or NaN, or infinite) cannot lie in a boundary and matches nothing.
KEYABLE_LIMIT = 1.0e9


def geom_type(text: Column) -> Column:
    """The GeoJSON member ``type``; null when the text is not valid JSON."""
    return F.get_json_object(text, "$.type")


def geojson_parts(text: Column) -> Column:
    """Coordinates of a Polygon or MultiPolygon as part / ring / vertex.

    A Polygon becomes a single part. Any other type, or malformed text,
    gives null. Numbers with and without a decimal point parse alike.
    """
    kind = geom_type(text)
    poly = F.from_json(text, f"struct<coordinates:{POLYGON}>").getField("coordinates")
    multi = F.from_json(text, f"struct<coordinates:{MULTIPOLYGON}>").getField("coordinates")
    return (F.when(kind == "Polygon", F.when(poly.isNotNull(), F.array(poly)))
            .when(kind == "MultiPolygon", multi))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs from it."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return (F.when(F.size(ring) == 0, ring)
            .when(first == last, ring)
            .otherwise(F.concat(ring, F.array(first))))


def close_rings(parts: Column) -> Column:
    """Close every ring of a part / ring / vertex array."""
    return F.transform(parts, lambda part: F.transform(part, close_ring))


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as ``struct(x1, y1, x2, y2)``."""
    n = F.size(ring)
    starts = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    ends = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    return F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda e: F.struct(
            e["a"][0].alias("x1"), e["a"][1].alias("y1"),
            e["b"][0].alias("x2"), e["b"][1].alias("y2")))


def ring_box(ring: Column) -> Column:
    """``struct(min_lon, max_lon, min_lat, max_lat)`` over a ring's vertices."""
    xs = F.transform(ring, lambda v: v[0])
    ys = F.transform(ring, lambda v: v[1])
    return F.struct(F.array_min(xs).alias("min_lon"), F.array_max(xs).alias("max_lon"),
                    F.array_min(ys).alias("min_lat"), F.array_max(ys).alias("max_lat"))


def quantize_ring(ring: Column) -> Column:
    """Vertices on the 0.01 degree integer grid, halves rounded up."""
    return F.transform(ring, lambda v: F.array(
        F.floor(v[0] * 100 + 0.5).cast("double"), F.floor(v[1] * 100 + 0.5).cast("double")))


def quantize_point(coord: Column) -> Column:
    """A point coordinate on the 0.01 degree grid, truncated toward zero."""
    scaled = coord * 100
    return F.when(is_keyable(coord), scaled.cast("long").cast("double"))


def is_keyable(coord: Column) -> Column:
    """True for finite coordinates small enough to carry a grid key."""
    return (coord > -KEYABLE_LIMIT) & (coord < KEYABLE_LIMIT)


def is_finite(coord: Column) -> Column:
    """True for a non-null coordinate that is neither NaN nor infinite."""
    return coord.isNotNull() & ~F.isnan(coord) & (F.abs(coord) != float("inf"))


def signed_ring_area2(ring: Column) -> Column:
    """Twice the signed (shoelace) area of a closed ring."""
    return F.aggregate(ring_edges(ring), F.lit(0.0),
                       lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"]))


EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of mean Earth radius."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
