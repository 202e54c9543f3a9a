"""Properties of parsing and containment that must hold for any input."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartoflow.operators import regions as R
from cartoflow.operators import spatial as SP
from tests.test_spatial import points_df, regions_df


def test_single_type_boundary_file_parses(spark):
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    only_polygons = spark.createDataFrame(
        [(i, json.dumps({"type": "Polygon", "coordinates": [square]})) for i in range(3)],
        "geonameid long, geojson string")
    parsed = R.parse_boundaries(only_polygons).collect()
    ring = [[float(x), float(y)] for x, y in square]
    assert all(r["coordinates"] == [[ring]] for r in parsed)
    only_multi = spark.createDataFrame(
        [(1, json.dumps({"type": "MultiPolygon", "coordinates": [[square], [square]]}))],
        "geonameid long, geojson string")
    assert len(R.parse_boundaries(only_multi).collect()[0]["coordinates"]) == 2


def test_ids_keep_their_geometry_over_many_partitions(spark):
    rows = [(i, json.dumps({"type": "Polygon", "coordinates": [
        [[i, 0], [i + 1, 0], [i + 1, 1], [i, 0]]]})) for i in range(40)]
    shapes = spark.createDataFrame(rows, "geonameid long, geojson string").repartition(13)
    for r in R.parse_boundaries(shapes).collect():
        assert r["coordinates"][0][0][0][0] == float(r["geonameid"])


def test_results_do_not_depend_on_point_partitioning(spark):
    ring = [[0, 0], [7, 1], [6, 6], [3, 3.5], [1, 6], [0, 0]]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring]})])
    pts = points_df(spark, [(x / 7 + 1 / 512, y / 5 + 1 / 256)
                            for x in range(-5, 55) for y in range(-5, 35)])
    idx = SP.build_index(regions, "crossing")
    one = sorted(r["id"] for r in SP.spatial_join(pts.coalesce(1), idx).collect())
    many = sorted(r["id"] for r in SP.spatial_join(pts.repartition(17), idx).collect())
    assert one == many and len(one) > 0


def _even_odd(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if min(y1, y2) <= y < max(y1, y2) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _angle_sum(ring, x, y):
    total = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        d = math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x)
        if d > math.pi:
            d -= 2 * math.pi
        elif d < -math.pi:
            d += 2 * math.pi
        total += d
    return abs(total) >= math.pi


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=10, max_value=60), min_size=5, max_size=24),
       st.booleans())
def test_joins_match_plain_implementations_on_random_rings(spark, radii, clockwise):
    n = len(radii)
    ring = [[round(5 + r / 10 * math.cos(2 * math.pi * k / n), 3),
             round(5 + r / 10 * math.sin(2 * math.pi * k / n), 3)] for k, r in enumerate(radii)]
    if clockwise:
        ring = ring[::-1]
    ring.append(ring[0])
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring]})])
    pts = [(x / 4 + 1 / 512, y / 4 + 1 / 1024) for x in range(0, 41) for y in range(0, 41)]
    df = points_df(spark, pts)
    for method, plain in (("crossing", _even_odd), ("angle_sum", _angle_sum)):
        got = sorted(r["id"] for r in SP.spatial_join(df, SP.build_index(regions, method))
                     .collect())
        want = [i for i, (x, y) in enumerate(pts) if plain(ring, x, y)]
        assert got == want, method
