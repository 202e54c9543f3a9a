"""Containment rules on small hand-made regions, including boundary cases."""

import json
import math

import pytest
from pyspark.sql import functions as F

from cartoflow.operators import regions as R
from cartoflow.operators import spatial as SP

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]

# (lon, lat) -> expected (angle_sum, crossing, segment_ray, quantized); None
# where a rule leaves points on the boundary unspecified.
TRUTH = {
    (1.0, 2.0): (True, True, True, True),
    (2.0, 2.0): (True, True, False, True),
    (5.0, 2.0): (False, False, False, False),
    (-0.005, 2.0): (False, False, False, True),
    (0.0, 2.0): (None, True, False, True),
    (4.0, 2.0): (None, False, True, False),
    (2.0, 0.0): (None, True, False, True),
    (2.0, 4.0): (None, False, True, False),
    (0.0, 0.0): (None, True, True, True),
    (4.0, 4.0): (None, False, True, False),
}


def regions_df(spark, shapes, names=None):
    rows = [(gid, json.dumps(geom)) for gid, geom in shapes]
    shapes_df = spark.createDataFrame(rows, "geonameid long, geojson string")
    info = spark.createDataFrame(
        [(gid, (names or {}).get(gid, f"Region {gid}")) for gid, _ in shapes],
        "geonameid long, country string")
    allow = [n.lower() for n in ((names or {}).values() or [])] or [
        f"region {gid}" for gid, _ in shapes]
    return R.build_regions(shapes_df, info, allow, keep_raw=True)


def points_df(spark, pts):
    return spark.createDataFrame([(i, lat, lon) for i, (lon, lat) in enumerate(pts)],
                                 "id long, latitude double, longitude double")


def matched_ids(spark, regions, pts, method, rings="holes", band_deg=None, cell_deg=None):
    idx = SP.build_index(regions, method, rings, band_deg, cell_deg=cell_deg)
    out = SP.spatial_join(points_df(spark, pts), idx)
    return sorted(r["id"] for r in out.collect())


@pytest.mark.parametrize("method_pos,method", list(enumerate(
    ["angle_sum", "crossing", "segment_ray", "quantized"])))
def test_boundary_truth_table(spark, method_pos, method):
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [SQUARE]})])
    pts = list(TRUTH)
    got = set(matched_ids(spark, regions, pts, method))
    for i, p in enumerate(pts):
        want = TRUTH[p][method_pos]
        if want is not None:
            assert (i in got) == want, (method, p)


def test_holes_subtracted_and_legacy_fills_multipolygon_holes(spark):
    shell = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
    hole = [[3, 3], [3, 7], [7, 7], [7, 3], [3, 3]]
    regions = regions_df(spark, [(1, {"type": "MultiPolygon", "coordinates": [[shell, hole]]})])
    # Off the diagonals, so the diagonal ray of segment_ray meets no vertex.
    pts = [(5.0, 5.5), (1.0, 2.0)]
    for method in SP.METHODS:
        assert matched_ids(spark, regions, pts, method) == [1], method
    assert matched_ids(spark, regions, pts, "angle_sum", "legacy") == [0, 1]


def test_polygon_hole_wound_with_shell_is_inside_under_legacy_angle_sum(spark):
    shell = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
    same_way = [[3, 3], [7, 3], [7, 7], [3, 7], [3, 3]]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [shell, same_way]})])
    assert matched_ids(spark, regions, [(5.0, 5.0)], "crossing") == []
    assert matched_ids(spark, regions, [(5.0, 5.0)], "angle_sum", "legacy") == [0]


def test_enclave_wins_over_host_and_all_matches_listed(spark):
    host = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
    hole = [[3, 3], [3, 7], [7, 7], [7, 3], [3, 3]]
    enclave = [[3, 3], [7, 3], [7, 7], [3, 7], [3, 3]]
    overlap = [[8, 8], [12, 8], [12, 12], [8, 12], [8, 8]]
    regions = regions_df(spark, [
        (9, {"type": "MultiPolygon", "coordinates": [[host, hole]]}),
        (2, {"type": "Polygon", "coordinates": [enclave]}),
        (5, {"type": "Polygon", "coordinates": [overlap]}),
    ])
    pts = points_df(spark, [(5.0, 5.0), (9.0, 9.0), (9.0, 9.0), (20.0, 20.0)])
    idx = SP.build_index(regions, "crossing")
    won = {(r["id"], r["region_id"]) for r in SP.assign_region(pts, idx).collect()}
    assert won == {(0, 2), (1, 9), (2, 9)}
    every = sorted((r["id"], r["region_id"]) for r in SP.spatial_join(pts, idx).collect())
    assert every == [(0, 2), (1, 5), (1, 9), (2, 5), (2, 9)]
    legacy = SP.build_index(regions, "angle_sum", "legacy")
    won_legacy = {(r["id"], r["region_id"]) for r in SP.assign_region(pts, legacy).collect()}
    assert (0, 9) in won_legacy


def test_band_height_does_not_change_results(spark):
    ring = [[math.cos(t) * 3 + 5, math.sin(3 * t) + math.sin(t) * 3 + 5]
            for t in [2 * math.pi * k / 90 for k in range(90)]]
    ring.append(ring[0])
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring]})])
    pts = [(1 + 8 * ((k * 37) % 101) / 101 + 1 / 512, 1 + 8 * ((k * 59) % 103) / 103 + 1 / 1024)
           for k in range(400)]
    base = matched_ids(spark, regions, pts, "crossing", band_deg=0.1)
    assert 0 < len(base) < len(pts)
    for h in (0.013, 1.0, 7.0):
        assert matched_ids(spark, regions, pts, "crossing", band_deg=h) == base
    for cell in (0.05, 0.7, 3.0):
        assert matched_ids(spark, regions, pts, "crossing", cell_deg=cell) == base
        assert matched_ids(spark, regions, pts, "quantized", cell_deg=cell) == \
            matched_ids(spark, regions, pts, "quantized")
    # Off the boundary of a simple ring the winding rule agrees with crossing.
    assert matched_ids(spark, regions, pts, "angle_sum") == base
    rev = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring[::-1]]})])
    assert matched_ids(spark, rev, pts, "crossing") == base
    rotated = ring[37:-1] + ring[:37] + [ring[37]]
    rot = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [rotated]})])
    assert matched_ids(spark, rot, pts, "crossing") == base
    assert matched_ids(spark, rot, pts, "angle_sum") == base


def test_angle_sum_matches_brute_force_atan2_sum(spark):
    ring = [[0, 0], [6, 0], [6, 6], [3, 2], [0, 6], [0, 0]]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring]})])
    pts = [(x + 1 / 512, y + 1 / 256) for x in range(-1, 8) for y in range(-1, 8)]

    def brute(px, py):
        total = 0.0
        n = len(ring)
        for i in range(n):
            x1, y1 = ring[i][0] - px, ring[i][1] - py
            x2, y2 = ring[(i + 1) % n][0] - px, ring[(i + 1) % n][1] - py
            d = math.atan2(y2, x2) - math.atan2(y1, x1)
            while d > math.pi:
                d -= 2 * math.pi
            while d < -math.pi:
                d += 2 * math.pi
            total += d
        return abs(total) >= math.pi

    want = [i for i, p in enumerate(pts) if brute(*p)]
    assert matched_ids(spark, regions, pts, "angle_sum") == want


def test_twice_wound_ring_is_inside_for_angle_sum_only(spark):
    loop = [[0, 0], [4, 0], [4, 4], [0, 4]]
    ring = loop + loop + [[0, 0]]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [ring]})])
    assert matched_ids(spark, regions, [(1.0, 2.0)], "angle_sum") == [0]
    assert matched_ids(spark, regions, [(1.0, 2.0)], "crossing") == []


def test_unclosed_ring_equals_closed_and_bad_points_never_match(spark):
    open_ring = SQUARE[:-1]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [open_ring]})])
    pts = [(1.0, 2.0), (float("nan"), 2.0), (1.0, float("inf")), (1e300, 1e300)]
    for method in SP.METHODS:
        assert matched_ids(spark, regions, pts, method) == [0], method


def test_malformed_and_unsupported_geometry_match_nothing(spark):
    shapes = spark.createDataFrame(
        [(1, '{"type":"Polygon","coordinates":[[[0,0],[4,0'),
         (2, '{"type":"Point","coordinates":[1,2]}'),
         (3, json.dumps({"type": "Polygon", "coordinates": [SQUARE]}))],
        "geonameid long, geojson string")
    info = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "geonameid long, country string")
    parsed = {r["geonameid"]: r for r in R.parse_boundaries(shapes).collect()}
    assert parsed[1]["geom_type"] is None and parsed[1]["coordinates"] is None
    assert parsed[2]["geom_type"] == "Point" and parsed[2]["coordinates"] is None
    regions = R.build_regions(shapes, info, ["a", "b", "c"])
    assert regions.count() == 3
    idx = SP.build_index(regions, "crossing")
    got = SP.spatial_join(points_df(spark, [(1.0, 1.0)]), idx).collect()
    assert [r["region_id"] for r in got] == [3]


def test_points_inside_and_outside_partition_finite_rows(spark):
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [SQUARE]})])
    pts = points_df(spark, [(1.0, 1.0), (1.0, 1.0), (9.0, 9.0), (3.5, 0.5)])
    idx = SP.build_index(regions, "crossing")
    inside = SP.points_in_region(pts, idx, True).count()
    outside = SP.points_in_region(pts, idx, False).count()
    assert (inside, outside) == (3, 1)


def test_longitude_cells_give_the_same_matches_on_real_boundaries(spark, sf_dir):
    from cartoflow.plans import jobs
    from tests.helpers import assert_same_multiset, spark_rows
    pts = jobs._valid_points(spark, sf_dir)
    plain = SP.spatial_join(pts, SP.build_index(jobs._regions(spark, sf_dir)))
    cells = SP.spatial_join(pts, SP.build_index(jobs._regions(spark, sf_dir), cell_deg=0.5))
    assert_same_multiset(spark_rows(cells), spark_rows(plain))


def test_custom_priority_decides_overlaps(spark):
    a = [[0, 0], [6, 0], [6, 6], [0, 6], [0, 0]]
    b = [[3, 3], [9, 3], [9, 9], [3, 9], [3, 3]]
    regions = regions_df(spark, [(1, {"type": "Polygon", "coordinates": [a]}),
                                 (2, {"type": "Polygon", "coordinates": [b]})])
    pts = points_df(spark, [(4.0, 4.5), (1.0, 1.5), (20.0, 20.0)])
    by_id = SP.assign_region(pts, SP.build_index(regions), keep_unmatched=True)
    assert {r["id"]: r["region_id"] for r in by_id.collect()} == {0: 2, 1: 1, 2: None}
    lowest_first = SP.build_index(regions.withColumn("prio", -F.col("region_id")),
                                  priority="prio")
    won = {r["id"]: r["region_id"] for r in SP.assign_region(pts, lowest_first).collect()}
    assert won == {0: 1, 1: 1}
