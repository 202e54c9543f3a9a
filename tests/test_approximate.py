"""Approximate jobs stay within their stated error against exact answers."""

import math
from collections import Counter

from pyspark.sql import functions as F

from cartoflow.plans import jobs


def _box_meets_segment(px, py, d, x1, y1, x2, y2):
    """Does the segment meet the square of half-size ``d`` around (px, py)?"""
    t0, t1 = 0.0, 1.0
    dx, dy = x2 - x1, y2 - y1
    for p, q in ((-dx, x1 - (px - d)), (dx, (px + d) - x1),
                 (-dy, y1 - (py - d)), (dy, (py + d) - y1)):
        if p == 0:
            if q < 0:
                return False
        else:
            t = q / p
            if p < 0:
                t0 = max(t0, t)
            else:
                t1 = min(t1, t)
            if t0 > t1:
                return False
    return True


def test_grid_assignment_differs_only_near_edges(spark, sf_dir):
    grid = Counter(tuple(r) for r in jobs.assign_region_grid(spark, sf_dir).select(
        "id", "latitude", "longitude", "country").collect())
    exact_df = jobs._finite(jobs._valid_points(spark, sf_dir))
    from cartoflow.operators import spatial as SP
    exact = Counter(tuple(r) for r in SP.assign_region(
        exact_df, jobs._index(spark, sf_dir), keep_unmatched=True).select(
        "id", "latitude", "longitude", "country").collect())
    assert sum(grid.values()) == sum(exact.values())
    differing = {k[:3] for k in (grid - exact)} | {k[:3] for k in (exact - grid)}
    regions = jobs.regions_table(spark, sf_dir).collect()
    edges = []
    for r in regions:
        for part in r["polygons"] or []:
            for ring in part:
                edges += [(a[0], a[1], b[0], b[1]) for a, b in zip(ring, ring[1:])]
    for _, lat, lon in differing:
        assert any(_box_meets_segment(lon, lat, 0.01 + 1e-12, *e) for e in edges), (lat, lon)


def test_robust_extent_ranks_within_tolerance(spark, sf_dir):
    store = jobs._store(spark, sf_dir)
    robust = jobs.poi_extent_robust(spark, sf_dir).collect()
    got = {(r["country"], r["condition"]): r for r in robust}
    values = {}
    for r in store.collect():
        key = (r["country"], r["condition"])
        values.setdefault(key, []).append((r["latitude"], r["longitude"]))
    assert set(got) == set(values)
    for key, pts in values.items():
        n = len(pts)
        for axis, name in ((0, "lat"), (1, "lon")):
            xs = sorted(p[axis] for p in pts)
            for q, col in ((0.01, f"{name}_p01"), (0.99, f"{name}_p99")):
                exact_rank = max(1, math.ceil(q * n))
                value = got[key][col]
                ranks = [i + 1 for i, v in enumerate(xs) if v == value]
                assert ranks, (key, col)
                assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (key, col)


def test_distinct_locations_within_five_percent(spark, sf_dir):
    store = jobs._store(spark, sf_dir)
    exact = {(r["country"], r["condition"]): (r["n"], r["d"]) for r in store.groupBy(
        "country", "condition").agg(F.count("*").alias("n"), F.countDistinct(
            "latitude", "longitude").alias("d")).collect()}
    for r in jobs.poi_distinct_locations_approx(spark, sf_dir).collect():
        n, d = exact[(r["country"], r["condition"])]
        assert r["n_points"] == n
        assert abs(r["n_distinct"] - d) <= 0.05 * d
