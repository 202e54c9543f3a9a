"""Nearest borders: equal to measuring every edge, wherever the points are."""

import math
import random

from cartoflow.functions.geometry import EARTH_RADIUS_M
from cartoflow.operators.borders import nearest_border

REGIONS = "region_id long, country string, polygons array<array<array<array<double>>>>"


def _ring(x, y, size, corners):
    turns = [2 * math.pi * i / corners for i in range(corners)]
    ring = [[x + size * math.cos(t), y + size * math.sin(t)] for t in turns]
    return [*ring, ring[0]]


def _distance(lat, lon, a, b):
    k = math.cos(math.radians(lat))
    ax, ay, bx, by = (a[0] - lon) * k, a[1] - lat, (b[0] - lon) * k, b[1] - lat
    dx, dy = bx - ax, by - ay
    t = 0 if dx == dy == 0 else max(0, min(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return EARTH_RADIUS_M * math.radians(math.hypot(ax + t * dx, ay + t * dy))


def test_equals_measuring_every_edge(spark):
    dice = random.Random(5)
    regions = [(i, f"r{i}", [[_ring(dice.uniform(-170, 170), dice.uniform(-80, 80), dice.choice([0.01, 1, 15]),
                                    dice.choice([3, 4, 40]))] for _ in range(2)]) for i in range(12)]
    points = [(dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(300)]
    points += [(90.0, 0.0), (-90.0, 180.0), (400.0, -1000.0), (0.0, 1e7)]
    rows = nearest_border(spark.createDataFrame(points, "latitude double, longitude double"),
                          spark.createDataFrame([*regions, (99, "none", None)], REGIONS)).collect()
    assert len(rows) == len(points)
    for row in rows:
        per_region = {i: min(_distance(row.latitude, row.longitude, a, b) for part in parts for ring in part
                             for a, b in zip(ring, ring[1:])) for i, _, parts in regions}
        assert math.isclose(row.distance_m, min(per_region.values()), rel_tol=1e-7)
        assert math.isclose(per_region[row.region_id], row.distance_m, rel_tol=1e-7)
        assert row.country == f"r{row.region_id}"


def test_shared_borders_odd_positions_and_repeats(spark):
    west = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    same = list(reversed(west))
    regions = spark.createDataFrame([(1, "a", [[west]]), (2, "b", [[same]])], REGIONS)
    points = spark.createDataFrame(
        [(1, 0.3, 1.7), (1, 0.3, 1.7), (2, float("nan"), 0.0), (3, 0.0, float("inf")), (4, None, 1.0)],
        "id int, latitude double, longitude double")
    got = sorted((r.id, r.region_id) for r in nearest_border(points, regions).select("id", "region_id").collect()
                 if r.region_id is not None)
    assert got == [(1, 2), (1, 2)]
    assert nearest_border(points, regions).count() == 5
    assert nearest_border(points, regions.where("false")).where("region_id is null").count() == 5
