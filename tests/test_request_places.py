"""Near-me requests beyond the poles and the date line, against all distances."""

import math
import random

from cartoflow.operators.nearby import nearby_pois, nearest_pois


def distance(a, b):
    (la, lo), (lb, lp) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * math.asin(min(1, math.sqrt(max(h, 0))))


def test_places_outside_the_usual_ranges(spark):
    places = [(84.0, 179.5), (86.0, -1.0), (2.0, -179.9), (2.5, 179.0), (3.0, -175.0), (0.0, 0.0), (10.0, -160.0), (-60.0, 20.0)]
    store = spark.createDataFrame([(*p, "x", "pub") for p in places], "latitude double, longitude double, country string, condition string")
    asked = {1: (95.0, 0.0), 2: (2.5, 180.0), 3: (2.5, 200.0), 4: (2.5, -180.0), 5: (0.5, 719.0)}
    requests = spark.createDataFrame([(i, *p, 500_000, "pub") for i, p in asked.items()],
                                     "request_id long, latitude double, longitude double, radius_m int, category string")
    got = {(r.request_id, r["rank"]): (r.latitude, r.longitude) for r in nearest_pois(requests, store, 2).collect()}
    for i, place in asked.items():
        best = sorted(places, key=lambda p: distance(place, p))[:2]
        assert [got[i, 1], got[i, 2]] == best
    near = {(r.request_id, r.latitude, r.longitude) for r in nearby_pois(requests, store).collect()}
    assert near == {(i, *p) for i, place in asked.items() for p in places if distance(place, p) * 6_371_008.8 <= 500_000}


def test_nearest_points_of_a_dense_town(spark):
    rng = random.Random(3)
    town = [(47 + rng.random(), 11 + rng.random()) for _ in range(1500)]
    places = town + town[:3] * 4 + [(47.5, 30.0)]
    store = spark.createDataFrame([(*p, "x", "pub") for p in places], "latitude double, longitude double, country string, condition string")
    asked = [(45.0, 6.0), (47.5, 11.5), (-30.0, -170.0), (47.6, 12.3), town[0]]
    requests = spark.createDataFrame([(i, *p, "pub") for i, p in enumerate(asked)],
                                     "request_id long, latitude double, longitude double, category string")
    compared = []
    rows = nearest_pois(requests, store, 5, checkpoint=lambda cells: compared.append(cells) or cells).collect()
    got = {(r.request_id, r["rank"]): (r.latitude, r.longitude) for r in rows}
    for i, place in enumerate(asked):
        assert [got[i, n] for n in range(1, 6)] == sorted(places, key=lambda p: (distance(place, p), p))[:5]
    # The points of only a few small cells are compared with each request, however many there are.
    assert max(r["count"] for r in compared[-1].groupBy("request_id").count().collect()) < 30
