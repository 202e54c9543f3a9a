"""Change-feed semantics on small made-up feeds."""

import datetime as dt

from cartoflow.operators import changes as CH
from cartoflow.operators import nodes as N

NODE = ("id long, version int, timestamp long, changeset long, uid int, user_sid string, "
        "tags array<struct<key:string,value:string>>, latitude double, longitude double")
CHANGE = ("seq long, action string, " + NODE + ", received_at timestamp")
T0 = dt.datetime(2026, 12, 1)


def node(i, v, lat=1.0):
    return (i, v, 0, 0, 0, "u", [("amenity", "pub")], lat, 2.0)


def change(seq, action, i, v, minutes, lat=1.0):
    tags = None if action == "delete" else [("amenity", "pub")]
    la = None if action == "delete" else lat
    lo = None if action == "delete" else 2.0
    return (seq, action, i, v, 0, 0, 0, "u", tags, la, lo, T0 + dt.timedelta(minutes=minutes))


def test_apply_changes_versions_deletes_and_late_rows(spark):
    snap = spark.createDataFrame([node(1, 1), node(1, 1), node(2, 3), node(3, 1), node(4, 2)],
                                 NODE)
    feed = spark.createDataFrame([
        change(1, "modify", 1, 2, 1, lat=5.0),
        change(2, "modify", 2, 2, 2, lat=7.0),      # late, lower than the snapshot's 3
        change(3, "delete", 3, 2, 3),
        change(4, "create", 9, 1, 4, lat=8.0),
        change(5, "modify", 4, 2, 6, lat=6.0),      # same version as snapshot: change wins
        change(6, "modify", 4, 2, 9, lat=9.0),      # same version, received later: loses
    ], CHANGE)
    got = {r["id"]: (r["version"], r["latitude"]) for r in CH.apply_changes(snap, feed).collect()}
    assert got == {1: (2, 5.0), 2: (3, 1.0), 4: (2, 6.0), 9: (1, 8.0)}


def test_dedup_and_late_changes(spark):
    feed = spark.createDataFrame([
        change(1, "modify", 1, 2, 10), change(1, "modify", 1, 2, 30),
        change(2, "modify", 1, 3, 20), change(3, "modify", 1, 1, 40),
    ], CHANGE)
    dedup = CH.dedup_changes(feed)
    assert dedup.count() == 3
    first = [r for r in dedup.collect() if r["version"] == 2][0]
    assert first["received_at"] == T0 + dt.timedelta(minutes=10)
    late = [tuple(r) for r in CH.late_changes(feed).select(
        "id", "version", "newer_version", "lag_seconds").collect()]
    assert late == [(1, 1, 3, 1200)]


def test_validation_report_counts_every_defect(spark):
    rows = [node(1, 1), node(1, 1), node(1, 2), (2, 1, 0, 0, 0, None, None, None, 2.0),
            (3, 1, 0, 0, 0, None, [], float("nan"), 200.0),
            (4, 1, 0, 0, 0, None, [("a", None)], 95.0, 2.0)]
    df = spark.createDataFrame(rows, NODE)
    got = {r["defect"]: r["n_rows"] for r in N.validation_report(df).collect()}
    assert got == {"null_latitude": 1, "null_longitude": 0, "null_tags": 1, "empty_tags": 1,
                   "non_finite_coordinate": 1, "out_of_range_coordinate": 1,
                   "duplicate_row": 1, "stale_version": 2, "null_tag_value": 1}
    kept, bad = N.split_quarantine(df)
    assert kept.count() + bad.count() == df.count()
    assert {r["reason"] for r in bad.collect()} == {
        "null_coordinate", "non_finite_coordinate", "out_of_range_coordinate"}
