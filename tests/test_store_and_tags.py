"""Classification, binary tags, store round trips, lookups and refreshes."""

import os
import tempfile

from pyspark.sql import functions as F

from cartoflow.operators import nodes as N
from cartoflow.plans import refresh as RF
from cartoflow.plans import store as ST
from cartoflow.sources import readers as RD

TAGS = "array<struct<key:string,value:string>>"


def test_classification_rules(spark):
    rows = [
        (1, [("amenity", "pub"), ("tourism", "hotel")]),
        (2, [("name", "bar")]),
        (3, [("amenity", "Bar")]),
        (4, [("amenity", "bar;cafe")]),
        (5, [("amenity", "cafe ")]),
        (6, [("amenity", None)]),
        (7, []),
        (8, None),
        (9, [("amenity", "hospital"), ("healthcare", "hospital")]),
    ]
    df = spark.createDataFrame([(i, 1.0, 2.0, t) for i, t in rows],
                               f"id long, latitude double, longitude double, tags {TAGS}")
    got = {r["id"]: r["condition"] for r in N.classify(N.valid_nodes(df)).collect()}
    assert got == {1: "pub", 2: "bar", 9: "hospital"}
    multi = {r["id"]: (r["categories"], r["condition"])
             for r in N.multi_category_nodes(N.valid_nodes(df)).collect()}
    assert multi == {1: (["pub", "hotel"], "pub")}
    assert N.classify(df, []).count() == 0


def test_binary_tags_read_as_strings(spark):
    folder = tempfile.mkdtemp(prefix="run-tags-")
    # Made-up node rows; one value holds bytes that are not valid UTF-8.
    raw = spark.createDataFrame(
        [(1, 1.0, 2.0, [(bytearray(b"amenity"), bytearray("café".encode())),
                        (bytearray(b"x"), bytearray(b"\xff\xfe")),
                        (bytearray(b"amenity"), bytearray(b"pub"))])],
        "id long, latitude double, longitude double, "
        "tags array<struct<key:binary,value:binary>>")
    raw.write.parquet(os.path.join(folder, "n.parquet"))
    nodes = RD.read_nodes(spark, os.path.join(folder, "n.parquet"))
    assert nodes.schema["tags"].dataType.simpleString() == TAGS.replace(" ", "")
    row = nodes.collect()[0]
    assert row["tags"][0]["value"] == "café"
    assert N.classify(nodes).collect()[0]["condition"] == "pub"


def test_store_round_trip_overwrite_and_lookup(spark):
    root = tempfile.mkdtemp(prefix="run-store-") + "/store"
    rows = spark.createDataFrame(
        [(1.0, 2.0, "bosnia and herzegovina", "cafe"), (1.0, 2.0, "bosnia and herzegovina", "cafe"),
         (3.0, 4.0, "a/b", "pub"), (5.0, 6.0, "1", "bar")],
        "latitude double, longitude double, country string, condition string")
    ST.write_store(rows, root)
    back = RD.read_store(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert ST.lookup(spark, root, "bosnia and herzegovina", "cafe").count() == 2
    for country in ("*", "../x", "Bosnia and Herzegovina", "germany"):
        assert ST.lookup(spark, root, country, "cafe").count() == 0
    plan = ST.lookup(spark, root, "a/b", "pub")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    ST.write_store(rows.where(F.col("country") != "a/b"), root)
    assert RD.read_store(spark, root).where(F.col("country") == "a/b").count() == 0


def test_refresh_rewrites_only_changed_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-refresh-") + "/store"
    schema = "latitude double, longitude double, country string, condition string"
    old = spark.createDataFrame([(1.0, 1.0, "a", "pub"), (2.0, 2.0, "b", "bar"),
                                 (3.0, 3.0, "c", "cafe")], schema)
    ST.write_store(old, root)
    keep_files = sorted(os.listdir(f"{root}/country=a/condition=pub"))
    new = spark.createDataFrame([(1.0, 1.0, "a", "pub"), (9.0, 9.0, "b", "bar"),
                                 (4.0, 4.0, "d", "hotel")], schema)
    changed = {(r["country"], r["condition"], r["emptied"])
               for r in RF.refresh_store(spark, new, root).collect()}
    assert changed == {("b", "bar", False), ("c", "cafe", True), ("d", "hotel", False)}
    assert sorted(map(tuple, RD.read_store(spark, root).collect())) == \
        sorted(map(tuple, new.collect()))
    assert sorted(os.listdir(f"{root}/country=a/condition=pub")) == keep_files
    assert RF.refresh_store(spark, new, root).count() == 0


def test_points_of_named_nodes_are_replaced_and_a_broken_run_can_be_repeated(spark):
    work = tempfile.mkdtemp(prefix="run-points-")
    points, store = f"{work}/points", f"{work}/store"
    schema = "id long, latitude double, longitude double, country string, condition string"
    old = spark.createDataFrame([(1, 1.0, 1.0, "a", "pub"), (2, 1.0, 1.0, "a", "pub"), (3, 3.0, 3.0, "b", "bar"),
                                 (4, 4.0, 4.0, "c", "cafe"), (5, 5.0, 5.0, "c", "cafe")], schema)
    ST.write_store(old.limit(1), store)
    RF.start_points(spark, old, points, store)
    untouched = sorted(os.listdir(f"{store}/country=c/condition=cafe"))
    # Node 2 moves to a new selection, 3 goes, 4 stays as it is and 9 is no point.
    nodes = spark.createDataFrame([(2,), (3,), (4,), (9,)], "id long")
    new = spark.createDataFrame([(2, 2.0, 2.0, "d", "pub"), (4, 4.0, 4.0, "c", "cafe")], schema)
    want = [(1, 1.0, 1.0, "a", "pub"), (2, 2.0, 2.0, "d", "pub"), (4, 4.0, 4.0, "c", "cafe"), (5, 5.0, 5.0, "c", "cafe")]

    def check():
        assert sorted(map(tuple, RF.read_points(spark, points).collect())) == want
        assert sorted(map(tuple, RD.read_store(spark, store).collect())) == sorted(r[1:] for r in want)
        assert sorted(os.listdir(f"{store}/country=c/condition=cafe")) == untouched

    changed = RF.replace_points(spark, nodes, new, points, store)
    assert sorted(changed) == [("a", "pub", False), ("b", "bar", True), ("d", "pub", False)]
    check()
    assert RF.replace_points(spark, nodes, new, points, store) == []
    # As after a run that ended with the store written and only one selection of points.
    RF.rewrite_partitions(spark, old, points, [("a", "pub", False)], RF.POINTS)
    assert RF.replace_points(spark, nodes, new, points, store) == [("a", "pub", False)]
    check()
