"""One store rebuild per completed snapshot release, remembered across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from cartoflow.plans import pipeline as PL
from cartoflow.sources import readers as RD
from cartoflow.sources.schemas import NODE_COLUMNS
from cartoflow.streaming.release import mark_ready, release_refresh
from tests.helpers import assert_same_multiset, spark_rows


def test_each_ready_snapshot_rebuilds_once(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-release-")
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/ckpt"
    shapes = os.path.join(sf_dir, "shapes.parquet")
    info = os.path.join(sf_dir, "country_info.parquet")
    nodes = RD.read_nodes(spark, os.path.join(sf_dir, "osm_nodes.parquet"), NODE_COLUMNS)
    # An earlier, smaller release, made up for the test from the node table.
    first = nodes.where(F.col("id") % 2 == 0)
    first.write.parquet(f"{landing}/snap-1")
    mark_ready(spark, landing, f"{landing}/snap-1", "snap-1")
    # A snapshot still being written has no marker and must not be read.
    nodes.limit(10).write.parquet(f"{landing}/snap-partial")
    assert release_refresh(spark, landing, shapes, info, store, ckpt) == [f"{landing}/snap-1"]
    index = PL.region_index(RD.read_shapes(spark, shapes), RD.read_country_info(spark, info))
    assert_same_multiset(spark_rows(RD.read_store(spark, store)),
                         spark_rows(PL.poi_rows(first, index)))
    assert release_refresh(spark, landing, shapes, info, store, ckpt) == []
    nodes.write.parquet(f"{landing}/snap-2")
    mark_ready(spark, landing, f"{landing}/snap-2", "snap-2")
    assert release_refresh(spark, landing, shapes, info, store, ckpt) == [f"{landing}/snap-2"]
    assert_same_multiset(spark_rows(RD.read_store(spark, store)),
                         spark_rows(PL.poi_rows(nodes, index)))
