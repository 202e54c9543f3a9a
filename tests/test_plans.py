"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from cartoflow.plans import jobs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookup_reads_one_partition(spark, sf_dir):
    plan = _plan(jobs.poi_lookup(spark, sf_dir))
    assert "PartitionFilters: [isnotnull(country" in plan
    assert "(country#" in plan and "= germany)" in plan and "= pub)" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan


@pytest.mark.parametrize("name", ["selection_responses", "selection_lookup_batch"])
def test_request_answers_prune_store_partitions(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "dynamicpruningexpression(country" in plan
    assert "dynamicpruningexpression(condition" in plan


@pytest.mark.parametrize("name", ["spatial_join_crossing", "spatial_join_angle_sum",
                                  "spatial_join_quantized", "spatial_join_segment_ray",
                                  "assign_region", "method_coverage"])
def test_spatial_joins_broadcast_and_stay_in_the_jvm(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                 "CartesianProduct"):
        assert slow not in plan


def test_batch_job_reads_only_needed_node_columns(spark, sf_dir):
    from cartoflow.plans import pipeline as PL
    from cartoflow.sources import readers as RD
    nodes = RD.read_nodes(spark, f"{sf_dir}/osm_nodes.parquet", ("latitude", "longitude", "tags"))
    rows = PL.poi_rows(nodes, jobs._index(spark, sf_dir))
    plan = _plan(rows)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "latitude" in line]
    assert scan and all("version" not in s and "user_sid" not in s for s in scan)
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan


def test_points_are_not_shuffled_when_the_scan_has_enough_splits(spark, sf_dir):
    import tempfile

    from cartoflow.plans import pipeline as PL
    from cartoflow.sources import readers as RD
    many = tempfile.mkdtemp(prefix="run-splits-") + "/nodes"
    parallelism = spark.sparkContext.defaultParallelism
    RD.read_nodes(spark, f"{sf_dir}/osm_nodes.parquet").repartition(parallelism * 2) \
        .write.parquet(many)
    index = jobs._index(spark, sf_dir)
    split = _plan(PL.poi_rows(RD.read_nodes(spark, many), index, scanned=True))
    single = _plan(PL.poi_rows(RD.read_nodes(spark, f"{sf_dir}/osm_nodes.parquet"), index,
                               scanned=True))
    assert "RoundRobinPartitioning" not in split
    assert "RoundRobinPartitioning" in single


def test_near_me_search_prunes_store_categories(spark, sf_dir):
    plan = _plan(jobs.nearby_pois(spark, sf_dir))
    assert "dynamicpruningexpression(condition" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert slow not in plan


def test_validation_shuffles_only_ids_and_versions(spark, sf_dir):
    plan = _plan(jobs.nodes_validation_report(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert sorted("tags" in s for s in scans) == [False, True]
    assert any("struct<id:bigint,version:int>" in s for s in scans)


def test_jobs_notice_changed_tables(spark, sf_dir):
    import tempfile

    from cartoflow.sources import readers as RD
    folder = tempfile.mkdtemp(prefix="run-tables-")
    for table in ("osm_nodes", "shapes", "country_info"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    before = jobs.poi_counts(spark, folder).groupBy().sum("n_points").first()[0]
    nodes = RD.read_nodes(spark, f"{sf_dir}/osm_nodes.parquet", jobs.N_COLUMNS)
    nodes.write.mode("append").parquet(f"{folder}/osm_nodes.parquet")
    assert jobs.poi_counts(spark, folder).groupBy().sum("n_points").first()[0] == 2 * before


def test_grid_assignment_does_not_shuffle_points(spark, sf_dir):
    plan = _plan(jobs.assign_region_grid(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
