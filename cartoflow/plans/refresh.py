"""Incremental store maintenance from the node change feed.

The refreshed store must hold exactly what a full rebuild from the merged
nodes would write, but only partitions whose rows changed are rewritten.
Each partition's content is summarised by an order-free fingerprint (row
count and two sums of row hashes); partitions whose fingerprint changed are
rewritten with dynamic partition overwrite, and partitions that lost all
rows are overwritten with nothing through a static partition spec, which
makes Spark remove them. Unchanged partitions keep their files, and running
the refresh again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartoflow.operators import changes as CH
from cartoflow.plans import pipeline as PL
from cartoflow.plans import store as ST
from cartoflow.session import new_work_path
from cartoflow.sources import readers as RD
from cartoflow.sources.schemas import POI_STORE, POINTS

_MASK = (1 << 31) - 1
CHANGED = "country string, condition string, emptied boolean"
# Most nodes whose ids are broadcast when their points are replaced.
MAX_BROADCAST_IDS = 5_000_000


def partition_fingerprints(rows: DataFrame) -> DataFrame:
    """``country, condition, n, h1, h2``: an order-free content summary."""
    h1 = F.xxhash64("latitude", "longitude").bitwiseAND(F.lit(_MASK))
    h2 = F.hash("latitude", "longitude").cast("long").bitwiseAND(F.lit(_MASK))
    return rows.groupBy("country", "condition").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def changed_partitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """``country, condition, emptied`` of partitions whose content differs."""
    a = partition_fingerprints(old).alias("a")
    b = partition_fingerprints(new).alias("b")
    j = a.join(b, ["country", "condition"], "full_outer")
    same = (F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.h1").eqNullSafe(F.col("b.h1"))
            & F.col("a.h2").eqNullSafe(F.col("b.h2")))
    return j.where(~same).select("country", "condition", F.col("b.n").isNull().alias("emptied"))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_store(spark: SparkSession, new_rows: DataFrame, root: str,
                  staging: str | None = None) -> DataFrame:
    """Make the store at ``root`` hold exactly ``new_rows``, partition by partition.

    ``new_rows`` is read twice (fingerprints, then the rewrite); when it is
    costly to compute, pass a ``staging`` folder in the shared work area and
    it is written there once and read back.
    Returns the changed partitions (``country, condition, emptied``). The
    list of changed partitions is collected to the driver: it has at most one
    row per selection, a number fixed by the country and category lists.
    """
    if staging is not None:
        new_rows.select(*ST.STORE_COLUMNS).write.mode("overwrite").parquet(staging)
        new_rows = spark.read.schema(POI_STORE).parquet(staging)
    old = RD.read_store(spark, root)
    keys = changed_partitions(old, new_rows).collect()
    rewrite_partitions(spark, new_rows, root, [tuple(k) for k in keys])
    return spark.createDataFrame(keys, CHANGED)


def rewrite_partitions(spark: SparkSession, rows: DataFrame, root: str,
                       keys: list[tuple[str, str, bool]], schema: StructType = POI_STORE) -> None:
    """Replace the partitions ``keys`` (country, condition, emptied) by what ``rows`` hold of them.

    Other partitions keep their files, and emptied ones disappear. ``schema``
    is that of the table at ``root``.
    """
    if any(not emptied for _, _, emptied in keys):
        rewrite = spark.createDataFrame(keys, CHANGED).where(~F.col("emptied"))
        fresh = rows.join(F.broadcast(rewrite), ["country", "condition"], "left_semi")
        (fresh.select(*schema.fieldNames()).hint("rebalance", "country", "condition")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("country", "condition").parquet(root))
    gone = [(country, condition) for country, condition, emptied in keys if emptied]
    if gone:
        view = f"cartoflow_store_{uuid.uuid4().hex[:8]}"
        # Declared types keep names that look like numbers, such as 001, as they are.
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields
                            if f.name not in ("country", "condition"))
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} ({columns}) USING parquet "
                  f"OPTIONS (path {_sql_string(root)})")
        try:
            for country, condition in gone:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {view} PARTITION (country = "
                    f"{_sql_string(country)}, condition = {_sql_string(condition)}) "
                    f"SELECT {nothing} WHERE false")
        finally:
            spark.catalog.dropTempView(view)


def read_points(spark: SparkSession, root: str) -> DataFrame:
    """The table of points: store rows with the ``id`` of their node."""
    return spark.read.schema(POINTS).option("basePath", root).parquet(root)


def start_points(spark: SparkSession, points: DataFrame, points_root: str, store_root: str) -> None:
    """Write the table of points anew and bring the store to it."""
    ST.write_store(points, points_root, columns=POINTS.fieldNames())
    refresh_store(spark, read_points(spark, points_root), store_root)


def replace_points(spark: SparkSession, nodes: DataFrame, points: DataFrame,
                   points_root: str, store_root: str) -> list[tuple[str, str, bool]]:
    """Replace the points of ``nodes`` (distinct ``id``) by ``points``, in the table of points and in the store.

    Only selections that gain, lose or move a point are read whole and
    written again; they are returned as ``(country, condition, emptied)``.
    The store is written first and the table of points last. A run that
    ended between or within the two can therefore be repeated: it finds the
    same differences, or those that are left.
    """
    ids = F.broadcast(nodes.select("id")) if nodes.count() <= MAX_BROADCAST_IDS else nodes.select("id")
    known = read_points(spark, points_root)
    columns = POINTS.fieldNames()
    sides = known.join(ids, "id", "left_semi").select(*columns, F.lit(-1).alias("n")).unionByName(
        points.select(*columns, F.lit(1).alias("n")))
    # At most one row per selection, a number fixed by the country and category lists.
    changed = [tuple(r) for r in sides.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").select(
        "country", "condition").distinct().collect()]
    if not changed:
        return []
    selections = F.broadcast(spark.createDataFrame(changed, "country string, condition string"))
    place = ["country", "condition"]
    staged = new_work_path(spark, "changed-selections")
    known.join(selections, place, "left_semi").join(ids, "id", "left_anti").select(*columns).unionByName(
        points.join(selections, place, "left_semi").select(*columns)).write.parquet(staged)
    rows = spark.read.schema(POINTS).parquet(staged)
    left = {tuple(r) for r in rows.select(*place).distinct().collect()}
    keys = [(*selection, selection not in left) for selection in changed]
    rewrite_partitions(spark, rows, store_root, keys)
    rewrite_partitions(spark, rows, points_root, keys, POINTS)
    return keys


def refresh_poi_store(spark: SparkSession, snapshot: DataFrame, changes: DataFrame,
                      index, root: str, config: PL.JobConfig = PL.JobConfig()) -> DataFrame:
    """Bring the store at ``root`` up to date with the change feed.

    The new content is the store a full rebuild from the merged nodes would
    write; only the partitions that differ from the current store are
    rewritten. Returns the whole refreshed store.
    """
    merged = CH.apply_changes(snapshot, changes)
    refresh_store(spark, PL.poi_rows(merged, index, config.categories), root,
                  staging=new_work_path(spark, "refresh-staging"))
    return RD.read_store(spark, root)
