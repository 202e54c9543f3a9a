"""The point store: Parquet partitioned by country and condition.

The store is the job's materialised view. Lookups read it with an explicit
schema and filter on the partition columns, so Spark prunes to the one
directory a lookup needs instead of building a path from raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartoflow.session import new_work_path
from cartoflow.sources.readers import read_store

STORE_COLUMNS = ("latitude", "longitude", "country", "condition")


def write_store(rows: DataFrame, out: str, mode: str = "overwrite",
                columns: Sequence[str] = STORE_COLUMNS) -> None:
    """Write store rows (``columns``) under ``out/country=<c>/condition=<k>/``.

    Rows are rebalanced on the partition columns first, so each directory
    is written by few tasks (few files) while adaptive execution still
    splits a hot selection over several tasks. Overwrite replaces
    everything previously under ``out``; Spark's commit protocol makes a
    rerun after a failed run leave the same output.
    """
    (rows.select(*columns)
     .hint("rebalance", "country", "condition")
     .write.mode(mode).partitionBy("country", "condition").parquet(out))


def lookup(spark: SparkSession, root: str, country: str, condition: str) -> DataFrame:
    """All stored points of one country and one category, unordered.

    The comparison is exact. Unknown pairs, wildcards or path-like input
    simply select no partition and give no rows.
    """
    store = read_store(spark, root)
    return (store.where((F.col("country") == F.lit(country))
                        & (F.col("condition") == F.lit(condition)))
            .select("latitude", "longitude"))


def points_json(lat: str = "latitude", lon: str = "longitude"):
    """Aggregate: JSON text of ``[[lat, lon], ...]`` sorted by lat, then lon."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(lat).alias("a"), F.col(lon).alias("b"))))
    return F.to_json(F.transform(pairs, lambda p: F.array(p["a"], p["b"])))


def export_json(store: DataFrame) -> DataFrame:
    """One row per selection with ``n_points`` and its JSON point list.

    The list of one selection is one value, as the lookup service returns
    it; its size is that of the selection.
    """
    return store.groupBy("country", "condition").agg(
        F.count(F.lit(1)).alias("n_points"), points_json().alias("points"))


def write_json_export(export: DataFrame, out: str) -> None:
    """Write one JSON record per selection."""
    export.write.mode("overwrite").json(out)


def export_json_chunks(store: DataFrame, max_points: int = 50_000) -> DataFrame:
    """Each selection as ordered JSON lists of at most ``max_points`` points.

    ``country, condition, chunk, n_points, points``: concatenating the
    chunks of a selection in ``chunk`` order gives its full sorted list. The
    rows are range-partitioned on (country, condition, latitude, longitude)
    and sorted within each partition, so a large selection is spread over
    many tasks and no value or task ever holds more than its chunk; chunk
    boundaries follow each partition's own row positions. The pieces are
    written to the work folder once, so that numbering them moves only
    their keys.
    """
    keys = ["country", "condition", "latitude", "longitude"]
    ranged = store.select(*STORE_COLUMNS).repartitionByRange(*keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    # Row position inside the sorted partition (the id's low 33 bits).
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    tagged = ranged.select(*STORE_COLUMNS, pid.alias("_pid"),
                           F.floor(pos / max_points).alias("_piece"))
    pieces = tagged.groupBy("country", "condition", "_pid", "_piece").agg(
        F.count(F.lit(1)).alias("n_points"), points_json().alias("points"))
    spark = store.sparkSession
    staged = new_work_path(spark, "json-pieces")
    pieces.write.parquet(staged)
    pieces = spark.read.schema(pieces.schema).parquet(staged)
    order = Window.partitionBy("country", "condition").orderBy("_pid", "_piece")
    numbers = pieces.select("country", "condition", "_pid", "_piece",
                            (F.row_number().over(order) - 1).cast("int").alias("chunk"))
    return pieces.join(numbers, ["country", "condition", "_pid", "_piece"]).select(
        "country", "condition", "chunk", "n_points", "points")
