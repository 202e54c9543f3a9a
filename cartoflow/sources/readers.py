"""Readers for the node, boundary, country and request tables.

Each reader declares the schema it reads, so a scan never infers types and
reads only the columns asked for: Parquet column pruning keeps the other
columns on disk. Tag keys and values are declared as strings; Parquet files
that store them as raw bytes are read through the same schema and come back
as strings of the same UTF-8 bytes. Invalid byte sequences never fail the
read and never equal a category word, because comparison is byte-wise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.sources import schemas as S

NODE_SCAN_COLUMNS = ("id", "latitude", "longitude", "tags")


def read_nodes(spark: SparkSession, path: str,
               columns: Sequence[str] = NODE_SCAN_COLUMNS) -> DataFrame:
    """Scan a node table (string or binary tags) with a declared schema."""
    return spark.read.schema(S.subset(S.NODES, columns)).parquet(path)


def read_extract_nodes(spark: SparkSession, path: str,
                       columns: Sequence[str] = ("extract", "id", "latitude",
                                                 "longitude", "tags")) -> DataFrame:
    """Scan national extracts; binary tags arrive as UTF-8 strings."""
    return spark.read.schema(S.subset(S.EXTRACT_NODES, columns)).parquet(path)


def read_node_changes(spark: SparkSession, path: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Scan the node change feed."""
    schema = S.NODE_CHANGES if columns is None else S.subset(S.NODE_CHANGES, columns)
    return spark.read.schema(schema).parquet(path)


def read_shapes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Boundary id and GeoJSON text, declared as long and string.

    ``fmt="tsv"`` reads the tab-separated boundary file with a header line;
    the geometry text is never parsed or inferred at this point.
    """
    if fmt == "parquet":
        return spark.read.schema(S.SHAPES).parquet(path)
    if fmt == "tsv":
        raw = (spark.read.option("sep", "\t").option("header", True)
               .option("quote", "").option("mode", "PERMISSIVE")
               .schema("geonameid string, geojson string").csv(path))
        return raw.select(F.col("geonameid").cast("long").alias("geonameid"), "geojson")
    raise ValueError(f"unsupported boundary format: {fmt}")


def read_country_info(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Boundary id and country name, bound by column name, not position."""
    if fmt == "parquet":
        return spark.read.schema(S.COUNTRY_INFO).parquet(path)
    if fmt == "tsv":
        raw = (spark.read.option("sep", "\t").option("header", True)
               .option("quote", "").csv(path))
        by_lower = {c.lower(): c for c in raw.columns}
        return raw.select(F.col(by_lower["geonameid"]).cast("long").alias("geonameid"),
                          F.col(by_lower["country"]).cast("string").alias("country"))
    raise ValueError(f"unsupported country table format: {fmt}")


def read_selection_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan the selection request log with a declared schema."""
    return spark.read.schema(S.SELECTION_REQUESTS).parquet(path)


def read_nearby_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan the near-me request log with a declared schema."""
    return spark.read.schema(S.NEARBY_REQUESTS).parquet(path)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a point store back with an explicit schema.

    Partition values are taken as strings whatever they look like, so names
    such as ``1`` or ``true`` survive, and an empty store reads as no rows.
    """
    return spark.read.schema(S.POI_STORE).option("basePath", root).parquet(root)
