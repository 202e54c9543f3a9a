"""Link embeddings that point nearly the same way."""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.graph import components
from cartoflow.llm.packets import bucket_count
from cartoflow.llm.tables import read_table, saved
from cartoflow.llm.vectors import matrix, units, usable_vectors

#: Smallest cosine of linked vectors.
COSINE = 0.98
#: Share of the pairs at COSINE that may meet in no hash table; nearer pairs are missed less often.
MISSED = 1e-5
#: Vectors of one label in a bucket, about.
BUCKET = 16
#: Vectors of a bucket that are compared at once; larger buckets are cut up.
CELL = 1024


def tables_and_bits(rows: int) -> tuple[int, int]:
    """Hash tables, and sign bits in each, for labels with up to so many vectors.

    Bits grow with the logarithm of the rows, so buckets stay small; the
    tables make up for the pairs that more bits part.
    """
    bits = min(max(ceil(log2(max(rows, 1) / BUCKET)), 4), 60)
    together = (1 - acos(COSINE) / pi) ** bits
    return ceil(log(MISSED) / log(1 - together)), bits


def signatures(rows: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, on which sides of ``bits`` random planes it lies."""
    planes = np.random.default_rng(11).standard_normal((rows.shape[1], tables * bits))
    sides = (rows @ planes > 0).reshape(len(rows), tables, bits)
    return sides @ (1 << np.arange(bits))


def _linked(rows: np.ndarray, marks: np.ndarray, part: np.ndarray, across: bool, table: int) -> np.ndarray:
    """Which vectors of a cell are linked, without pairs that an earlier table has shown."""
    near = rows @ rows.T >= COSINE
    np.fill_diagonal(near, False)
    if across:
        near &= part[:, None] != part
    for earlier in range(table):
        near &= marks[:, earlier, None] != marks[:, earlier]
    return near


def _roots(near: np.ndarray) -> np.ndarray:
    """For each vector, the first one that links lead to."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        new = np.array([i]) if root[i] < 0 else np.empty(0, int)
        while len(new):
            root[new] = i
            new = np.flatnonzero(near[new].any(axis=0) & (root < 0))
    return root


def near_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """Links between vectors of one label: (vec_id, n_links, component_id, kept), one row per input row.

    Vectors meet when they lie on the same sides of all planes of a table;
    their cosine is then taken in double precision. A pair that meets in
    several tables counts in the first; one at COSINE in 1 / MISSED meets in none. Equal vectors are one node with a
    weight, and buckets of more than CELL vectors are compared cell by cell.
    Vectors with a null label, and null, zero or non-finite ones, have no links.
    """
    ids = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                      F.xxhash64(F.col(label), F.col(vector)).alias("key"))
    good = usable_vectors(ids.where("label is not null"), "vector")
    nodes = saved(good.groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                          F.count("*").alias("weight"), F.min("vec_id").alias("smallest")))

    most = nodes.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    tables, bits = tables_and_bits(most)

    def sign(vectors: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in vectors])
        out = np.zeros((len(vectors), tables), np.int64)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            out[same] = signatures(matrix(vectors.take(pa.array(same))), tables, bits)
        return pa.array(out.tolist(), pa.list_(pa.int64()))

    marked = saved(nodes.withColumn("marks", F.arrow_udf(sign, "array<long>")("vector")))
    placed = marked.select("key", "weight", "vector", "marks", F.posexplode("marks").alias("table", "mark"), F.xxhash64(
        "label", F.size("vector")).alias("kind")).withColumn("bucket", F.xxhash64("kind", "table", "mark"))
    parts = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / CELL).alias("parts"))
    shards = bucket_count(rows.sparkSession)
    cells = placed.join(parts, "bucket").withColumn("own", F.pmod(F.xxhash64("key"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "key", "weight", "vector", "marks", "table", (F.col("own") > F.col("other")).cast("int").alias("part"),
        (F.col("own") != F.col("other")).alias("across"),
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cell = table.column("cell").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
        keys, weights, part, across, numbers = (table.column(c).to_numpy() for c in ("key", "weight", "part", "across", "table"))
        marks = np.array(table.column("marks").to_pylist(), dtype=np.int64)
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                near = _linked(units(matrix(table.column("vector").slice(a, b - a))), marks[a:b], part[a:b], across[a], numbers[a])
                if near.any():
                    some = near.any(axis=1)
                    found.append((keys[a:b][some], (near @ weights[a:b])[some], keys[a:b][_roots(near)][some]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("key", "links", "with"), columns)))

    links = saved(cells.withColumn("shard", F.pmod("cell", F.lit(shards))).groupBy("shard").applyInArrow(
        search, "key long, links long, with long"))
    joined = components(links.select(F.col("key").alias("a"), F.col("with").alias("b")))
    classes = nodes.select("key", "weight", "smallest").join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(
        joined.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = classes.join(lowest, "root").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    out = ids.select("vec_id", F.when(F.col("label").isNotNull(), F.col("key")).alias("key")).join(classes, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings: (vec_id, n_links, component_id, kept)."""
    return near_vectors(read_table(spark, folder, "embeddings"))
