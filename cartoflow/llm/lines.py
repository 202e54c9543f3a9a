"""Remove lines that repeat across many sites."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.tables import aside, content_key, read_table, saved, spread_out

#: A line on so many distinct sites is boilerplate.
MIN_SITES = 10
#: Each line's sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 8


def _lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    """Every line of every text; ``line`` is null for a blank one."""
    return docs.select(
        content_key(F.col(text)).alias("key"), F.col(site).cast("string").alias("site"),
        F.posexplode(F.split(F.col(text), "\n")).alias("pos", "value"),
    ).select("key", "site", "pos", F.btrim("value", F.lit(" \t\r")).alias("value")).select(
        "key", "site", "pos", F.when(F.col("value") != "", F.xxhash64("value")).alias("line"))


def boilerplate(docs: DataFrame, text: str = "text", site: str = "source",
                min_sites: int = MIN_SITES) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites: (line, keeper).

    Each line's sites are counted by a HyperLogLog sketch, merged in the
    aggregation. Lines whose estimate lies within four standard errors of the
    threshold are counted again exactly. ``keeper`` is the text that may keep
    the line: the one with the smallest content key. A null site counts as none.
    """
    lines = _lines(docs, text, site).where("line is not null")
    spread = saved(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("key").alias("keeper"),
        F.count("*").alias("n")).where(F.col("n") >= min_sites))
    error = 4 * 1.04 / sqrt(2 ** SKETCH_BITS)
    near = F.col("sites").between(min_sites * (1 - error), min_sites * (1 + error))
    exact = lines.join(spread.where(near).select("line"), "line", "left_semi").groupBy("line").agg(
        F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    return spread.where(~near & (F.col("sites") >= min_sites)).select("line", "keeper").unionByName(
        spread.where(near).join(exact, "line", "left_semi").select("line", "keeper"))


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source",
                     min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_removed``, their number.

    One text keeps each such line, so nothing leaves the collection
    altogether; equal texts are treated alike. Lines are compared without
    surrounding blanks, and blank lines always stay. A null text stays null.
    If ``docs`` has a column ``n_removed``, the new one is ``n_removed_2``.
    """
    found = saved(boilerplate(docs, text, site, min_sites))
    flags = _lines(docs, text, site).join(found, "line", "left").groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("pos", F.coalesce(F.col("keeper") != F.col("key"), F.lit(False)).alias(
            "cut")))).alias("cuts")).where(F.exists("cuts", lambda c: c["cut"])).select(
        F.col("key").alias("cut_key"), F.transform("cuts", lambda c: c["cut"]).alias("cuts"))
    whole = F.col("doc")[text]
    left = F.array_join(F.filter(F.split(whole, "\n"), lambda _, i: ~F.get("cuts", i)), "\n")
    rows = aside(docs).join(flags, content_key(whole) == F.col("cut_key"), "left").withColumn(
        "doc", F.col("doc").withField(text, F.when(F.col("cuts").isNull(), whole).otherwise(left)))
    return spread_out(rows, docs, n_removed=F.coalesce(F.size(F.filter("cuts", lambda c: c)), F.lit(0)))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines: (doc_id, n_removed, text)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "n_removed", "text")
