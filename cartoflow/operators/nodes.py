"""Node-level operators: validity, classification and data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G
from cartoflow.functions import tags as TG


def valid_nodes(nodes: DataFrame) -> DataFrame:
    """Rows with both coordinates and at least one tag; no range check.

    Null tags are dropped too (``size`` of a null list is not positive).
    """
    return nodes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & (F.coalesce(F.size("tags"), F.lit(0)) > 0))


def with_tag_values(nodes: DataFrame, name: str = "tag_values") -> DataFrame:
    """Add the node's tag values as a list of strings, keys ignored."""
    return nodes.withColumn(name, TG.tag_values(F.col("tags")))


def classify(nodes: DataFrame, vocab: Sequence[str] = TG.DEFAULT_CATEGORIES,
             name: str = "condition") -> DataFrame:
    """Rows that have a category, with it in ``name``.

    The category is the first tag value, in tag order, that is exactly a
    category word; rows without one are dropped.
    """
    cat = TG.first_category(TG.tag_values(F.col("tags")), vocab)
    return nodes.withColumn(name, cat).where(F.col(name).isNotNull())


def multi_category_nodes(nodes: DataFrame,
                         vocab: Sequence[str] = TG.DEFAULT_CATEGORIES) -> DataFrame:
    """Rows carrying two or more different category words.

    ``categories`` lists them in order of first occurrence; ``condition`` is
    the first, the one the classifier keeps.
    """
    words = TG.category_words(TG.tag_values(F.col("tags")), vocab)
    return (nodes.select("id", words.alias("categories"))
            .where(F.size("categories") >= 2)
            .select("id", "categories", F.element_at("categories", 1).alias("condition")))


def category_near_misses(nodes: DataFrame,
                         vocab: Sequence[str] = TG.DEFAULT_CATEGORIES) -> DataFrame:
    """Raw tag values that miss a category only by case, padding or compounding.

    One row per distinct raw value with the word it nearly is and the number
    of tags carrying exactly that value. Values are counted map-side before
    the shuffle, so a hot value costs one row per partition.
    """
    words = F.array(*[F.lit(v) for v in vocab]).cast("array<string>")
    values = nodes.select(F.explode(TG.tag_values(F.col("tags"))).alias("value")).where(
        F.col("value").isNotNull())
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_tags"))
    whole = F.lower(F.trim(F.col("value")))
    items = F.transform(F.split(F.col("value"), ";"), lambda s: F.lower(F.trim(s)))
    first_item = F.try_element_at(F.filter(items, lambda s: F.array_contains(words, s)), F.lit(1))
    normalized = F.when(F.array_contains(words, whole), whole).otherwise(first_item)
    return (counted.where(~F.array_contains(words, F.col("value")))
            .select("value", normalized.alias("normalized"), "n_tags")
            .where(F.col("normalized").isNotNull()))


def latest_versions(nodes: DataFrame) -> DataFrame:
    """One row per id: the row with the highest version.

    Implemented as a max over a struct, which aggregates map-side, so a
    node with many copies never gathers them in one task.
    """
    cols = [c for c in nodes.columns if c not in ("id",)]
    best = F.max(F.struct(F.col("version").alias("_v"), *[F.col(c) for c in cols]))
    return (nodes.groupBy("id").agg(best.alias("_b"))
            .select("id", *[F.col("_b")[c].alias(c) for c in cols]))


COORD_REASONS = ("null_coordinate", "non_finite_coordinate", "out_of_range_coordinate")


def coordinate_defect(lat, lon):
    """The first coordinate defect of a row, or null for a usable point."""
    finite = G.is_finite(lat) & G.is_finite(lon)
    return (F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
            .when(~finite, F.lit("non_finite_coordinate"))
            .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range_coordinate")))


def split_quarantine(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)``: rows with usable coordinates and the rest.

    Quarantined rows carry ``reason``. Together the two hold every input
    row exactly once.
    """
    reason = coordinate_defect(F.col("latitude"), F.col("longitude"))
    tagged = nodes.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return kept, bad


def validation_report(nodes: DataFrame) -> DataFrame:
    """Rows per defect, always one row for each of the nine defects.

    Defects that a row shows by itself are summed without moving rows. Only
    ``id`` and ``version`` are shuffled: duplicate rows are counted per
    identical (id, version) group, since rows equal in both are copies, and
    stale versions against the highest version of the id.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    finite_both = G.is_finite(lat) & G.is_finite(lon)
    by_row = {
        "null_latitude": lat.isNull(),
        "null_longitude": lon.isNull(),
        "null_tags": F.col("tags").isNull(),
        "empty_tags": F.size("tags") == 0,
        "non_finite_coordinate": (lat.isNotNull() & ~G.is_finite(lat)) | (lon.isNotNull() & ~G.is_finite(lon)),
        "out_of_range_coordinate": finite_both & ((F.abs(lat) > 90) | (F.abs(lon) > 180)),
        "null_tag_value": F.exists("tags", lambda t: t["value"].isNull()),
    }
    own = nodes.agg(*[F.count_if(test).alias(d) for d, test in by_row.items()])
    # One exchange on id serves both groupings (per version, then per id).
    per_version = nodes.select("id", "version").repartition("id").groupBy("id", "version").agg(
        F.count(F.lit(1)).alias("copies"))
    per_id = per_version.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("version", "copies")).alias("top"))
    repeated = per_id.agg(F.sum(F.col("rows") - F.col("versions")).alias("duplicate_row"),
                          F.sum(F.col("rows") - F.col("top.copies")).alias("stale_version"))

    def as_rows(totals: DataFrame) -> DataFrame:
        stack = ", ".join(f"'{d}', cast(coalesce({d}, 0) as bigint)" for d in totals.columns)
        return totals.selectExpr(f"stack({len(totals.columns)}, {stack}) as (defect, n_rows)")

    return as_rows(own).unionByName(as_rows(repeated))
