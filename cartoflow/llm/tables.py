"""Helpers shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartoflow.session import new_work_path, table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x20\x09-\x0D]++"
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and go on from that.

    A lost executor then costs no more than a new read, and the plan starts
    afresh, which matters in loops.
    """
    path = new_work_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` for a new column, with a number behind it if ``docs`` has such a column.

    Columns that a table comes with thus keep their names and values.
    """
    taken, free, n = {c.lower() for c in docs.columns}, name, 1
    while free.lower() in taken:
        n += 1
        free = f"{name}_{n}"
    return free


def aside(docs: DataFrame) -> DataFrame:
    """Whole rows as one column ``doc``, so that columns added for a while clash with none."""
    return docs.select(F.struct("*").alias("doc"))


def spread_out(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """Undo ``aside`` and add columns ``new`` under names that are free in ``docs``."""
    return rows.select(*(F.col("doc")[c].alias(c) for c in docs.columns),
                       *(column.alias(free_name(docs, name)) for name, column in new.items()))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of runs without space, tab or line break; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """Runs without space, tab or line break, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document, from the checksum of its id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def content_key(*columns: Column) -> Column:
    """128-bit key of a row's content; unlike an id it is never null and never clashes."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def running_total(df: DataFrame, group: list[str], cell: Column, order: list[str],
                  amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``cell`` cuts each group into ordered ranges of bounded size. Rows are
    summed inside their range and ranges by their totals, so that a group
    with most of the rows is spread over many tasks.
    """
    cell_name, part = f"{name}_cell", f"{name}_part"
    rows = df.withColumn(cell_name, cell).withColumn(part, amount)
    totals = rows.groupBy(*group, cell_name).agg(F.sum(part).alias("total"))
    before = Window.partitionBy(*group).orderBy(cell_name).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *(F.col(c).alias(f"{name}_{c}_of") for c in group), F.col(cell_name).alias(f"{name}_cell_of"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias(f"{name}_base"))
    inside = Window.partitionBy(*group, cell_name).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(name, F.coalesce(F.sum(part).over(inside), F.lit(0)))
    match = F.col(cell_name) == F.col(f"{name}_cell_of")
    for c in group:
        match &= F.col(c).eqNullSafe(F.col(f"{name}_{c}_of"))
    return rows.join(totals, match).withColumn(name, F.col(name) + F.col(f"{name}_base")).drop(
        cell_name, part, f"{name}_cell_of", f"{name}_base", *(f"{name}_{c}_of" for c in group))
