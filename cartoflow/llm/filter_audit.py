"""Show how quality filters of documents interact, whatever the order they are applied in."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.tables import read_table, words_of
from cartoflow.llm.text_tries import flag_repeated_texts

#: Documents have at least MIN_WORDS words, DISTINCT percent of them distinct, and at most CAPITALS percent capitals.
MIN_WORDS, DISTINCT, CAPITALS = 100, 80, 10
SYMBOLS = "[#$%&*|]"


def text_rules(text: Column, words: Column) -> dict[str, Column]:
    """Failure of each filter that looks at one text alone: short, repetitive, loud, and with symbols."""
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < DISTINCT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > CAPITALS * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


#: The filter that removes texts of documents with a smaller id.
REPEATED = "E"


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the letters of all filters that each document (doc_id, part, text) fails.

    Null texts are empty. Every row of the table counts, rows that repeat an id too.
    """
    rows = docs.select("doc_id", "part", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    rules = text_rules(F.col("text"), F.col("words"))
    rows = rows.select("doc_id", "part", "text", F.concat(*(F.when(rule, letter).otherwise("") for letter, rule in rules.items())).alias("failed"))
    return flag_repeated_texts(rows).select("doc_id", "part", F.concat("failed", F.when(F.col("repeated"), REPEATED).otherwise("")).alias("failed"))


def interactions(rows: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each place of every order of ``filters``.

    ``rows`` has (part, failed, good, toxic) for each document. Gives (part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley), one row for each part, order and step. Documents
    are first counted by the set of filters that they fail, so the orders cost the same at every size.
    """
    sets = rows.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumn("fails", F.expr("contains(failed, substring(filter_order, step, 1))")).withColumn(
        "before", F.expr("length(translate(left(filter_order, step - 1), failed, '')) < step - 1"))
    removed = F.col("fails") & ~F.col("before")
    # Of all orders, a document's failed filters each come first in an equal share.
    share = F.when(F.col("fails"), F.col("n") * F.expr(f"{factorial(len(filters))} div length(failed)"))

    def total(condition: Column, count: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails") & ~F.col("before")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fails") & F.col("before")).alias("redundant"),
        total(F.col("fails") & (F.length("failed") == 1)).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"), total(removed, F.col("toxic")).alias("toxic_lost"),
        F.coalesce(F.sum(share), F.lit(0)).cast("long").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``interactions`` of all five filters over ``docs`` (doc_id, text and ``part``), a null part being ''.

    ``labels`` (doc_id, quality, toxic) tells which lost documents were good
    or toxic; a document with several labels has all of them.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(failed_filters(rows).join(known, "doc_id", "left"), "ABCD" + REPEATED)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions of the filters over all documents, by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
