"""From raw documents to training batches.

Documents without a letter go, boilerplate lines are cut, one document
of each group of near copies stays, sources are mixed to their target weights
and what is left is packed into batches with little padding. Each stage
takes (spark, docs, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.language import keep_known_languages
from cartoflow.llm.lines import drop_boilerplate
from cartoflow.llm.mixing import mixed_documents
from cartoflow.llm.near_copies import without_near_copies
from cartoflow.llm.packing import packed_documents
from cartoflow.llm.tables import read_table
from cartoflow.session import new_work_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_known_languages(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut boilerplate lines; ``n_chars`` follows the text, and documents left without any text go."""
    cut = drop_boilerplate(docs)
    removed = F.col(cut.columns[-1])
    kept = cut.where((removed == 0) | (F.trim(F.translate("text", "\n\r\t", "   ")) != ""))
    return kept.withColumn("n_chars", F.when(removed == 0, F.col("n_chars")).otherwise(
        F.length("text").cast("long"))).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("boilerplate lines", without_boilerplate),
    ("near copies", one_of_each),
    ("source mix", mixed),
    ("batches", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
