"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.llm.tables import saved

#: Steps towards the root that a node takes in each round.
JUMPS = 2


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b): (node, root), root being its smallest node.

    Each round points every node to its smallest neighbour, follows the
    pointers for up to 2 ** JUMPS steps and replaces the nodes of all links
    by where they point. At least half of the linked nodes vanish when the
    pointers are followed to the end, so few rounds are needed. Rounds are
    written to the shared work folder; no links reach the driver.
    """
    left = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while left.take(1):
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
        for _ in range(JUMPS):
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            step = saved(step.join(onward, "root").select("node", F.col("next").alias("root")))
        if found is None:
            found = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = saved(found.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        left = saved(left.join(a, "a").join(b, "b").where("a_root <> b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct())
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    return found
