"""How the change feed alters the points of interest.

Only nodes named in the change feed can change, so both sides are limited
to those ids (a semi-join) before classification and the spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.operators import changes as CH
from cartoflow.operators import nodes as N
from cartoflow.operators import spatial as SP


def poi_state(nodes: DataFrame, index: SP.RegionIndex) -> DataFrame:
    """``id, country, condition, latitude, longitude`` of nodes that are POIs."""
    classified = N.classify(N.valid_nodes(nodes.select("id", "latitude", "longitude", "tags")))
    return SP.assign_region(classified.select("id", "latitude", "longitude", "condition"),
                            index).select("id", "country", "condition", "latitude", "longitude")


def poi_change_feed(snapshot: DataFrame, changes: DataFrame, index: SP.RegionIndex) -> DataFrame:
    """One row per node whose POI state the change feed alters.

    ``change`` is added, removed, or else the first of recategorized,
    reassigned and moved.
    """
    touched = changes.select("id").distinct()
    snap = snapshot.join(touched, "id", "left_semi")
    before = poi_state(N.latest_versions(snap), index).alias("o")
    after = poi_state(CH.apply_changes(snap, changes.join(touched, "id", "left_semi")),
                      index).alias("n")
    j = before.join(after, "id", "full_outer")
    o_none = F.col("o.country").isNull()
    n_none = F.col("n.country").isNull()
    change = (F.when(o_none, "added").when(n_none, "removed")
              .when(~F.col("o.condition").eqNullSafe(F.col("n.condition")), "recategorized")
              .when(~F.col("o.country").eqNullSafe(F.col("n.country")), "reassigned")
              .when(~(F.col("o.latitude").eqNullSafe(F.col("n.latitude"))
                      & F.col("o.longitude").eqNullSafe(F.col("n.longitude"))), "moved"))
    return j.select(
        "id", change.alias("change"),
        F.col("o.country").alias("old_country"), F.col("o.condition").alias("old_condition"),
        F.col("n.country").alias("new_country"), F.col("n.condition").alias("new_condition"),
        F.col("n.latitude").alias("new_latitude"), F.col("n.longitude").alias("new_longitude"),
    ).where(F.col("change").isNotNull())
