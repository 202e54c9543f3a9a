"""Give stored points the nearest settlement of their country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflow.operators import nodes as N
from cartoflow.operators import spatial as SP
from cartoflow.operators.nearby import nearest_pois

# Values of the tag ``place`` that mark a settlement.
SETTLEMENTS = ("city", "town", "village", "hamlet")


def _first_tag(key: str) -> Column:
    return F.try_element_at(F.filter("tags", lambda t: t["key"] == key), F.lit(1))["value"]


def settlements(nodes: DataFrame, index: SP.RegionIndex, kinds: Sequence[str] = SETTLEMENTS) -> DataFrame:
    """``city_id, city, latitude, longitude, country`` of nodes whose latest version is a settlement.

    ``city`` is the first ``name`` tag, null without one. Tags are reduced to
    what is needed before versions are compared, so they are not shuffled.
    """
    is_place = F.exists("tags", lambda t: (t["key"] == "place") & t["value"].isin(*kinds))
    slim = nodes.select("id", "version", "latitude", "longitude", F.coalesce(is_place, F.lit(False)).alias("_place"),
                        F.when(is_place, _first_tag("name")).alias("city"))
    latest = N.latest_versions(slim).where("_place and latitude is not null and longitude is not null")
    return SP.assign_region(latest, index).select(F.col("id").alias("city_id"), "city", "latitude", "longitude", "country")


def with_nearest_city(store: DataFrame, places: DataFrame) -> DataFrame:
    """Store rows with ``city_id, city, distance_m`` of the nearest settlement of their country.

    However far it is; of settlements at one position the smallest id counts.
    All three are null in a country without settlements. Each distinct
    position is searched once, through the grid of the near-me search, which
    reads the settlements several times; they are checkpointed for it.
    """
    spot = ["country", "latitude", "longitude"]
    at = places.groupBy(*spot).agg(F.min(F.struct("city_id", "city")).alias("_city")).checkpoint()
    asked = store.select(*spot).distinct().select(
        F.struct(*spot).alias("request_id"), "latitude", "longitude", F.col("country").alias("category"))
    found = nearest_pois(asked, at.select(*spot, F.col("country").alias("condition")), k=1)
    nearest = found.select("request_id", *spot, "distance_m").join(at, spot).select(
        *(F.col(f"request_id.{c}").alias(c) for c in spot), F.col("_city.city_id").alias("city_id"),
        F.col("_city.city").alias("city"), "distance_m")
    return store.join(nearest, spot, "left").select(
        "latitude", "longitude", "country", "condition", "city_id", "city", "distance_m")
