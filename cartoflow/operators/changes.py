"""Change-feed operators: dedup, validation, late rows, merge into nodes.

All per-node choices are maxima over structs (``version`` first), which
Spark aggregates map-side; no node's history is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G
from cartoflow.sources.schemas import NODE_COLUMNS

CHANGE_COLUMNS = ["seq", "action", *NODE_COLUMNS, "received_at"]


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per (id, version): the earliest delivery, then smallest seq."""
    rest = [c for c in CHANGE_COLUMNS if c not in ("id", "version", "received_at", "seq")]
    first = F.min(F.struct("received_at", "seq", *rest))
    return (changes.groupBy("id", "version").agg(first.alias("_f"))
            .select(*[F.col(f"_f.{c}").alias(c) if c not in ("id", "version") else F.col(c)
                      for c in CHANGE_COLUMNS]))


def change_defect(action, version, lat, lon, tags):
    """The first consistency problem of a change row, or null."""
    content = (lat.isNotNull() | lon.isNotNull()
               | (F.coalesce(F.size(tags), F.lit(0)) > 0))
    upsert = action.isin("create", "modify")
    return (F.when(~action.isin("create", "modify", "delete"), "unknown_action")
            .when((action == "create") & (version != 1), "create_not_v1")
            .when((action == "delete") & content, "delete_with_content")
            .when(upsert & (lat.isNull() | lon.isNull()), "missing_coordinate")
            .when(upsert & (~(G.is_finite(lat) & G.is_finite(lon)) | (F.abs(lat) > 90)
                            | (F.abs(lon) > 180)), "bad_coordinate"))


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing, failing)`` change rows; failing rows carry ``reason``."""
    reason = change_defect(F.col("action"), F.col("version"), F.col("latitude"),
                           F.col("longitude"), F.col("tags"))
    tagged = changes.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def late_changes(changes: DataFrame) -> DataFrame:
    """(id, version) rows that arrived after a higher version of the node.

    The window is per node id and holds one row per version, so its size is
    the node's number of versions.
    """
    # One exchange on id serves the per-version grouping and the window.
    arrivals = (changes.select("id", "version", "received_at").repartition("id")
                .groupBy("id", "version").agg(F.min("received_at").alias("arrived_at")))
    w = (Window.partitionBy("id").orderBy(F.unix_micros("arrived_at"))
         .rangeBetween(Window.unboundedPreceding, -1))
    prior = arrivals.withColumn(
        "_best", F.max(F.struct(F.col("version"), F.col("arrived_at"))).over(w))
    late = prior.where(F.col("_best").isNotNull() & (F.col("_best.version") > F.col("version")))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(F.col("_best.arrived_at")))
                  / 1_000_000).cast("long")
    return late.select("id", "version", "arrived_at",
                       F.col("_best.version").alias("newer_version"), lag.alias("lag_seconds"))


def newest_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, _b``: the row that counts for each node, deleted nodes included.

    The highest version wins; at equal versions a change beats the snapshot
    and the earliest-received change beats later ones, so the order of
    arrival never matters. Both inputs may be streams.
    """
    payload = [c for c in NODE_COLUMNS if c not in ("id", "version")]
    snap = snapshot.select(
        "id", "version", F.lit(0).alias("_is_change"), F.lit(0).cast("long").alias("_neg_rx"),
        F.lit("snapshot").alias("action"), *payload)
    chg = changes.select(
        "id", "version", F.lit(1).alias("_is_change"),
        (-F.unix_micros("received_at")).alias("_neg_rx"), "action", *payload)
    best = F.max(F.struct("version", "_is_change", "_neg_rx", "action", *payload))
    return snap.unionByName(chg).groupBy("id").agg(best.alias("_b"))


def remaining_nodes(newest: DataFrame) -> DataFrame:
    """Node rows of ``newest_versions`` without the deleted nodes."""
    return newest.where(F.col("_b.action") != "delete").select(
        *[F.col("id") if c == "id" else F.col(f"_b.{c}").alias(c) for c in NODE_COLUMNS])


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the node snapshot; deleted nodes are removed."""
    return remaining_nodes(newest_versions(snapshot, changes))
