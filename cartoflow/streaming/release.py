"""Rebuild the point store once for each complete node snapshot that lands.

A snapshot is complete when its writer drops a marker file into the
landing folder's ``_ready`` directory; the marker's single line is the
snapshot's location. Markers are read as a text file stream, so the
checkpoint remembers which snapshots were processed across restarts, and a
snapshot still being written (no marker yet) is never read. Each marker
triggers one full rebuild that overwrites the store as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.plans import pipeline as PL

READY_DIR = "_ready"


def mark_ready(spark: SparkSession, landing: str, snapshot_path: str, name: str) -> str:
    """Publish a complete snapshot by writing its marker."""
    marker = f"{landing}/{READY_DIR}/{name}"
    spark.createDataFrame([(snapshot_path,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(marker)
    return marker


def release_refresh(spark: SparkSession, landing: str, shapes_path: str,
                    country_info_path: str, store_root: str, checkpoint: str,
                    config: PL.JobConfig = PL.JobConfig()) -> list[str]:
    """Process every new snapshot marker; returns the snapshots rebuilt.

    Markers within one micro-batch are handled in the order in which they
    were written, so the store ends up built from the newest snapshot.
    """
    rebuilt: list[str] = []
    markers = (spark.readStream.schema("value string")
               .option("recursiveFileLookup", "true").text(f"{landing}/{READY_DIR}")
               .select("value", F.col("_metadata.file_modification_time").alias("ready_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ready = batch.groupBy(F.trim("value").alias("path")).agg(F.max("ready_at").alias("ready_at"))
        for path in [r["path"] for r in ready.orderBy("ready_at", "path").collect()]:
            PL.build_poi_store(spark, path, shapes_path, country_info_path, store_root, config)
            rebuilt.append(path)

    q = (markers.where(F.length(F.trim("value")) > 0).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return rebuilt
