"""The batch job: nodes and boundaries in, a partitioned point store out.

One lazy plan: scan -> valid nodes -> classify -> assign a region -> store.
Classification runs before the spatial join because it is cheap and drops
most rows (most nodes carry no category), and both steps commute. The
region side is built once from the small boundary tables and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.functions.tags import DEFAULT_CATEGORIES
from cartoflow.operators import nodes as N
from cartoflow.operators import regions as R
from cartoflow.operators import spatial as SP
from cartoflow.plans import store as ST
from cartoflow.sources import readers as RD


@dataclass(frozen=True)
class JobConfig:
    """Parameters of the batch job.

    ``method`` and ``rings`` choose the containment rule: the default is the
    even-odd crossing rule with holes subtracted; ``angle_sum`` with
    ``legacy`` rings reproduces stores built with flattened rings.
    ``band_deg`` and ``cell_deg`` size the spatial index (latitude band
    height; optional longitude cell width for very many small regions).
    """

    countries: Sequence[str] = R.DEFAULT_COUNTRIES
    categories: Sequence[str] = DEFAULT_CATEGORIES
    method: str = "crossing"
    rings: str = "holes"
    band_deg: float | None = None
    cell_deg: float | None = None


def region_index(shapes: DataFrame, country_info: DataFrame,
                 config: JobConfig = JobConfig()) -> SP.RegionIndex:
    """The region index of the configured countries, rule and ring rules."""
    regions = R.build_regions(shapes, country_info, config.countries,
                              keep_raw=config.rings == "legacy")
    return SP.build_index(regions, config.method, config.rings, config.band_deg,
                          cell_deg=config.cell_deg)


def poi_rows(nodes: DataFrame, index: SP.RegionIndex,
             categories: Sequence[str] = DEFAULT_CATEGORIES,
             keep_id: bool = False, scanned: bool = False) -> DataFrame:
    """Store rows ``latitude, longitude, country, condition`` of a node table.

    Valid nodes with a category and a containing region; the highest
    priority region wins; repeated rows stay repeated. ``keep_id`` adds the
    node ``id`` in front, for state that is maintained per node. ``scanned``
    says ``nodes`` comes straight from a scan, so the classified rows may be
    spread over all cores before the ring tests (see ``spatial.spread``).
    """
    cols = (["id"] if keep_id else []) + ["latitude", "longitude", "tags"]
    classified = N.classify(N.valid_nodes(nodes.select(*cols)), categories).drop("tags")
    if scanned:
        classified = SP.spread(classified)
    assigned = SP.assign_region(classified, index)
    return assigned.select(*(["id"] if keep_id else []), *ST.STORE_COLUMNS)


def build_poi_store(spark: SparkSession, nodes_path: str, shapes_path: str,
                    country_info_path: str, out_path: str,
                    config: JobConfig = JobConfig(), shapes_format: str = "parquet",
                    country_info_format: str = "parquet") -> DataFrame:
    """Run the whole batch job and return the store as written.

    Reads every input with a declared schema (node tags may be strings or
    binary), writes the store partitioned by country and condition, replacing
    everything under ``out_path``, and returns the store read back.
    """
    nodes = RD.read_nodes(spark, nodes_path, ("latitude", "longitude", "tags"))
    shapes = RD.read_shapes(spark, shapes_path, shapes_format)
    info = RD.read_country_info(spark, country_info_path, country_info_format)
    index = region_index(shapes, info, config)
    ST.write_store(poi_rows(nodes, index, config.categories, scanned=True), out_path)
    index.release()
    return RD.read_store(spark, out_path)
