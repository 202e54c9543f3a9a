"""Ready-made jobs over a folder of tables.

Each job takes a session and a folder holding ``<table>.parquet`` files
(``osm_nodes``, ``extract_nodes``, ``shapes``, ``country_info``,
``node_changes``, ``selection_requests``, ``nearby_requests``) and returns a
DataFrame. Jobs that produce files (the point store, exports, quarantine
tables) write them under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G
from cartoflow.functions import tags as TG
from cartoflow.operators import analysis as AN
from cartoflow.operators import borders as BO
from cartoflow.operators import changes as CH
from cartoflow.operators import cities as CT
from cartoflow.operators import feed as FD
from cartoflow.operators import grid as GR
from cartoflow.operators import history as HI
from cartoflow.operators import nearby as NB
from cartoflow.operators import nodes as N
from cartoflow.operators import regions as R
from cartoflow.operators import requests as RQ
from cartoflow.operators import spatial as SP
from cartoflow.operators import summary as SU
from cartoflow.operators import tiles as TI
from cartoflow.plans import pipeline as PL
from cartoflow.plans import refresh as RF
from cartoflow.plans import store as ST
from cartoflow.session import ensure_checkpoint_dir, new_work_path, table_path
from cartoflow.sources import readers as RD
from cartoflow.streaming import changes as SC
from cartoflow.streaming import selections as SS

# Countries and categories used by the lookup examples.
LOOKUP_EXAMPLES = (("germany", "pub"), ("bosnia and herzegovina", "cafe"))
# National extracts used by the inside / outside examples.
EXTRACT_EXAMPLE = "slovenia"
# A caller-given vocabulary for the custom classification example.
CUSTOM_VOCAB = ("school", "bench", "cafe", "guest_house")
# Names for the allow-list example: one listed country, one wrong case, one
# country without a boundary.
ALLOWLIST_EXAMPLE = ("san marino", "Italy", "kosovo")


# ------------------------------------------------------------------ inputs

def _nodes(spark, d, columns=RD.NODE_SCAN_COLUMNS):
    return RD.read_nodes(spark, table_path(d, "osm_nodes"), columns)


def _all_nodes(spark, d):
    return RD.read_nodes(spark, table_path(d, "osm_nodes"), tuple(N_COLUMNS))


N_COLUMNS = ("id", "version", "timestamp", "changeset", "uid", "user_sid", "tags",
             "latitude", "longitude")


def _shapes(spark, d):
    return RD.read_shapes(spark, table_path(d, "shapes"))


def _info(spark, d):
    return RD.read_country_info(spark, table_path(d, "country_info"))


def _regions(spark, d, keep_raw=False):
    return R.build_regions(_shapes(spark, d), _info(spark, d), keep_raw=keep_raw)


def _extracts(spark, d):
    return RD.read_extract_nodes(spark, table_path(d, "extract_nodes"))


def _finite(df):
    return df.where(G.is_finite(F.col("latitude")) & G.is_finite(F.col("longitude")))


def _pois(spark, d):
    """Classified valid node rows, spread over the cores for ring tests."""
    return SP.spread(N.classify(N.valid_nodes(_nodes(spark, d))).select(
        "id", "latitude", "longitude", "condition"))


# Tables that a store is built from.
STORE_TABLES = ("osm_nodes", "shapes", "country_info")
_INDEX_CACHE: dict = {}
_STORE_CACHE: dict = {}
_LOCK = threading.Lock()


def _session_key(spark):
    return (spark.sparkContext.applicationId, id(spark))


def _version(spark, d, *tables):
    """Number, size and latest change of the files of each table."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(d, t)).select(F.lit(t).alias("t"), "length", "modificationTime") for t in tables]
    return tuple(sorted(map(tuple, reduce(DataFrame.unionByName, files).groupBy("t").agg(
        F.count(F.lit(1)), F.sum("length"), F.unix_micros(F.max("modificationTime"))).collect())))


def _index(spark, d, method="crossing", rings="holes") -> SP.RegionIndex:
    """The region index of a folder, built once per session, method and state of its tables."""
    key = (_session_key(spark), d, method, rings)
    version = _version(spark, d, "shapes", "country_info")
    with _LOCK:
        known, index = _INDEX_CACHE.get(key, (None, None))
        if known != version:
            if index:
                index.release()
            index = SP.build_index(_regions(spark, d, rings == "legacy"), method, rings)
            _INDEX_CACHE[key] = (version, index)
        return index


def _store_root(spark, d, rings="holes") -> str:
    """Location of the point store built from a folder, built on first use or when a table changed.

    The store is the job's materialised view: later lookups and summaries
    in the same session read it instead of recomputing the spatial join.
    """
    key = (_session_key(spark), d, rings)
    version = _version(spark, d, *STORE_TABLES)
    with _LOCK:
        known, out = _STORE_CACHE.get(key, (None, None))
        if known != version:
            out = new_work_path(spark, "poi-store")
            config = PL.JobConfig(method="crossing" if rings == "holes" else "angle_sum",
                                  rings=rings)
            PL.build_poi_store(spark, table_path(d, "osm_nodes"), table_path(d, "shapes"),
                               table_path(d, "country_info"), out, config)
            _STORE_CACHE[key] = (version, out)
        return out


def _store(spark, d, rings="holes"):
    return RD.read_store(spark, _store_root(spark, d, rings))


# ------------------------------------------------------------------ scans

def nodes_scan(spark: SparkSession, d: str) -> DataFrame:
    """Nodes read with a declared schema, only the four columns the job uses."""
    return _nodes(spark, d)


def extract_nodes_scan(spark: SparkSession, d: str) -> DataFrame:
    """National extracts with binary tags decoded into the string-tag shape."""
    return _extracts(spark, d)


def shapes_scan(spark: SparkSession, d: str) -> DataFrame:
    """Boundary id and unchanged geometry text."""
    return _shapes(spark, d)


def country_info_scan(spark: SparkSession, d: str) -> DataFrame:
    """Boundary id and country name, bound by column name."""
    return _info(spark, d)


def nodes_valid(spark: SparkSession, d: str) -> DataFrame:
    """Nodes with both coordinates and at least one tag."""
    return N.valid_nodes(_all_nodes(spark, d))


# ------------------------------------------------------------------ boundaries

def boundaries_parse(spark: SparkSession, d: str) -> DataFrame:
    """Geometry type and part / ring / vertex coordinates of every boundary."""
    return R.parse_boundaries(_shapes(spark, d))


def boundaries_rings(spark: SparkSession, d: str) -> DataFrame:
    """One row per closed ring of every boundary, shell first in each part."""
    return R.boundary_rings(R.parse_boundaries(_shapes(spark, d)))


def boundaries_rings_legacy(spark: SparkSession, d: str) -> DataFrame:
    """Boundaries flattened into plain polygons under the legacy ring rules."""
    return R.boundary_rings_legacy(R.parse_boundaries(_shapes(spark, d)))


def ring_bboxes(spark: SparkSession, d: str) -> DataFrame:
    """Bounding box of every boundary ring, for cheap candidate filtering."""
    return R.ring_bboxes(R.boundary_rings(R.parse_boundaries(_shapes(spark, d))))


def regions_table(spark: SparkSession, d: str) -> DataFrame:
    """The named, allow-listed region table the spatial join runs on."""
    return _regions(spark, d)


def regions_allowlist(spark: SparkSession, d: str) -> DataFrame:
    """Named boundaries kept by the default allow-list."""
    return R.regions_allowlist(_shapes(spark, d), _info(spark, d))


def regions_allowlist_example(spark: SparkSession, d: str) -> DataFrame:
    """Allow-list matching is exact: only 'san marino' survives the example."""
    return R.regions_allowlist(_shapes(spark, d), _info(spark, d), ALLOWLIST_EXAMPLE)


def boundary_validation(spark: SparkSession, d: str) -> DataFrame:
    """Boundaries whose text or rings are defective, with every problem found."""
    return R.boundary_validation(_shapes(spark, d), _info(spark, d))


def unmatched_boundaries(spark: SparkSession, d: str) -> DataFrame:
    """Boundary ids and country rows that the id join loses on either side."""
    return R.unmatched_boundaries(_shapes(spark, d), _info(spark, d))


# ------------------------------------------------------------------ tags

def tag_values(spark: SparkSession, d: str) -> DataFrame:
    """Tag values of every node with a tag list, keys dropped, order kept."""
    nodes = _nodes(spark, d, ("id", "tags")).where(F.col("tags").isNotNull())
    return nodes.select("id", TG.tag_values(F.col("tags")).alias("tag_values"))


def tag_values_binary(spark: SparkSession, d: str) -> DataFrame:
    """Tag values of the binary-tag extracts, decoded as UTF-8 strings."""
    ex = RD.read_extract_nodes(spark, table_path(d, "extract_nodes"), ("extract", "id", "tags"))
    return ex.where(F.col("tags").isNotNull()).select(
        "extract", "id", TG.tag_values(F.col("tags")).alias("tag_values"))


def poi_classify(spark: SparkSession, d: str) -> DataFrame:
    """Valid nodes with a category: the first tag value that is a category word."""
    return N.classify(N.valid_nodes(_nodes(spark, d))).select(
        "id", "latitude", "longitude", "condition")


def poi_classify_custom(spark: SparkSession, d: str) -> DataFrame:
    """Valid nodes classified against a caller-given category vocabulary."""
    return N.classify(N.valid_nodes(_nodes(spark, d)), CUSTOM_VOCAB).select(
        "id", "latitude", "longitude", "condition")


def extract_classify(spark: SparkSession, d: str) -> DataFrame:
    """Extract rows (binary tags) classified by the same category rule."""
    return N.classify(N.valid_nodes(_extracts(spark, d))).select(
        "extract", "id", "latitude", "longitude", "condition")


def multi_category_nodes(spark: SparkSession, d: str) -> DataFrame:
    """Valid nodes carrying two or more category words, and the one kept."""
    return N.multi_category_nodes(N.valid_nodes(_nodes(spark, d)))


def category_near_misses(spark: SparkSession, d: str) -> DataFrame:
    """Tag values that miss a category only by case, padding or compounding."""
    return N.category_near_misses(N.valid_nodes(_nodes(spark, d)))


# ------------------------------------------------------------------ spatial

def _valid_points(spark, d):
    return SP.spread(N.valid_nodes(_nodes(spark, d)).select("id", "latitude", "longitude"))


def _spatial(method):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return SP.spatial_join(_valid_points(spark, d), _index(spark, d, method))
    job.__name__ = f"spatial_join_{method}"
    job.__doc__ = f"Every (valid node row, region) match under the {method} rule."
    return job


spatial_join_crossing = _spatial("crossing")
spatial_join_angle_sum = _spatial("angle_sum")
spatial_join_segment_ray = _spatial("segment_ray")
spatial_join_quantized = _spatial("quantized")


def spatial_join_all(spark: SparkSession, d: str) -> DataFrame:
    """Every (point of interest, region) match before one region is chosen."""
    pois = _pois(spark, d)
    return SP.spatial_join(pois, _index(spark, d))


def assign_region(spark: SparkSession, d: str) -> DataFrame:
    """One region per valid node row: the containing region of highest id."""
    return SP.assign_region(_valid_points(spark, d), _index(spark, d))


def assign_region_legacy(spark: SparkSession, d: str) -> DataFrame:
    """One region per valid node under legacy rings and the angle sum."""
    return SP.assign_region(_valid_points(spark, d), _index(spark, d, "angle_sum", "legacy"))


def bbox_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Valid node rows paired with every region part whose shell box holds them."""
    return SP.bbox_candidates(_valid_points(spark, d), _regions(spark, d))


# ------------------------------------------------------------------ store

def build_poi_store(spark: SparkSession, d: str) -> DataFrame:
    """The whole batch job; returns the written store read back.

    The store it writes also serves the later lookups and summaries of the
    session over the same folder.
    """
    out = new_work_path(spark, "poi-store")
    version = _version(spark, d, *STORE_TABLES)
    store = PL.build_poi_store(spark, table_path(d, "osm_nodes"), table_path(d, "shapes"),
                               table_path(d, "country_info"), out)
    with _LOCK:
        _STORE_CACHE[(_session_key(spark), d, "holes")] = (version, out)
    return store


def build_poi_store_legacy(spark: SparkSession, d: str) -> DataFrame:
    """The batch job with legacy rings and the angle-sum rule."""
    out = new_work_path(spark, "poi-store-legacy")
    config = PL.JobConfig(method="angle_sum", rings="legacy")
    return PL.build_poi_store(spark, table_path(d, "osm_nodes"), table_path(d, "shapes"),
                              table_path(d, "country_info"), out, config)


def _partitioned(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written by country and condition under the work folder and read back."""
    out = new_work_path(rows.sparkSession, name)
    ST.write_store(rows, out, columns=rows.columns)
    return rows.sparkSession.read.schema(rows.schema).option("basePath", out).parquet(out).select(*rows.columns)


def build_city_store(spark: SparkSession, d: str) -> DataFrame:
    """The point store with the nearest settlement of its country for every point."""
    ensure_checkpoint_dir(spark)
    places = CT.settlements(_nodes(spark, d, ("id", "version", "latitude", "longitude", "tags")), _index(spark, d))
    return _partitioned(CT.with_nearest_city(_store(spark, d), places), "city-store")


def poi_map_tiles(spark: SparkSession, d: str) -> DataFrame:
    """Points of every selection per map tile, for all zoom levels of the map."""
    return _partitioned(TI.map_tiles(_store(spark, d)), "map-tiles")


def store_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Store rows written partitioned and read back with an explicit schema."""
    return _store(spark, d)


def poi_lookup(spark: SparkSession, d: str) -> DataFrame:
    """All stored points of Germany's pubs, read from one partition."""
    country, condition = LOOKUP_EXAMPLES[0]
    return ST.lookup(spark, _store_root(spark, d), country, condition)


def poi_json_export(spark: SparkSession, d: str) -> DataFrame:
    """Each selection as one JSON list; also written as JSON lines."""
    export = ST.export_json(_store(spark, d))
    out = new_work_path(spark, "poi-json")
    ST.write_json_export(export, out)
    return spark.read.schema("country string, condition string, n_points bigint, "
                             "points string").json(out)


def poi_json_export_chunked(spark: SparkSession, d: str) -> DataFrame:
    """Each selection as ordered JSON chunks of bounded size; also written."""
    export = ST.export_json_chunks(_store(spark, d))
    out = new_work_path(spark, "poi-json-chunks")
    ST.write_json_export(export, out)
    return spark.read.schema("country string, condition string, chunk int, n_points bigint, "
                             "points string").json(out)


def poi_counts(spark: SparkSession, d: str) -> DataFrame:
    """Points of interest per country and category."""
    return SU.poi_counts(_store(spark, d))


def poi_center(spark: SparkSession, d: str) -> DataFrame:
    """Count and mean position of every country and category selection."""
    return SU.poi_center(_store(spark, d))


def poi_extent(spark: SparkSession, d: str) -> DataFrame:
    """Minimum and maximum latitude and longitude of every selection."""
    return SU.poi_extent(_store(spark, d))


def selection_summary(spark: SparkSession, d: str) -> DataFrame:
    """Count, centre and extent of every selection in one pass."""
    return SU.selection_summary(_store(spark, d))


def poi_extent_robust(spark: SparkSession, d: str) -> DataFrame:
    """1st and 99th percentiles of each axis per selection, from sketches."""
    return SU.poi_extent_robust(_store(spark, d))


def poi_distinct_locations_approx(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct locations per selection (HyperLogLog)."""
    return SU.poi_distinct_locations_approx(_store(spark, d))


# ------------------------------------------------------------------ extracts

def _extract_points(spark, d, name=None):
    ex = _finite(_extracts(spark, d).select("extract", "id", "latitude", "longitude"))
    return SP.spread(ex if name is None else ex.where(F.col("extract") == F.lit(name)))


def _country_index(spark, d, country):
    regions = _regions(spark, d).where(F.col("country") == F.lit(country))
    return SP.build_index(regions, "crossing")


def points_inside(spark: SparkSession, d: str, country: str = EXTRACT_EXAMPLE) -> DataFrame:
    """Points of one national extract inside that country's border."""
    pts = _extract_points(spark, d, country)
    return SP.points_in_region(pts, _country_index(spark, d, country), inside=True).select(
        "id", "latitude", "longitude")


def points_outside(spark: SparkSession, d: str, country: str = EXTRACT_EXAMPLE) -> DataFrame:
    """Points of one national extract outside that country's border."""
    pts = _extract_points(spark, d, country)
    return SP.points_in_region(pts, _country_index(spark, d, country), inside=False).select(
        "id", "latitude", "longitude")


def extract_neighbour_points(spark: SparkSession, d: str) -> DataFrame:
    """Extract rows outside their own country, with the country holding them."""
    return AN.extract_neighbour_points(_extract_points(spark, d), _index(spark, d))


def method_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Share of each extract inside its own country, per containment rule."""
    return AN.method_coverage(_extract_points(spark, d),
                              {m: _index(spark, d, m) for m in SP.METHODS})


def method_disagreement(spark: SparkSession, d: str) -> DataFrame:
    """Valid node rows whose winning region differs between the four rules."""
    pts = _finite(_valid_points(spark, d))
    return AN.method_disagreement(pts, {m: _index(spark, d, m) for m in
                     ("angle_sum", "crossing", "segment_ray", "quantized")})


def legacy_holes_diff(spark: SparkSession, d: str) -> DataFrame:
    """POI rows whose country differs between legacy and default rules."""
    pois = _pois(spark, d)
    return AN.country_diff(pois, _index(spark, d), _index(spark, d, "angle_sum", "legacy"),
                        "country_default", "country_legacy")


def region_overlap_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Valid node rows inside both regions of each overlapping pair."""
    return AN.region_overlap_pairs(_valid_points(spark, d), _index(spark, d))


def unassigned_pois(spark: SparkSession, d: str) -> DataFrame:
    """Points of interest that no region contains (non-finite points included).

    With the rows ``assign_region`` keeps, they partition the classified rows.
    """
    pois = _pois(spark, d)
    return SP.points_in_region(pois, _index(spark, d), inside=False)


def nearest_border(spark: SparkSession, d: str) -> DataFrame:
    """Points of interest that no region contains, with the nearest region and its distance."""
    return BO.nearest_border(unassigned_pois(spark, d), _regions(spark, d))


def assign_region_grid(spark: SparkSession, d: str) -> DataFrame:
    """Approximate region per valid node through a 0.01 degree cell lookup."""
    return GR.assign_region_grid(_finite(_valid_points(spark, d)), _index(spark, d))


# ------------------------------------------------------------------ quality

def nodes_validation_report(spark: SparkSession, d: str) -> DataFrame:
    """Rows carrying each of the nine node defects (always nine rows)."""
    return N.validation_report(_all_nodes(spark, d))


def nodes_latest_version(spark: SparkSession, d: str) -> DataFrame:
    """One row per node id: its highest version."""
    return N.latest_versions(_all_nodes(spark, d)).select(*N_COLUMNS)


def nodes_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Node rows with unusable coordinates, written to their own table.

    The kept rows of each table are passed on lazily
    (``operators.nodes.split_quarantine``) rather than copied; the returned
    rows are the quarantine table read back.
    """
    out = new_work_path(spark, "node-quarantine")
    cols = ["id", "version", "latitude", "longitude"]
    osm = RD.read_nodes(spark, table_path(d, "osm_nodes"), ("id", "version", "latitude",
                                                            "longitude"))
    ext = RD.read_extract_nodes(spark, table_path(d, "extract_nodes"),
                                ("id", "version", "latitude", "longitude"))
    bad = [N.split_quarantine(df)[1].select(F.lit(source).alias("source"), *cols, "reason")
           for source, df in (("osm_nodes", osm), ("extract_nodes", ext))]
    bad[0].unionByName(bad[1]).write.mode("overwrite").parquet(out)
    return spark.read.schema("source string, id bigint, version int, latitude double, "
                             "longitude double, reason string").parquet(out)


# ------------------------------------------------------------------ requests

def _selection_requests(spark, d):
    return RD.read_selection_requests(spark, table_path(d, "selection_requests"))


def _nearby_requests(spark, d):
    return RD.read_nearby_requests(spark, table_path(d, "nearby_requests"))


def selection_request_validation(spark: SparkSession, d: str) -> DataFrame:
    """Each selection request classified as answerable or not, and why."""
    return RQ.selection_request_status(_selection_requests(spark, d), _regions(spark, d))


def nearby_request_validation(spark: SparkSession, d: str) -> DataFrame:
    """Each near-me request classified as answerable or not, and why."""
    return RQ.nearby_request_status(_nearby_requests(spark, d))


def selection_lookup_batch(spark: SparkSession, d: str) -> DataFrame:
    """Every stored point each logged selection request would return."""
    return RQ.lookup_batch(_selection_requests(spark, d), _store(spark, d))


def selection_responses(spark: SparkSession, d: str) -> DataFrame:
    """Each selection request answered as a JSON list of points."""
    return RQ.selection_responses(_selection_requests(spark, d), _store(spark, d))


def popular_selections(spark: SparkSession, d: str) -> DataFrame:
    """The ten most requested selections with their store size."""
    return RQ.popular_selections(_selection_requests(spark, d), SU.poi_counts(_store(spark, d)))


def nearby_pois(spark: SparkSession, d: str) -> DataFrame:
    """Stored points of the requested category within each request's radius."""
    return NB.nearby_pois(_nearby_requests(spark, d), _store(spark, d))


def nearest_pois(spark: SparkSession, d: str) -> DataFrame:
    """The five stored points of the requested category nearest each request."""
    ensure_checkpoint_dir(spark)
    return NB.nearest_pois(_nearby_requests(spark, d), _store(spark, d))


# ------------------------------------------------------------------ changes

def _changes(spark, d):
    return RD.read_node_changes(spark, table_path(d, "node_changes"))


def node_changes_dedup(spark: SparkSession, d: str) -> DataFrame:
    """The change feed with replayed deliveries dropped, one row per version."""
    return CH.dedup_changes(_changes(spark, d))


def node_changes_validation(spark: SparkSession, d: str) -> DataFrame:
    """Failing change rows, written to a quarantine table and read back.

    Passing rows go on lazily (``operators.changes.split_changes``).
    """
    out = new_work_path(spark, "change-quarantine")
    _, failing = CH.split_changes(_changes(spark, d))
    failing.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("seq", "id", "version", "action", "reason")


def late_changes(spark: SparkSession, d: str) -> DataFrame:
    """Change rows that arrived after a newer version of the same node."""
    return CH.late_changes(_changes(spark, d))


def nodes_apply_changes(spark: SparkSession, d: str) -> DataFrame:
    """The merged node table, written as the new snapshot and read back."""
    out = new_work_path(spark, "nodes-snapshot")
    CH.apply_changes(_all_nodes(spark, d), _changes(spark, d)).write.mode("overwrite").parquet(out)
    return RD.read_nodes(spark, out, tuple(N_COLUMNS))


def poi_change_feed(spark: SparkSession, d: str) -> DataFrame:
    """How the change feed alters the points of interest, per node id."""
    return FD.poi_change_feed(_all_nodes(spark, d), _changes(spark, d), _index(spark, d))


def poi_history(spark: SparkSession, d: str) -> DataFrame:
    """From when to when each point of interest stood where, in which category."""
    return HI.poi_history(_all_nodes(spark, d), _changes(spark, d), _index(spark, d))


def requests_as_of(spark: SparkSession, d: str) -> DataFrame:
    """What each logged selection request would have returned when it was made."""
    return RQ.answers_as_of(_selection_requests(spark, d), poi_history(spark, d))


def refresh_poi_store(spark: SparkSession, d: str) -> DataFrame:
    """Refresh a store built from the snapshot with the change feed."""
    root = new_work_path(spark, "poi-store-refresh")
    PL.build_poi_store(spark, table_path(d, "osm_nodes"), table_path(d, "shapes"),
                       table_path(d, "country_info"), root)
    return RF.refresh_poi_store(spark, _all_nodes(spark, d), _changes(spark, d),
                                _index(spark, d), root)


def refresh_poi_store_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream the change feed into node state and the store; returns the store."""
    work = new_work_path(spark, "store-stream")
    root = f"{work}/store"
    PL.build_poi_store(spark, table_path(d, "osm_nodes"), table_path(d, "shapes"),
                       table_path(d, "country_info"), root)
    SC.refresh_store_stream(spark, table_path(d, "osm_nodes"), table_path(d, "node_changes"), _index(spark, d),
                            root, f"{work}/points", f"{work}/checkpoint")
    return RD.read_store(spark, root)


def change_activity_windows(spark: SparkSession, d: str) -> DataFrame:
    """Hourly edit activity counted from the change feed read as a stream."""
    work = new_work_path(spark, "change-activity")
    SC.change_activity_rows(spark, table_path(d, "node_changes"), f"{work}/rows",
                            f"{work}/checkpoint")
    return SC.change_activity_windows(spark, f"{work}/rows")


def stream_selection_answers(spark: SparkSession, d: str) -> DataFrame:
    """Selection requests answered by a stream against the point store."""
    work = new_work_path(spark, "selection-stream")
    SS.answer_stream(spark, table_path(d, "selection_requests"), _store_root(spark, d),
                     f"{work}/out", f"{work}/checkpoint")
    return SS.read_answers(spark, f"{work}/out")
