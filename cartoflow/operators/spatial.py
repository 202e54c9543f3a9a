"""Distributed point-in-polygon join.

Points are never shuffled. The region side, which is small and fixed, is
turned into a *band index*: every ring edge is copied to each latitude band
``floor(lat / band_deg)`` it spans, and each band row lists the region parts
that cross the band with their band-local edges. A point meets exactly one
band row through an equi-join on its band key, which Spark runs as a
broadcast hash join when the index is small enough (its size is measured
before the join) and as a shuffle join otherwise. The ring test then runs on
a handful of band-local edges, inside the JVM, as higher-order array
functions.

A horizontal ray from a point crosses only edges that span the point's
latitude, and all of those edges are in the point's band, so band-local
edges are enough for:

* ``crossing``  - even-odd rule with the half-open span rule;
* ``angle_sum`` - the angle-sum (winding) rule. Summing wrapped ``atan2``
  differences over a closed ring gives 2*pi times its winding number at any
  point off the ring, so ``|sum| >= pi`` is the same as a non-zero winding
  number, which is the signed count of edges crossing the same ray;
* ``quantized`` - the crossing rule on the 0.01 degree integer grid.

``segment_ray`` casts a diagonal ray to a corner beyond the ring's box, so
its edges are not band-local; its index lists whole region geometry per
coarse band, with each ring's edges bucketed by their angle as seen from
that corner, so a point tests only the edges in its own direction.

For boundary sets with very many small regions the bands can also be split
into longitude cells (``cell_deg``), so that each point meets only the parts
near it.

A region contains a point when one of its parts does; a part contains it
when its shell (ring 0) does and none of its holes does. Repeated point
rows stay repeated: nothing groups or deduplicates points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartoflow.functions import geometry as G
from cartoflow.operators.regions import legacy_polygons

METHODS = ("crossing", "angle_sum", "segment_ray", "quantized")
RING_MODES = ("holes", "legacy")

DEFAULT_BAND_DEG = 0.1
DEFAULT_SEGMENT_BAND_DEG = 5.0
# Largest index, in estimated bytes, that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_BAND = "_band"
_CELL = "_cell"
_CANDS = "_cands"
_MATCHES = "_matches"


@dataclass(frozen=True)
class RegionIndex:
    """A region table prepared for one containment method.

    ``table`` has one row per band key (``_band``, plus ``_cell`` when the
    index also splits bands into longitude cells) with the candidate list
    ``_cands``. ``scale`` converts degrees to the index's coordinate unit
    (100 for the quantized grid, 1 otherwise). ``held`` is the cached table
    behind it, which ``release`` gives back.
    """

    table: DataFrame
    method: str
    band: float
    scale: float
    broadcast: bool
    estimated_bytes: int
    cell: float | None = None
    held: DataFrame | None = None

    def release(self) -> None:
        """Free the cached table; the index still works, and is computed again when used."""
        if self.held is not None:
            self.held.unpersist()


def region_geometry(regions: DataFrame, rings: str = "holes",
                    priority: str | Column | None = None) -> DataFrame:
    """``region_id, country, priority, parts`` with the chosen ring rules.

    ``rings="holes"`` keeps each part's shell and holes. ``rings="legacy"``
    flattens the raw coordinates into plain polygons without holes, the
    legacy ring rules (needs the ``coordinates`` column that
    ``build_regions(..., keep_raw=True)`` keeps). Priority defaults to the
    region id: the highest wins when one region per point is chosen.
    """
    if rings not in RING_MODES:
        raise ValueError(f"rings must be one of {RING_MODES}")
    prio = F.col("region_id") if priority is None else (
        F.col(priority) if isinstance(priority, str) else priority)
    if rings == "holes":
        parts = F.col("polygons")
    else:
        flat = legacy_polygons(F.col("border_type"), F.col("coordinates"))
        parts = F.transform(flat, lambda poly: F.array(G.close_ring(poly)))
    return regions.select("region_id", "country", prio.cast("long").alias("priority"),
                          parts.alias("parts"))


def _estimate_and_maybe_cache(table: DataFrame, edge_count: Column,
                              max_broadcast_bytes: int) -> tuple[DataFrame, bool, int]:
    """Measure the index; cache it when it is small enough to broadcast."""
    table = table.cache()
    stats = table.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(edge_count), F.lit(0)).alias("edges")).first()
    est = int(stats["rows"]) * 256 + int(stats["edges"]) * 64
    broadcast = est <= max_broadcast_bytes
    if not broadcast:
        table.unpersist()
    return table, broadcast, est


def build_index(regions: DataFrame, method: str = "crossing", rings: str = "holes",
                band_deg: float | None = None, priority: str | Column | None = None,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                cell_deg: float | None = None) -> RegionIndex:
    """Prepare ``regions`` (see ``build_regions``) for one containment method.

    ``cell_deg`` also splits each latitude band into longitude cells, for
    boundary sets with very many small regions: a part is listed only in
    the cells its band-local extent covers, so a point's candidate list
    stays short (band-local edges are copied to each such cell).
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    geo = region_geometry(regions, rings, priority).where(F.col("parts").isNotNull())
    if method == "segment_ray":
        return _segment_index(geo, band_deg or DEFAULT_SEGMENT_BAND_DEG, max_broadcast_bytes)
    return _band_index(geo, method, band_deg or DEFAULT_BAND_DEG, max_broadcast_bytes,
                       cell_deg)


def _band_index(geo: DataFrame, method: str, band_deg: float,
                max_broadcast_bytes: int, cell_deg: float | None = None) -> RegionIndex:
    scale = 100.0 if method == "quantized" else 1.0
    h = band_deg * scale
    w = cell_deg * scale if cell_deg else None
    parts = geo.select("region_id", "country", "priority",
                       F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("region_id", "country", "priority", "part",
                         F.posexplode("rings").alias("ring", "vertices"))
    verts = F.col("vertices")
    if method == "quantized":
        verts = G.quantize_ring(verts)
    edges = rings.select("region_id", "country", "priority", "part", "ring",
                         F.explode(G.ring_edges(G.close_ring(verts))).alias("e"))
    e = F.col("e")
    edges = edges.where(e["y1"] != e["y2"]).select(
        "region_id", "country", "priority", "part", "ring",
        F.least(e["y1"], e["y2"]).alias("ylo"), F.greatest(e["y1"], e["y2"]).alias("yhi"),
        F.least(e["x1"], e["x2"]).alias("xlo"), F.greatest(e["x1"], e["x2"]).alias("xhi"),
        e["x1"].alias("x1"), e["y1"].alias("y1"),
        (e["x2"] - e["x1"]).alias("dx"), (e["y2"] - e["y1"]).alias("dy"))
    banded = edges.withColumn(
        _BAND, F.explode(F.sequence(F.floor(F.col("ylo") / h), F.floor(F.col("yhi") / h))))
    per_ring = banded.groupBy("region_id", "country", "priority", "part", "ring", _BAND).agg(
        F.collect_list(F.struct("ylo", "yhi", "x1", "y1", "dx", "dy")).alias("edges"),
        F.min("xlo").alias("xmin"), F.max("xhi").alias("xmax"))
    shell = F.col("ring") == 0
    per_part = per_ring.groupBy("region_id", "country", "priority", "part", _BAND).agg(
        F.collect_list(F.struct(F.col("ring"), F.col("edges"))).alias("rings"),
        F.min(F.when(shell, F.col("xmin"))).alias("xmin"),
        F.max(F.when(shell, F.col("xmax"))).alias("xmax"),
        F.sum(F.size("edges")).alias("n_edges"))
    # A point inside a part has shell edges on both sides within its band,
    # so parts without shell edges in a band can be left out of it.
    per_part = per_part.where(F.col("xmin").isNotNull())
    keys = [_BAND]
    if w:
        per_part = per_part.withColumn(_CELL, F.explode(F.sequence(
            F.floor(F.col("xmin") / w), F.floor(F.col("xmax") / w))))
        keys.append(_CELL)
    table = per_part.groupBy(*keys).agg(
        F.collect_list(F.struct("region_id", "country", "priority", "xmin", "xmax", "rings"))
        .alias(_CANDS),
        F.sum("n_edges").alias("_n_edges"))
    table, broadcast, est = _estimate_and_maybe_cache(
        table, F.col("_n_edges"), max_broadcast_bytes)
    return RegionIndex(table.select(*keys, _CANDS), method, h, scale, broadcast, est, w, table)


_SEG_EDGE = "struct<x1:double,y1:double,x2:double,y2:double,xhi:double,yhi:double>"
# Average number of edges per angular bucket of a ring.
EDGES_PER_BUCKET = 4
_ANGLE_PAD = 1e-9


def _segment_index(geo: DataFrame, band_deg: float, max_broadcast_bytes: int) -> RegionIndex:
    """Whole-ring index for the diagonal-ray rule.

    The ray of every point in a ring's box ends at the same far corner
    ``T = (max_x + 1, max_y + 1)``, and the whole ring lies below and left
    of ``T``. An edge that meets the segment from a point ``P`` to ``T``
    covers, seen from ``T``, the direction of ``P``. So each ring's edges
    are bucketed by the angle range they cover as seen from ``T`` (padded
    for rounding), and a point tests only the edges of its own angle's
    bucket, with the exact intersection rule.
    """
    keys = ["region_id", "country", "priority"]
    parts = geo.select(*keys, F.posexplode("parts").alias("part", "rings"))
    rings = parts.select(*keys, "part", F.posexplode("rings").alias("ring", "v0"))
    rings = rings.select(*keys, "part", "ring", G.close_ring(F.col("v0")).alias("verts"))
    box = G.ring_box(F.col("verts"))
    rings = rings.select("*", box["min_lon"].alias("xmin"), box["max_lon"].alias("xmax"),
                         box["min_lat"].alias("ymin"), box["max_lat"].alias("ymax"))
    tx, ty = F.col("xmax") + 1, F.col("ymax") + 1
    rings = rings.withColumn("th", F.transform("verts", lambda v: F.atan2(ty - v[1], tx - v[0])))
    n_edges = F.size("verts") - 1
    rings = (rings.where(n_edges >= 1)
             .withColumn("tmin", F.array_min("th"))
             .withColumn("k", F.greatest(F.lit(1), F.ceil(n_edges / EDGES_PER_BUCKET)).cast("int")))
    rings = rings.withColumn("tw", F.when(F.array_max("th") > F.col("tmin"),
                                          (F.array_max("th") - F.col("tmin")) / F.col("k"))
                             .otherwise(F.lit(1.0)))
    n = F.size("verts")
    zipped = F.arrays_zip(G.ring_edges(F.col("verts")).alias("e"),
                          F.slice("th", 1, n - 1).alias("ta"), F.slice("th", 2, n - 1).alias("tb"))
    ring_keys = [*keys, "part", "ring", "xmin", "xmax", "ymin", "ymax", "tmin", "tw", "k"]
    edges = rings.select(*ring_keys, F.explode(zipped).alias("z"))

    def bucket(theta):
        b = F.floor((theta - F.col("tmin")) / F.col("tw"))
        return F.least(F.greatest(b, F.lit(0)), F.col("k") - 1)

    z = F.col("z")
    lo = F.least(z["ta"], z["tb"]) - _ANGLE_PAD
    hi = F.greatest(z["ta"], z["tb"]) + _ANGLE_PAD
    e = z["e"]
    edge = F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"),
                    e["y2"].alias("y2"), F.greatest(e["x1"], e["x2"]).alias("xhi"),
                    F.greatest(e["y1"], e["y2"]).alias("yhi"))
    edges = edges.select(*ring_keys, edge.alias("edge"),
                         F.explode(F.sequence(bucket(lo), bucket(hi))).alias("bucket"))
    per_bucket = edges.groupBy(*ring_keys, "bucket").agg(F.collect_list("edge").alias("edges"))
    per_ring = per_bucket.groupBy(*ring_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "edges"))).alias("bm"),
        F.sum(F.size("edges")).alias("n_edges"))
    empty = F.array().cast(f"array<{_SEG_EDGE}>")
    dense = F.transform(F.sequence(F.lit(0), F.col("k") - 1),
                        lambda b: F.coalesce(F.element_at(F.col("bm"), b.cast("long")), empty))
    ring_struct = F.struct("ring", "xmin", "xmax", "ymin", "ymax", "tmin", "tw", "k",
                           dense.alias("buckets"))
    per_part = per_ring.groupBy(*keys, "part").agg(
        F.sort_array(F.collect_list(ring_struct)).alias("rings"),
        F.sum("n_edges").alias("n_edges"))
    # Parts without a shell (ring 0) cannot contain anything.
    per_part = per_part.where(F.element_at("rings", 1)["ring"] == 0)
    shell = F.element_at("rings", 1)
    regions = per_part.groupBy(*keys).agg(
        F.collect_list("rings").alias("parts"),
        F.min(shell["xmin"]).alias("xmin"), F.max(shell["xmax"]).alias("xmax"),
        F.min(shell["ymin"]).alias("ymin"), F.max(shell["ymax"]).alias("ymax"),
        F.sum("n_edges").alias("n_edges"))
    banded = regions.withColumn(
        _BAND, F.explode(F.sequence(F.floor(F.col("ymin") / band_deg),
                                    F.floor(F.col("ymax") / band_deg))))
    table = banded.groupBy(_BAND).agg(
        F.collect_list(F.struct("region_id", "country", "priority", "xmin", "xmax", "ymin",
                                "ymax", "parts")).alias(_CANDS),
        F.sum("n_edges").alias("_n_edges"))
    table, broadcast, est = _estimate_and_maybe_cache(
        table, F.col("_n_edges"), max_broadcast_bytes)
    return RegionIndex(table.select(_BAND, _CANDS), "segment_ray", band_deg, 1.0,
                       broadcast, est, held=table)


# ---------------------------------------------------------------- ring tests

def _crosses(e: Column, x: Column, y: Column) -> Column:
    """The edge spans ``y`` (half-open) and lies to the right of ``x``."""
    return ((e["ylo"] <= y) & (y < e["yhi"])
            & (x < e["dx"] * (y - e["y1"]) / e["dy"] + e["x1"]))


def _ring_contains(method: str, ring: Column, x: Column, y: Column) -> Column:
    if method in ("crossing", "quantized"):
        return F.size(F.filter(ring["edges"], lambda e: _crosses(e, x, y))) % 2 == 1
    winding = F.aggregate(
        ring["edges"], F.lit(0),
        lambda acc, e: acc + F.when(_crosses(e, x, y),
                                    F.when(e["dy"] > 0, F.lit(1)).otherwise(F.lit(-1)))
        .otherwise(F.lit(0)))
    return winding != 0


def _segments_meet(e: Column, x: Column, y: Column, tx: Column, ty: Column) -> Column:
    """Whether edge ``e`` meets the ray from (x, y) to (tx, ty), ends included.

    They cross when each has its ends on different sides of the other. A
    ray along an edge, or one that starts on it, touches instead. The far end
    (tx, ty) lies beyond every ring, so it never touches.
    """
    start, end, point, far = (e["x1"], e["y1"]), (e["x2"], e["y2"]), (x, y), (tx, ty)

    def side(a, b, p):
        return F.signum((b[1] - a[1]) * (p[0] - b[0]) - (b[0] - a[0]) * (p[1] - b[1]))

    def touches(turn, p, a, b):
        within = [p[i].between(F.least(a[i], b[i]), F.greatest(a[i], b[i])) for i in (0, 1)]
        return (turn == 0) & within[0] & within[1]

    of_point, of_start, of_end = side(start, end, point), side(point, far, start), side(point, far, end)
    crossing = (of_point != side(start, end, far)) & (of_start != of_end)
    return (crossing | touches(of_point, point, start, end)
            | touches(of_start, start, point, far) | touches(of_end, end, point, far))


def _segment_ring_contains(ring: Column, x: Column, y: Column) -> Column:
    tx = ring["xmax"] + 1
    ty = ring["ymax"] + 1
    in_box = ((x >= ring["xmin"]) & (x <= ring["xmax"])
              & (y >= ring["ymin"]) & (y <= ring["ymax"]))
    theta = F.atan2(ty - y, tx - x)
    b = F.least(F.greatest(F.floor((theta - ring["tmin"]) / ring["tw"]), F.lit(0)),
                ring["k"] - 1)
    edges = F.element_at(ring["buckets"], (b + 1).cast("int"))
    # A vertex equal to the point has the point's angle, so the edges that
    # end at it are in the point's bucket.
    on_vertex = F.exists(edges, lambda e: ((e["x1"] == x) & (e["y1"] == y))
                         | ((e["x2"] == x) & (e["y2"] == y)))
    # The segment from the point to the far corner stays right of and above
    # the point, so edges wholly left of or below it cannot meet it.
    hits = F.size(F.filter(edges, lambda e: (e["xhi"] >= x) & (e["yhi"] >= y)
                           & _segments_meet(e, x, y, tx, ty)))
    return in_box & (on_vertex | (hits % 2 == 1))


def _candidate_contains(index: RegionIndex, c: Column, x: Column, y: Column) -> Column:
    in_x = (x >= c["xmin"]) & (x <= c["xmax"])
    if index.method == "segment_ray":
        in_y = (y >= c["ymin"]) & (y <= c["ymax"])

        def part_in(part):
            shell = F.element_at(part, 1)
            holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
            return (_segment_ring_contains(shell, x, y)
                    & ~F.exists(holes, lambda h: _segment_ring_contains(h, x, y)))

        return in_x & in_y & F.exists(c["parts"], part_in)
    shell_in = F.exists(c["rings"], lambda r: (r["ring"] == 0)
                        & _ring_contains(index.method, r, x, y))
    hole_in = F.exists(c["rings"], lambda r: (r["ring"] > 0)
                       & _ring_contains(index.method, r, x, y))
    return in_x & shell_in & ~hole_in


# ------------------------------------------------------------ point side

def _point_coords(index: RegionIndex, x: str, y: str) -> tuple[Column, Column]:
    if index.method == "quantized":
        return G.quantize_point(F.col(x)), G.quantize_point(F.col(y))
    return F.col(x), F.col(y)


def spread(points: DataFrame) -> DataFrame:
    """Spread scanned rows over all cores when the scan has fewer splits.

    Ring tests cost far more than the scan, so an input read as one or two
    splits (a single small file) is repartitioned round-robin; inputs that
    already have a task per core or more are left as they are. Use it on
    scan-fed DataFrames only: counting the partitions of a plan that holds a
    shuffle would run that shuffle early.
    """
    want = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < want:
        return points.repartition(want)
    return points


def _with_candidates(points: DataFrame, index: RegionIndex, x: str, y: str,
                     keep_unmatched: bool) -> tuple[DataFrame, Column, Column]:
    px, py = _point_coords(index, x, y)
    ok = G.is_keyable(F.col(x)) & G.is_keyable(F.col(y))
    keyed = points.withColumn(_BAND, F.when(ok, F.floor(py / index.band)))
    keys = [_BAND]
    if index.cell:
        keyed = keyed.withColumn(_CELL, F.when(ok, F.floor(px / index.cell)))
        keys.append(_CELL)
    right = F.broadcast(index.table) if index.broadcast else index.table
    joined = keyed.join(right, keys, "left" if keep_unmatched else "inner").drop(*keys)
    return joined, px, py


def _matches(index: RegionIndex, px: Column, py: Column) -> Column:
    """Distinct ``struct(priority, region_id, country)`` of containing regions."""
    cands = F.coalesce(F.col(_CANDS), F.array())
    hit = F.filter(cands, lambda c: _candidate_contains(index, c, px, py))
    return F.array_distinct(F.transform(hit, lambda c: F.struct(
        c["priority"].alias("priority"), c["region_id"].alias("region_id"),
        c["country"].alias("country"))))


def with_region_matches(points: DataFrame, index: RegionIndex, x: str = "longitude",
                        y: str = "latitude", name: str = "regions") -> DataFrame:
    """Every point row with ``name``: the regions containing it (maybe empty)."""
    joined, px, py = _with_candidates(points, index, x, y, keep_unmatched=True)
    # A one-element generator keeps later filters on the matches from being
    # pushed below it, which would evaluate the ring tests twice.
    return joined.select(*points.columns,
                         F.explode(F.array(_matches(index, px, py))).alias(name))


def winner(matches: Column) -> Column:
    """The match of highest priority (then region id) in a match list."""
    return F.array_max(matches)


def spatial_join(points: DataFrame, index: RegionIndex, x: str = "longitude",
                 y: str = "latitude") -> DataFrame:
    """One row per (point row, containing region): point columns plus
    ``region_id`` and ``country``."""
    joined, px, py = _with_candidates(points, index, x, y, keep_unmatched=False)
    m = F.col(_MATCHES)
    return (joined.select(*points.columns, F.explode(_matches(index, px, py)).alias(_MATCHES))
            .select(*points.columns, m["region_id"].alias("region_id"),
                    m["country"].alias("country")))


def assign_region(points: DataFrame, index: RegionIndex, x: str = "longitude",
                  y: str = "latitude", keep_unmatched: bool = False) -> DataFrame:
    """Each point row with the containing region of highest priority.

    Points in no region are dropped, or kept with null ``region_id`` and
    ``country`` when ``keep_unmatched`` is set. The winner is emitted through
    a generator so that the containment test runs once per point.
    """
    joined, px, py = _with_candidates(points, index, x, y, keep_unmatched=keep_unmatched)
    ranked = F.sort_array(_matches(index, px, py), asc=False)
    w = F.col(_MATCHES)
    if keep_unmatched:
        out = joined.select(*points.columns, F.element_at(
            F.concat(ranked, F.array(F.lit(None).cast(
                "struct<priority:bigint,region_id:bigint,country:string>"))), 1).alias(_MATCHES))
    else:
        out = joined.select(*points.columns, F.explode(F.slice(ranked, 1, 1)).alias(_MATCHES))
    return out.select(*points.columns, w["region_id"].alias("region_id"),
                      w["country"].alias("country"))


def points_in_region(points: DataFrame, index: RegionIndex, inside: bool = True,
                     x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Point rows some region of the index contains (``inside``) or none does.

    The two forms partition the point rows; rows with null or non-finite
    coordinates are never inside.
    """
    joined, px, py = _with_candidates(points, index, x, y, keep_unmatched=True)
    hit = F.size(_matches(index, px, py)) > 0
    return joined.where(hit if inside else ~hit).select(*points.columns)


def bbox_candidates(points: DataFrame, regions: DataFrame, x: str = "longitude",
                    y: str = "latitude", band_deg: float = 1.0,
                    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """One row per (point row, region part) whose shell box holds the point.

    Edges of the box count as inside. Box rows are banded by latitude like
    the main index, so points meet only the boxes of their band.
    """
    boxes = regions.where(F.col("polygons").isNotNull()).select(
        "region_id", F.posexplode("polygons").alias("part", "rings"))
    boxes = boxes.select("region_id", F.col("part").cast("int"),
                         G.ring_box(F.try_element_at("rings", F.lit(1))).alias("b")).where(
        F.col("b")["min_lat"].isNotNull())
    banded = boxes.withColumn(_BAND, F.explode(F.sequence(
        F.floor(F.col("b")["min_lat"] / band_deg), F.floor(F.col("b")["max_lat"] / band_deg))))
    table = banded.groupBy(_BAND).agg(F.collect_list(F.struct("region_id", "part", "b"))
                                      .alias(_CANDS), F.count(F.lit(1)).alias("_n"))
    table, broadcast, _ = _estimate_and_maybe_cache(table, F.col("_n"), max_broadcast_bytes)
    table = table.select(_BAND, _CANDS)
    keyed = points.withColumn(_BAND, F.when(G.is_keyable(F.col(x)) & G.is_keyable(F.col(y)),
                                            F.floor(F.col(y) / band_deg)))
    joined = keyed.join(F.broadcast(table) if broadcast else table, _BAND, "inner")
    px, py = F.col(x), F.col(y)
    hit = F.filter(F.col(_CANDS), lambda c: (px >= c["b"]["min_lon"]) & (px <= c["b"]["max_lon"])
                   & (py >= c["b"]["min_lat"]) & (py <= c["b"]["max_lat"]))
    m = F.col(_MATCHES)
    return (joined.select(*points.columns, F.explode(hit).alias(_MATCHES))
            .select(*points.columns, m["region_id"].alias("region_id"), m["part"].alias("part")))
