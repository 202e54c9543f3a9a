"""Nearest neighbours of embeddings through balanced posting lists."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartoflow.llm.tables import read_table, saved
from cartoflow.llm.vectors import cosines, matrix, units, usable_vectors

#: Vectors of a posting list, about, and lists for each vector length, at most.
LIST_ROWS, MAX_LISTS = 256, 4096
#: Centroids are fitted on about so many vectors for each list; all vectors are indexed.
SAMPLE_PER_LIST = 16
#: A vector is also put in lists whose centroid is at most this much farther than the nearest, COPIES lists in all.
BOUNDARY, COPIES = 1.02, 2
#: Lists whose centroid is at most this much farther than the nearest are searched.
SEARCHED = 1.25
#: Links of each centroid in the graph that is searched for the nearest ones.
GRAPH_LINKS = 16
#: Vectors, and queries, of a posting list that are compared at once; longer lists are cut up.
PART = 4096


class Centroids:
    """Cluster centres with a graph that leads from any of them to those near a vector."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(3)
        sample = units(sample)
        self.rows = sample[np.sort(rng.permutation(len(sample))[:lists])].copy()
        for _ in range(6):
            nearest = self.nearest(sample, 1)[0][:, 0]
            counts = np.bincount(nearest, minlength=len(self.rows))
            sums = np.zeros_like(self.rows)
            np.add.at(sums, nearest, sample)
            self.rows[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
            # Keep the lists balanced: an almost empty one takes over half of the fullest.
            for small, large in zip(np.flatnonzero(counts * 8 * len(counts) < len(sample)), np.argsort(-counts)):
                self.rows[small] = sample[rng.choice(np.flatnonzero(nearest == large))]
        ring = (np.arange(len(self.rows))[:, None] + 1) % len(self.rows)  # keeps the graph in one piece
        self.links = np.concatenate([self.nearest(self.rows, GRAPH_LINKS + 1)[0][:, 1:], ring], axis=1)

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids of each vector and their distances."""
        places, reach = [np.empty((0, min(k, len(self.rows))), np.int64)], [np.empty((0, min(k, len(self.rows))))]
        square = (self.rows ** 2).sum(axis=1)
        for start in range(0, len(vectors), 1024):
            some = vectors[start:start + 1024]
            far = np.sqrt(np.maximum((some ** 2).sum(axis=1)[:, None] + square - 2 * some @ self.rows.T, 0))
            places.append(np.argsort(far, axis=1)[:, :k])
            reach.append(np.take_along_axis(far, places[-1], axis=1))
        return np.concatenate(places), np.concatenate(reach)

    def homes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Lists of each vector: the nearest, and at boundaries the next."""
        return [n[r <= BOUNDARY * r[0]] for n, r in zip(*self.nearest(vectors, COPIES))]

    def walk(self, vector: np.ndarray) -> dict[int, float]:
        """Distances of the centroids that the graph leads to, from near to far, until they leave the ratio."""
        def look(places):
            for at, distance in zip(places, np.sqrt(((self.rows[places] - vector) ** 2).sum(axis=1)).tolist()):
                reached[at] = distance
                heapq.heappush(ahead, (distance, at))

        reached: dict[int, float] = {}
        ahead: list[tuple[float, int]] = []
        look([0])
        best, steps = reached[0], 0
        while ahead:
            distance, at = heapq.heappop(ahead)
            best, steps = min(best, distance), steps + 1
            if distance > SEARCHED * best * 1.05 and steps > GRAPH_LINKS:
                break
            if new := [i for i in self.links[at].tolist() if i not in reached]:
                look(list(dict.fromkeys(new)))
        return reached

    def search(self, vector: np.ndarray) -> np.ndarray:
        """Lists to search: those whose distance stays in the ratio to the nearest."""
        reached = self.walk(vector)
        limit = SEARCHED * min(reached.values())
        return np.array([at for at, distance in reached.items() if distance <= limit])


def fit_centroids(good: DataFrame) -> dict[int, Centroids]:
    """Centroids for each vector length with more than one list's worth of vectors."""
    counts = {r["size"]: r["count"] for r in good.groupBy(F.size("vector").alias("size")).count().collect()}
    lists = {size: min(-(-n // LIST_ROWS), MAX_LISTS) for size, n in counts.items() if n > LIST_ROWS}
    if not lists:
        return {}
    shares = good.sparkSession.createDataFrame(
        [(size, SAMPLE_PER_LIST * n / counts[size]) for size, n in lists.items()], "size int, share double")
    draw = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 40)) / float(1 << 40)
    sample = good.join(F.broadcast(shares), F.size("vector") == F.col("size")).where(draw < F.col("share")).select(
        "size", "vector").orderBy("size", F.xxhash64("vector")).toArrow()
    sizes = sample.column("size").to_numpy()
    return {int(size): Centroids(matrix(sample.column("vector").filter(pa.array(sizes == size))), lists[size])
            for size in np.unique(sizes)}


def _lists(centroids: dict[int, Centroids], search: bool):
    """Column function: names of the lists that a vector is put in, or that are searched for it."""
    def place(vectors: pa.Array) -> pa.Array:
        sizes, out = pc.list_value_length(vectors).to_numpy(), [None] * len(vectors)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            found = [np.zeros(1, int)] * len(same)
            if size in centroids:
                rows, fitted = units(matrix(vectors.take(pa.array(same)))), centroids[size]
                found = [fitted.search(r) for r in rows] if search else fitted.homes(rows)
            for i, lists in zip(same, found):
                out[i] = (int(size) * MAX_LISTS + lists).tolist()
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(place, "array<long>")


def nearest(rows: DataFrame, is_query, k: int = 5, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """The ``k`` nearest rows by cosine for each row where ``is_query``: (query_id, rank, vec_id, score).

    Every usable vector is indexed; a query never finds its own id. Scores
    are cosines of the original vectors in double precision, ties go to the
    smaller id. Null, zero and non-finite vectors and null ids take no part.
    Vectors are compared with those of their own length.
    """
    good = usable_vectors(rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        "vec_id is not null"), "vector")
    centroids = fit_centroids(good)
    posted = saved(good.select("vec_id", "vector", F.explode(_lists(centroids, False)("vector")).alias("list")))
    asked = saved(good.where("asks").select("vec_id", "vector", _lists(centroids, True)("vector").alias("lists")))
    queries = asked.select("vec_id", "vector", F.explode("lists").alias("list"))
    # Both sides of a list are cut into parts of bounded size, and every part meets every part.
    sizes = posted.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("parts")).join(
        asked.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / PART).alias("blocks")), "list")
    own, all_parts = F.pmod(F.xxhash64("vec_id"), F.col("own")), F.sequence(F.lit(0).cast("long"), F.col("other") - 1)

    def meet(side: DataFrame, own_parts: str, other_parts: str, order) -> DataFrame:
        cut = side.join(sizes.select("list", F.col(own_parts).alias("own"), F.col(other_parts).alias("other")), "list")
        return cut.select("vec_id", "vector", "list", own.alias("mine"), F.explode(all_parts).alias("theirs")).select(
            "vec_id", "vector", F.xxhash64("list", *order).alias("part"))

    postings, queries = meet(posted, "parts", "blocks", ("mine", "theirs")), meet(queries, "blocks", "parts", ("theirs", "mine"))

    def search(posting: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(posting) and len(asked):
            ids, rows = posting.column("vec_id").to_numpy(), matrix(posting.column("vector"))
            names, wanted = asked.column("vec_id").to_numpy(), matrix(asked.column("vector"))
            flat = units(rows)
            for start in range(0, len(names), 256):
                close = units(wanted[start:start + 256]) @ flat.T
                close[names[start:start + 256, None] == ids] = -2
                for name, query, near in zip(names[start:], wanted[start:], close):
                    least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                    best = np.flatnonzero((near >= least - 1e-9) & (near > -1.5))
                    scores = cosines(np.broadcast_to(query, rows[best].shape), rows[best])
                    best, scores = (x[np.lexsort((ids[best], -scores))][:k] for x in (best, scores))
                    found.append((np.full(len(best), name), ids[best], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = postings.groupBy("part").cogroup(queries.groupBy("part")).applyInArrow(
        search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
