"""Embedding jobs against a comparison of all pairs."""

import numpy as np
import pytest

from cartoflow.llm.near_vectors import near_vectors, signatures, tables_and_bits
from cartoflow.llm.neighbours import Centroids, nearest
from cartoflow.llm.vectors import units
from pyspark.sql import functions as F

from tests.llm.test_near_copies import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_vectors():
    """Random vectors with exact and near copies, and unusable ones."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 16))
    rows = [base]
    for i, n in ((0, 40), (1, 8), (2, 3)):
        rows.append(base[i] + rng.standard_normal((n, 16)) * 0.14)
    rows.append(np.repeat(base[3:4], 30, axis=0))
    vectors = np.concatenate(rows).astype(np.float32).tolist()
    labels = [0 if i < 4 or i >= 120 else i % 3 for i in range(len(vectors))]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, vectors[0], vectors[0]]
    labels += [0] * 6 + [None, 1]
    return list(zip((int(i) for i in rng.permutation(len(vectors))), vectors, labels))


def cosines_of(rows):
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    flat = np.array([r[1] for r in good], dtype=np.float32).astype(float)
    flat /= np.linalg.norm(flat, axis=1, keepdims=True)
    return good, flat @ flat.T


@pytest.mark.parametrize("cell", [1024, 16])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr("cartoflow.llm.near_vectors.CELL", cell)
    rows = made_vectors()
    good, cosine = cosines_of(rows)
    links = [(a[0], b[0]) for i, a in enumerate(good) for j, b in enumerate(good)
             if i != j and a[2] is not None and a[2] == b[2] and cosine[i, j] >= 0.98]
    want = plain_components([r[0] for r in rows], links)
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(a == i for a, _ in links), want[i], want[i] == i) for i, _, _ in rows}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_against_all_pairs(spark):
    rows = made_vectors()
    good, cosine = cosines_of(rows)
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for i, row in enumerate(good):
        if row[0] % 5 == 0:
            best = sorted((-round(cosine[i, j], 9), o[0]) for j, o in enumerate(good) if j != i)[:5]
            found = sorted(got.pop(row[0]))
            assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
            assert all(abs(s - cosine[i, [g[0] for g in good].index(v)]) < 1e-9 for _, v, s in found)
            hits += len({v for _, v in best} & {v for _, v, _ in found})
    assert not got
    assert hits >= 0.9 * 5 * sum(r[0] % 5 == 0 for r in good)
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(8 if i % 5 < 3 else 6).astype(np.float32).tolist(), 0) for i in range(1500)] + [(1500, [1.0], 0)]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for i, found in got.items():
        same = np.array([r[0] for r in rows if len(r[1]) == len(rows[i][1]) and r[0] != i])
        close = units(np.array([rows[j][1] for j in same])) @ np.array(rows[i][1])
        hits += len(found & set(same[np.argsort(-close)[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(got)


def test_the_graph_leads_to_near_centroids_past_few_others():
    rng = np.random.default_rng(7)
    groups = rng.standard_normal((60, 32)) * 3
    sample = units(np.repeat(groups, 80, axis=0) + rng.standard_normal((4800, 32)))
    fitted = Centroids(sample, 300)
    looked = []
    for vector in sample[::97]:
        reached = fitted.walk(vector)
        looked.append(len(reached))
        assert fitted.nearest(vector[None], 1)[0][0, 0] in fitted.search(vector)
    assert np.mean(looked) < 150


@pytest.mark.parametrize("rows", [10, 5_000, 10 ** 6, 10 ** 9])
def test_pairs_at_the_threshold_meet(rows):
    tables, bits = tables_and_bits(rows)
    rng = np.random.default_rng(9)
    a = units(rng.standard_normal((4000, 24)))
    side = rng.standard_normal(a.shape)
    side = units(side - (side * a).sum(axis=1, keepdims=True) * a)
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * side
    met = (signatures(a, tables, bits) == signatures(b, tables, bits)).any(axis=1)
    assert met.sum() >= 3998
