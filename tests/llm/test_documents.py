"""Boilerplate lines, languages, licenses, mixing and packing on small made-up tables."""

import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cartoflow.llm.language import document_languages, fit_languages, keep_known_languages, with_language
from cartoflow.llm.licenses import NOTICES, NoticeSearch, find_licenses
from cartoflow.llm.lines import drop_boilerplate
from cartoflow.llm.mixing import in_schedule, mix, mixed_documents, schedule, source_targets, with_turns
from cartoflow.llm.packing import best_bounds, pack, packed_documents


def test_lines_on_many_sites_stay_in_one_text(spark):
    rows = [(i, f"own line {i}\nAccept all cookies \n\nshared by few" if i < 12 else f"own line {i}\nshared by few", f"s{i % 12}")
            for i in range(15)]
    rows = [(i, t if i % 5 else t.replace("\nshared by few", ""), s) for i, t, s in rows] + [(50, None, "s1"), (51, "", None)]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=11).collect()}
    assert len(got) == len(rows) and got[50].text is None and got[51].text == ""
    assert sum("cookies" in (r.text or "") for r in got.values()) == 1
    assert all(f"own line {i}" in got[i].text for i in range(15))
    assert sum(r.n_removed for r in got.values()) == 11
    assert "shared by few" in got[1].text


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, "en"), ("", "en"), ("12 !?", None)], "text string, lang string")
    assert fit_languages(odd) is None
    assert {r.language.lang for r in with_language(odd, None).collect()} == {"und"}


def test_documents_without_any_label_stay(spark):
    rows = spark.createDataFrame([("a few words", None), ("ein paar Worte", None), ("12 !?", None), (None, None)], "text string, lang string")
    assert {tuple(r) for r in keep_known_languages(rows).collect()} == {("a few words", None), ("ein paar Worte", None)}


def test_license_notices_side_by_side():
    text = " gnu lesser general public license gnu leser general publik license gnu lesser general public license "
    spans = NoticeSearch({}, {"gnu lesser general public license": "lgpl"}).search(text)
    assert [(s["word"], s["edits"]) for s in spans] == [(0, 0), (5, 2), (10, 0)]


def test_edits_do_not_turn_one_license_into_another():
    search = NoticeSearch({}, NOTICES)
    texts = {
        "mozilla public license version 1 1": [], "licensed under the apache license version 1 1": [],
        "gnu general public license version 1": [], "gnu general public license version 25": [],
        "released under the mpl license": [], "licensed under cc by nd": [],
        "mozila public license version 2 0": ["mpl-2"], "licenced under the apache license version 2 0": ["apache-2"],
        "gnu general public license version 1 gnu general public licence version 2": ["gpl-2"],
        "gnu general public licence version 3": ["gpl-3"], "relesed under the mit licence": ["mit"],
        "creative commons attribution non commercial": ["cc-by-nc"],
        "gnu library general public license version 2": ["lgpl"],
        "permission is not hereby granted free of charge to any person obtaining a copy": [],
        "permission is hereby granted free of charge to any persn obtaining a copy": ["mit"],
        "gnu general public license as published by the free software foundation either version 3 of the license": ["gpl-3"],
        "gnu general public license as published by the free software foundation version 2": ["gpl-2"],
    }
    assert {t: [s["label"] for s in search.search(f" {t} ")] for t in texts} == texts


def test_licenses_with_small_edits(spark):
    texts = ["Released under the MIT License.", "released undr the MIT licence", "GNU General Public License, version 3", None, "",
             "under the big tree the mit held a license party", "CC-BY-NC cc by nc"]
    got = [r.licenses for r in find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert [sorted({s.label for s in g.spans}) for g in got] == [["mit"], ["mit"], ["gpl-3"], [], [], [], ["cc-by-nc"]]
    assert [(s.word, s.words) for s in got[0].spans if s.exact] == [(1, 4)]
    assert [s.word for s in got[6].spans if s.exact] == [0, 3]
    assert [g.n_words for g in got] == [5, 5, 6, 0, 0, 10, 6]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(1500)] + [(0, None, "empty"), (1, "x y", "a"), (1, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - sum(r.size for r in got)) < 1e-6
    assert all(t <= 3 * s for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 512
    again = mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    assert mix(docs.limit(0)).count() == 0


def test_every_stretch_of_the_schedule_is_mixed(spark):
    rows = [(i, "w " * 640, s) for i, s in enumerate(["a"] * 60 + ["b"] * 25 + ["c"] * 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources = with_turns(source_targets(docs.select("source", F.lit(640).cast("long").alias("size")))).persist()
    turns = {r.source_no: r.turns for r in sources.collect()}
    order = [r.source_no for r in schedule(spark, sources).orderBy("slot").collect()]
    assert len(order) == sum(turns.values())
    for start in range(0, len(order) - 50, 10):
        for source, n in turns.items():
            assert abs(order[start:start + 50].count(source) - 50 * n / len(order)) <= 4
    slots = sorted((r.slot, r.source) for r in in_schedule(docs).collect())
    assert all(abs(sum(s == "a" for _, s in slots[i:i + 20]) - 12) <= 3 for i in range(80))
    batches = packed_documents(docs).groupBy("batch").pivot("source").count().na.fill(0).collect()
    assert len(batches) == 1 and batches[0].a == 60


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "w " * 400, "a") for i in range(40)] + [(100 + n, "w " * n, f"b{n:03}") for n in (1, 5, 40, 43, 129, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs).groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 7 and all(abs(r.taken - r.target) <= 64 for r in got)
    assert {r.source_size: r.taken for r in got if r.source != "a"} == {n: 3 * n for n in (1, 5, 40, 43, 129, 300)}
    rare = [(i, "w " * 1000, f"s{i}") for i in range(2)] + [(9, "w " * 10, "s9")]
    kept = mixed_documents(spark.createDataFrame(rare, "doc_id long, text string, source string"))
    assert {r.source for r in kept.collect()} == {"s0", "s1", "s9"}


def test_buckets_have_the_least_padding(spark):
    rng = np.random.default_rng(1)
    lengths = np.unique(rng.integers(1, 200, 11)).astype(float)
    counts = rng.integers(1, 50, len(lengths)).astype(float)

    def padding(bounds):
        limits = np.array(bounds)[np.searchsorted(bounds, lengths)]
        return ((limits - lengths) * counts).sum()

    best = min(padding([*c, lengths[-1]]) for c in combinations(lengths[:-1], 3))
    assert padding(best_bounds(lengths, counts, lengths * counts, 4)) == best
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(rng.integers(0, 3000, 400))] + [(900, None), (901, 9000)], "id long, n long")
    got = pack(rows, "n", F.xxhash64("id"), buckets=5, batch_words=8000).collect()
    assert len(got) == 402 and all((r.n or 0) <= r.padded_length for r in got)
    places = {(r.padded_length, r.batch, r.place) for r in got}
    assert len(places) == 402
    assert all(r.place == 0 or (r.place + 1) * r.padded_length <= 8000 for r in got)
    assert pack(rows.limit(0), "n", F.xxhash64("id")).count() == 0
