"""Filter interactions and repeated texts against plain counts."""

import random
import re
from itertools import permutations

import pytest

from cartoflow.llm.filter_audit import audit_filters
from cartoflow.llm.text_tries import flag_repeated_texts


def made_documents():
    """Short, repetitive, loud and repeated texts in odd mixtures; ids that repeat or are null."""
    rng = random.Random(8)
    texts = [None, "", " ", "a", "ab", "abc", "É" * 30, "A" * 200, "50 % off | now"]
    header = "the same long beginning of many texts " * 20
    for _ in range(120):
        words = [rng.choice([f"w{rng.randrange(900)}", "Up", "AB"][:rng.randrange(1, 4)]) for _ in range(rng.choice([3, 99, 100, 101, 300]))]
        texts.append(rng.choice(["", header]) + " ".join(words) + rng.choice(["", "", " #1"]))
    texts += rng.choices(texts, k=150) + [texts[20]] * 150
    rows = [(i, t, rng.choice(["en", "de", "", None])) for i, t in zip(rng.sample(range(9999), len(texts)), texts)]
    return rows + [rows[30]] * 2 + [(None, texts[20], "en"), (None, "no other has this", "en")]


def plain_failures(rows):
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[t or ""] = min(i, least.get(t or "", i))
    out = []
    for i, t, part in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                  bool(re.search("[#$%&*|]", t)), i is not None and i > least[t]]
        out.append((i, part or "", {c for c, bad in zip("ABCDE", checks) if bad}))
    return out


def plain_audit(rows, labels):
    fails, out = plain_failures(rows), {}
    for part in {p for _, p, _ in fails}:
        mine = [(i, f) for i, p, f in fails if p == part]
        for order in map("".join, permutations("ABCDE")):
            for step in range(5):
                before, this = set(order[:step]), order[step]
                removed = [i for i, f in mine if this in f and not f & before]
                out[part, order, step + 1] = [
                    sum(not f & (before | {this}) for _, f in mine), len(removed), sum(this in f and bool(f & before) for _, f in mine),
                    sum(f == {this} for _, f in mine), sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
    shapley = {}
    for (part, order, step), counts in out.items():
        key = part, order[step - 1]
        shapley[key] = shapley.get(key, 0) + counts[1]
    return {(p, o, s): (*counts, shapley[p, o[s - 1]]) for (p, o, s), counts in out.items()}


def test_audit_equals_plain_counts(spark):
    rows = made_documents()
    labels = {i: (n % 3 - 1, n % 2) for n, (i, _, _) in enumerate(rows) if n % 5 and i is not None}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = audit_filters(docs, spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert got.count() == 120 * 5 * 3
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == plain_audit(rows, labels)
    assert audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("trie_bytes, range_bytes", [(1, 500), (5000, 3000), (10 ** 9, 10 ** 9)])
def test_repeated_texts_for_any_size_of_tries(spark, monkeypatch, trie_bytes, range_bytes):
    monkeypatch.setattr("cartoflow.llm.text_tries.TRIE_BYTES", trie_bytes)
    rows = made_documents()
    docs = spark.createDataFrame([(i, t, n) for n, (i, t, _) in enumerate(rows)], "doc_id long, text string, prefixes long").repartition(4)
    got = {r.prefixes for r in flag_repeated_texts(docs, range_bytes).where("repeated").collect()}
    assert got == {n for n, (_, _, f) in enumerate(plain_failures(rows)) if "E" in f}
