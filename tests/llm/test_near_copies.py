"""Near copies against a comparison of all pairs, and components against a plain union-find."""

import random
import re
from itertools import combinations

import pytest

from cartoflow.llm.graph import components
from cartoflow.llm.near_copies import near_copies, without_near_copies


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_texts():
    """Random words: groups of edited copies, a passage in many texts, and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "é", "ÜBER", "a b"]
    texts = [None, "", "  \n", "One", "one ", "two words", "Two\twords", "a b c d e", "A B C D E", "a b c d"]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=20)) + " " + passage for _ in range(40)]
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = made_texts()
    ids = random.Random(1).sample(range(10_000), len(texts))
    sets = {i: plain_shingles(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a, b in combinations(ids, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = plain_components(ids, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, key string")
    got = near_copies(docs.repartition(5)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in ids}
    kept = {r.doc_id for r in without_near_copies(docs).collect()}
    assert kept == {i for i in ids if not sets[i] or want[i] == i}


@pytest.mark.parametrize("chunk, long", [(300, 100), (5000, 2000)])
def test_one_large_family_and_a_very_long_text(spark, monkeypatch, chunk, long):
    monkeypatch.setattr("cartoflow.llm.near_copies.CHUNK", chunk)
    monkeypatch.setattr("cartoflow.llm.near_copies.LONG", long)
    monkeypatch.setattr("cartoflow.llm.near_copies.GATHERED", 2000)
    rng = random.Random(6)
    base = [f"v{rng.randrange(5000)}" for _ in range(150)]
    texts = []
    for _ in range(250):  # each near to the base, many not near to each other
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    far = list(base)
    for i in range(0, 150, 14):
        far[i] = "other"
    texts += [" ".join(far), " ".join(base)]
    book = [f"u{rng.randrange(9000)}" for _ in range(40_000)]
    texts += [" ".join(book), " ".join(book[:-50]), " ".join(book[20_000:])]
    sets = [plain_shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: r.component_id for r in got} == plain_components(range(len(texts)), links)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_copies(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (7, 1, 7)]
    assert near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == plain_components(nodes, [x for x in links if x[0] != x[1]])
