"""Runs of repeated words against a plain search over all periods."""

import random
import re

import numpy as np

from cartoflow.llm.repetition import collapse_repetition, periodic_runs


def plain_runs(words):
    out, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            end = i
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[i - q:end]
            if end > i and len(stretch) >= max(6, 4 * q) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, q)):
                out.add((i - q, len(stretch), q))
            i = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_texts():
    """Random words with periodic stretches side by side, one in another and across each other."""
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 6)):
            block = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(1, 12))
            words += (block * rng.randrange(1, 9))[:rng.randrange(1, 90)]
        texts.append(words)
    texts.append((["x", "y"] * 12 + ["z"]) * 9)
    return texts + [["a"] * n for n in range(1, 9)]


def test_runs_equal_a_plain_search(spark):
    texts = made_texts()
    for words in texts:
        got = periodic_runs(np.unique(words, return_inverse=True)[1])
        assert list(zip(*(x.tolist() for x in got))) == plain_runs(words), words
    rows = [(i, " \n".join(w)) for i, w in enumerate(texts)] + [(9000, None), (9001, ""), (9002, " \t"), (9003, " é É é É é É é É ")]
    found = collapse_repetition(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert len(found) == 2 * len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [tuple(r) for r in row.repetition.runs]
        assert runs == plain_runs(words) and row.repetition.text == plain_collapse(words, runs)
    assert collapse_repetition(spark.createDataFrame([], "repetition int, text string")).columns == ["repetition", "text", "repetition_2"]


def test_long_runs_take_no_quadratic_time():
    for block in ([1], [1, 2], [1, 1, 2], list(range(5000))):
        words = np.array(block * (600_000 // len(block)))
        start, length, period = periodic_runs(words)
        best = np.argmax(length)
        assert (start[best], length[best], period[best]) == (0, len(words), len(block))
