"""Binary-tag extracts decode to the same text as a plain UTF-8 decode."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from cartoflow.functions.tags import DEFAULT_CATEGORIES
from cartoflow.plans import jobs


def _matches(raw, decoded):
    """Valid bytes decode to the same text; invalid ones never to a category."""
    if len(raw) != len(decoded):
        return False
    for b, text in zip(raw, decoded):
        if b is None:
            if text is not None:
                return False
            continue
        try:
            if b.decode("utf-8") != text:
                return False
        except UnicodeDecodeError:
            if text in DEFAULT_CATEGORIES:
                return False
    return True


def test_extract_tags_decode_like_utf8(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "extract_nodes.parquet"),
                          columns=["extract", "id", "tags"]).to_pylist()
    want = defaultdict(list)
    for r in table:
        if r["tags"] is not None:
            want[(r["extract"], r["id"])].append([t["value"] for t in r["tags"]])
    got = defaultdict(list)
    for r in jobs.tag_values_binary(spark, sf_dir).collect():
        got[(r["extract"], r["id"])].append(r["tag_values"])
    assert set(got) == set(want)
    for key, raws in want.items():
        pending = list(got[key])
        assert len(pending) == len(raws)
        for raw in raws:
            hit = next(i for i, d in enumerate(pending) if _matches(raw, d))
            pending.pop(hit)
    assert jobs.extract_nodes_scan(spark, sf_dir).count() == len(table)
