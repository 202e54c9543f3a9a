"""Flag documents whose text is that of an earlier one, by compressed tries of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.llm.tables import saved

#: First characters of a prefix, and how much longer it gets where too many texts share it.
FIRST, LONGER = 12, 8
#: Texts that share a prefix have at most so many bytes, unless the prefix has LONGEST characters.
RANGE_BYTES, LONGEST = 4_000_000, 50_000
#: A trie takes texts up to so many bytes, and then the rest of its range.
TRIE_BYTES = 4_000_000
#: Broadcast up to so many crowded prefixes; beyond it they are joined by a shuffle.
BROADCAST_PREFIXES = 10_000


class Node:
    """A place in the trie where texts part or end; ``least`` is the smallest id of those that end here."""

    __slots__ = ("edges", "least")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.least: int | None = None


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest prefix that both have."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Texts by their bytes; an edge carries all bytes up to the next place where texts part or end."""

    def __init__(self):
        self.root = Node()

    def insert(self, text: bytes, doc_id: int | None) -> Node:
        """The node where ``text`` ends. A null id leaves no trace there."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                end = Node()
                node.edges[text[at]] = (text[at:], end)
                node = end
                break
            label, below = edge
            if not text.startswith(label, at):
                same = _common(label, text[at:at + len(label)])
                fork = Node()
                fork.edges[label[same]] = (label[same:], below)
                node.edges[text[at]] = (label[:same], fork)
                label, below = label[:same], fork
            node, at = below, at + len(label)
        if doc_id is not None and (node.least is None or doc_id < node.least):
            node.least = doc_id
        return node


def _flag(batches: Iterator[pa.RecordBatch], names: list[str], by_range: bool) -> Iterator[pa.RecordBatch]:
    """Columns ``names`` with ``repeated`` set where a smaller id in the same trie has the same text.

    A trie ends after TRIE_BYTES; with ``by_range`` only where the prefix changes.
    """
    def finish(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        ends = [(i, trie.insert(t, i)) for r in rows
                for i, t in zip(r.column("doc_id").to_pylist(), r.column("text").cast(pa.binary()).to_pylist())]
        repeated = np.array([i is not None and i > end.least for i, end in ends], bool)
        start = 0
        for r in rows:
            flags = pa.array(repeated[start:start + r.num_rows])
            start += r.num_rows
            yield r.set_column(r.schema.get_field_index("repeated"), "repeated", flags).select(names)

    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).to_pylist()
        prefixes = batch.column("prefix").to_pylist() if by_range else range(len(lengths))
        start = 0
        for i, (length, prefix) in enumerate(zip(lengths, prefixes)):
            if size >= TRIE_BYTES and prefix != last:
                yield from finish([*held, batch.slice(start, i - start)])
                held, size, start = [], 0, i
            size, last = size + length, prefix
        held.append(batch.slice(start))
    if held:
        yield from finish(held)


def with_prefixes(rows: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``prefix``: first characters of ``text``, more of them where texts that share them are crowded."""
    length = FIRST
    rows = rows.withColumn("prefix", F.left("text", F.lit(length)))
    while length < LONGEST:
        crowded = rows.groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("bytes")).where(
            (F.col("bytes") > range_bytes) & (F.length("prefix") == length)).select("prefix", F.lit(True).alias("crowded"))
        crowded = saved(crowded)
        count = crowded.count()
        if not count:
            break
        length *= LONGER
        rows = rows.join(F.broadcast(crowded) if count <= BROADCAST_PREFIXES else crowded, "prefix", "left").withColumn(
            "prefix", F.when(F.col("crowded"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))).drop("crowded")
    return rows


def flag_repeated_texts(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``repeated`` in place of ``text``.

    A document is repeated when a smaller id has the same text anywhere in
    the table; null texts are empty ones. Rows that repeat an id and its
    text get the same flag, and a row without an id is never repeated nor makes others so.

    Each task first puts its own texts in tries, so that of a text with very
    many copies only a few go on. These are partitioned by ranges of
    prefixes; all texts with one prefix meet in one trie.
    """
    rows = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("repeated", F.lit(False))
    flags, columns = rows.drop("text"), rows.columns
    names = flags.columns
    own = rows.mapInArrow(lambda batches: _flag(batches, columns, False), rows.schema)
    own = saved(own.withColumn("text", F.when(~F.col("repeated"), F.col("text"))))
    left = with_prefixes(own.where("not repeated"), range_bytes).repartitionByRange("prefix").sortWithinPartitions("prefix")
    found = left.mapInArrow(lambda batches: _flag(batches, names, True), flags.schema)
    return found.unionByName(own.where("repeated").drop("text"))
