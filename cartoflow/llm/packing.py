"""Pack documents into training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.mixing import in_schedule
from cartoflow.llm.tables import read_table, running_total, saved, spread_out, word_count

#: Lengths that batches are padded to, at most so many.
BUCKETS = 16
#: Words in a batch, padding included.
BATCH_WORDS = 65536
#: Lengths up to this are counted one by one, longer ones in steps of 1/64 of a power of two.
EXACT_LENGTHS = 1024
#: Slots of the mix whose documents are put in order by one task.
SLOTS = 4096


def _bin(length: Column) -> Column:
    """Lengths that share a bar of the histogram: 64 bars for each doubling."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 6)
    return F.when(length <= EXACT_LENGTHS, length.cast("double")).otherwise(F.floor(length / step) * step)


def best_bounds(lengths: np.ndarray, counts: np.ndarray, words: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths with the least padding for a histogram sorted by length.

    Dynamic programming over the bars: ``cost[j]`` is the least padding of
    the first ``j`` bars in the buckets used so far.
    """
    n = len(lengths)
    docs, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(words)])
    cost = np.full(n + 1, np.inf)
    cost[0], cuts = 0, []
    for _ in range(min(buckets, n)):
        new, cut = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            padding = cost[:j] + lengths[j - 1] * (docs[j] - docs[:j]) - (total[j] - total[:j])
            i = int(np.argmin(padding))
            if padding[i] < new[j]:
                new[j], cut[j] = padding[i], i
        cost = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack(docs: DataFrame, length: str, order: Column, cell: Column | None = None, buckets: int = BUCKETS,
         batch_words: int = BATCH_WORDS) -> DataFrame:
    """``docs`` with (padded_length, batch, place): where each document is trained.

    The histogram of all lengths, at most 64 bars per doubling, gives the
    ``buckets`` lengths with the least padding. Inside a bucket, documents
    in the order of ``order`` fill batches whose padded size stays within
    ``batch_words``; a longer document is a batch of its own. ``cell`` is a
    number that rises with the order and cuts it into ranges of bounded size;
    by default ``order`` is a 64-bit hash. Null lengths count as 0. If
    ``docs`` has one of the new columns, the name of the new one ends in ``_2``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"),
                       order.alias("order"), (F.shiftright(order, 52) if cell is None else cell).alias("cell"))
    counted = saved(rows.groupBy("length").agg(F.count("*").alias("n")))
    bars = counted.groupBy(_bin(F.col("length")).alias("bar")).agg(F.max("length").alias("longest"), F.sum("n").alias("n"), F.sum(
        F.col("length") * F.col("n")).alias("words")).orderBy("longest").collect()
    table = np.array([(b["longest"], b["n"], b["words"]) for b in bars], dtype=np.float64).reshape(-1, 3)
    bounds = best_bounds(*table.T, buckets) or [0]
    limits = F.array(*(F.lit(b).cast("long") for b in bounds))
    padded = F.element_at(F.filter(limits, lambda b: b >= F.col("length")), 1)
    # Joined by length, so that a length computed from a text is not computed again for each bucket.
    rows = rows.join(counted.select("length", padded.alias("padded")), "length")
    rows = running_total(rows, ["padded"], F.col("cell"), ["order", "length"], F.lit(1), "turn")
    room = F.greatest(F.floor(F.lit(batch_words) / F.greatest("padded", F.lit(1))), F.lit(1))
    return spread_out(rows, docs, padded_length=F.col("padded"), batch=F.floor(F.col("turn") / room), place=F.col("turn") % room)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Documents with their slot in the mix of sources, length in words and place in the batches.

    Batches follow the slots, so each has the sources in proportion.
    """
    rows = in_schedule(docs)
    slot, length = rows.columns[-2:]
    return pack(rows, length, F.struct(F.col(slot), F.xxhash64("doc_id", "text")), F.floor(F.col(slot) / SLOTS))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch of every document: (doc_id, n_words, padded_length, batch, place)."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", word_count(F.col("text")).alias("n_words"), F.xxhash64("doc_id", "text").alias("shuffled"))
    return pack(docs, "n_words", F.col("shuffled")).drop("shuffled")
