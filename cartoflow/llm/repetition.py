"""Find stretches of a text that repeat the same words over and over, and collapse them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartoflow.llm.tables import free_name
from cartoflow.llm.words import blocks, joined_codes, mix64

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Text bytes that are searched at once.
BLOCK_BYTES = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs (start, length, period) of a sequence of numbers, by start and period.

    Every word that occurred before, ``lag`` words earlier, makes the match on
    the diagonal of that lag one word longer; a diagonal that ends after
    enough words is a run. Only matches that can belong to a run are
    followed: one with a lag from n up to 2 n lasts for 3 n words, so
    the 3 n words from here on must have occurred before. As the runs' periods are the smallest
    ones, the nearest such occurrence is the only one that counts. The
    matches of each doubling of the lag are therefore no more than the words.
    """
    codes = joined_codes(mix64(words.astype(np.uint64)), 3)
    at, size, lag = np.arange(len(codes)), 3, 1
    found = [np.empty((3, 0), np.int64)]
    while len(at):
        here = at[np.argsort(codes[at], kind="stable")]
        same = codes[here[1:]] == codes[here[:-1]]
        word, lags = here[1:][same], (here[1:] - here[:-1])[same]
        near = (lags >= lag) & (lags < 2 * lag)
        order = np.argsort(word[near])
        word, lags = word[near][order], lags[near][order]
        ends = np.flatnonzero((np.diff(word) != 1) | (np.diff(lags) != 0)) + 1
        first, last = np.append(0, ends)[:len(word)], np.append(ends, len(word))[:len(word)] - 1
        length = word[last] - word[first] + size + lags[first]
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * lags[first])
        found.append(np.stack([word[first] - lags[first], length, lags[first]])[:, long])
        # Twice as many words occurred before only where both halves did.
        again = np.zeros(len(here), bool)
        again[1:] |= same
        again[:-1] |= same
        at = np.sort(here[again])
        half = np.searchsorted(at, at + size)
        at = at[(half < len(at)) & (at[np.minimum(half, len(at) - 1)] == at + size)]
        codes[at] = mix64(codes[at] * _FACTOR + codes[at + size])
        size, lag = 2 * size, 2 * lag
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse(texts: pa.Array) -> pa.StructArray:
    """(runs, text) of each text; ``text`` has its words joined by one space, each run cut to its first period."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    words, cuts = split.flatten(), split.offsets.to_numpy()
    cuts = cuts - cuts[0]
    full = pc.greater(pc.binary_length(words), 0)  # spaces at the ends of a text leave empty words
    cuts = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[cuts]
    words = words.filter(full)
    encoded = words.dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.int64)
    # The same word has another number in another text, so no match leaves its text.
    start, length, period = periodic_runs(numbers + np.repeat(np.arange(len(texts)), np.diff(cuts)) * len(encoded.dictionary))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[cuts], pa.int32()), words.filter(pa.array(kept)))
    owner = np.searchsorted(cuts, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - cuts[owner]), pa.array(length), pa.array(period)], fields=list(RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, cuts), pa.int32()), runs)
    return pa.StructArray.from_arrays([runs, pc.binary_join(left, " ")], ["runs", "text"])


def collapse_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``repetition``: (runs, text).

    A run (start, length, period) is a stretch of words, numbered from 0, that
    repeats with its smallest period, MIN_PERIODS times and MIN_WORDS words
    at least, and that cannot be made longer. ``text`` is the text without the
    words that lie in a run after its first period. Null and empty texts have
    no runs and an empty text. If ``docs`` has a column ``repetition``, the
    new one is ``repetition_2``.
    """
    def search(texts: pa.Array) -> pa.Array:
        parts = [collapse(rows.column(0)) for rows in blocks(pa.record_batch([texts], ["text"]), limit=BLOCK_BYTES)]
        return pa.concat_arrays(parts) if parts else collapse(texts)

    kind = "runs array<struct<start:long,length:long,period:long>>, text string"
    return docs.withColumn(free_name(docs, "repetition"), F.arrow_udf(search, kind)(F.col(text)))


def repetition_digest(docs: DataFrame) -> DataFrame:
    """The strongest run of every document and digests of all runs and of the text left.

    Gives (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256). The strongest run has the most periods; of several, the
    first and then the shortest period.
    """
    found = collapse_repetition(docs.select("doc_id", "text"))
    runs = F.col("repetition.runs")
    # Quotients of whole numbers below 2 ** 26 differ as doubles whenever they differ at all.
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("strength"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), F.col(
        "repetition.text").alias("text")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
