"""Predict the language of texts with error-correcting output codes."""

from __future__ import annotations

from itertools import product
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.packets import expand, squeeze
from cartoflow.llm.tables import fold, free_name, read_table
from cartoflow.llm.words import blocks, text_bytes

#: Labelled texts that the classifiers are fitted on, at most.
TRAINING_TEXTS = 3000
#: Letter triples are counted in so many bins.
BINS = 4096
#: Predictions below this score are flagged as ambiguous.
CLEAR_SCORE = 0.5
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def triples(texts: pa.Array) -> np.ndarray:
    """Unit vector of letter-triple frequencies (square roots) for each text."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, "").cast(pa.string()), " ", "")
    raw, offsets = text_bytes(padded)
    letters = _LETTERS[raw]
    bins = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    bins = (bins * np.uint32(2654435769)) >> np.uint32(32 - (BINS - 1).bit_length())
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = (doc[:-2] == doc[2:]) & (letters[1:-1] != 32)
    cells = np.bincount(doc[:-2][whole] * BINS + bins[whole], minlength=len(texts) * BINS)
    vectors = np.sqrt(cells.reshape(len(texts), BINS)).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """A word of +1 and -1 for each of ``n`` classes, far from all others.

    Few classes get every way to split them in two; more get the best of
    several random codes with about ten bits for each doubling.
    """
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(n - 1, 0)) if n < 2 or -1 in rest]
        return np.array(splits, dtype=np.float32).T.reshape(n, -1)
    rng = np.random.default_rng(7)
    codes = [rng.choice(np.float32([-1, 1]), (n, ceil(10 * log2(n)))) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * c.shape[1] * np.eye(n)))


def fit_bits(vectors: np.ndarray, bits: np.ndarray, steps: int = 120) -> np.ndarray:
    """Logistic classifiers, one for each column of ``bits``, by accelerated gradient steps."""
    weights = ahead = np.zeros((vectors.shape[1], bits.shape[1]), np.float32)
    for step in range(steps):
        slope = -bits / (1 + np.exp(np.clip(bits * (vectors @ ahead), -30, 30)))
        new = ahead - 4 * (vectors.T @ slope / len(vectors) + 1e-5 * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


class LanguageModel:
    """Binary classifiers, the codeword of each language and how far to trust each bit."""

    def __init__(self, vectors: np.ndarray, languages: np.ndarray):
        self.names, labels = np.unique(languages, return_inverse=True)
        self.code = codewords(len(self.names))
        self.weights = fit_bits(vectors, self.code[labels])
        right = (np.sign(vectors @ self.weights) == self.code[labels]).astype(np.float64)
        self.trust = np.stack([right[labels == i].mean(axis=0) for i in range(len(self.names))]) + 1e-6
        self.trust /= self.trust.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword by trust-weighted logistic loss, and its share among all languages."""
        margin = (triples(texts) @ self.weights).astype(np.float64)
        loss = np.stack([np.logaddexp(0, -margin * c) @ t for c, t in zip(self.code, self.trust)], axis=1)
        share = np.exp(-self.code.shape[1] * (loss - loss.min(axis=1, keepdims=True)))
        best = loss.argmin(axis=1)
        return self.names[best], 1 / share.sum(axis=1)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  rows: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on at most ``rows`` whole texts, spread evenly over the languages; None without any.

    Texts are drawn by a hash of their content, copies once. Their vectors are
    mostly zeros and reach the driver compressed.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("n")
    vector = F.arrow_udf(lambda texts: pa.array([squeeze(v) for v in triples(texts).astype(np.float16)], pa.binary()), "binary")
    drawn = known.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, "lang").withColumn("draw", draw)
    drawn = drawn.where(F.col("draw") < rows).dropDuplicates(["draw", "lang"]).orderBy("draw", "lang").limit(rows)
    found = drawn.select("lang", vector("text").alias("vector")).collect()
    if not found:
        return None
    vectors = np.stack([expand(r["vector"], np.float16) for r in found], dtype=np.float32)
    return LanguageModel(vectors, np.array([r["lang"] for r in found]))


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: (lang, score, ambiguous).

    Texts that are null or have no letter are UNKNOWN with score 0; so are
    all texts without a model. Whole texts are read. If ``docs`` has a column
    ``language``, the new one is ``language_2``.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        batch = pa.record_batch([texts], ["text"])
        for rows in (r.slice(i, 256) for r in blocks(batch) for i in range(0, r.num_rows, 256)):
            name, score = model.predict(rows.column(0))
            names.append(name)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names or [[]]), pa.string()), pa.array(
            np.concatenate(scores or [[]]), pa.float64())], fields=list(kind))

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is not None:
        guess = F.arrow_udf(predict, "lang string, score double")(F.col(text))
        unknown = F.when(F.col(text).rlike(r"\p{L}"), guess).otherwise(unknown)
    name = free_name(docs, "language")
    return docs.withColumn(name, unknown).withColumn(
        name, F.col(name).withField("ambiguous", F.col(name)["score"] < CLEAR_SCORE))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents with letters; a missing ``lang`` is filled in with the predicted language.

    Only texts that are null or have no letter are rejected. No prediction
    rejects a text, ambiguous ones stay too. If no document has a ``lang`` to
    learn from, it stays missing.
    """
    model, written = fit_languages(docs), docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return written
    found = with_language(written, model)
    return found.withColumn("lang", F.coalesce("lang", F.col(free_name(docs, "language"))["lang"])).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: (doc_id, held_out, lang_pred, score, ambiguous).

    One fold of the ids is held out of the fitting, to measure accuracy on.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id")) == 0
    found = with_language(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))
