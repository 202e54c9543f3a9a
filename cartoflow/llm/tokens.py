"""Count the tokens of texts with a tokenizer's own library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.tables import free_name, read_table
from cartoflow.llm.words import blocks

#: Tokenizer that documents are counted with; the folder is named by the environment of each worker.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
#: Documents with more tokens are over the limit of a training window.
WINDOW = 2048
#: Bytes of texts that are cut at once, and characters that are encoded at once.
BLOCK_BYTES, BATCH_CHARS = 1_000_000, 256 * 1024
#: Counts of pieces that a worker remembers, at most, before it starts again.
REMEMBERED = 1_000_000
#: No token reaches over a single space between two letters.
SAFE = re.compile("(?<=[A-Za-z])(?= [A-Za-z])")


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from pieces of text to their numbers of tokens.

    ``path`` names a file of the tokenizers (.json) or sentencepiece (.model)
    library. Variables of the environment in it are filled in here, on the worker.
    """
    path = os.path.expandvars(path)
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        # The library puts a space before every piece, so the one at the cut goes.
        return lambda texts: [len(ids) for ids in model.encode([t.removeprefix(" ") for t in texts], num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def batches_of(pieces: Iterable[str]) -> Iterator[list[str]]:
    """Runs of pieces with about BATCH_CHARS characters, whatever their lengths."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_texts(texts: pa.Array, count: Callable[[list[str]], list[int]], known: dict[str, int]) -> list[int]:
    """Tokens of each text, cut at every safe place; each different piece is encoded once and kept in ``known``."""
    cut = [SAFE.split(t.as_py().decode("utf-8", "replace")) for t in pc.fill_null(texts, "").cast(pa.large_binary())]
    if len(known) > REMEMBERED:
        known.clear()
    for batch in batches_of(set().union(*cut) - known.keys()):
        known.update(zip(batch, count(batch)))
    return [sum(map(known.__getitem__, pieces)) for pieces in cut]


def with_token_counts(docs: DataFrame, tokenizer: str = TOKENIZER, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each whole text, without added special tokens.

    Special strings inside a text count as the library's default has it. Only
    the lengths leave the workers. Null and empty texts have no tokens. If
    ``docs`` has a column ``n_tokens``, the new one is ``n_tokens_2``.
    """
    def encode(batches):
        count, known = load_counter(tokenizer), {}
        for texts in batches:
            rows = blocks(pa.record_batch([texts], ["text"]), limit=BLOCK_BYTES)
            yield pa.array([n for r in rows for n in count_texts(r.column(0), count, known)], pa.int64())

    return docs.withColumn(free_name(docs, "n_tokens"), F.arrow_udf(encode, "long", F.ArrowUDFType.SCALAR_ITER)(F.col(text)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens: (doc_id, n_bytes, n_tokens, over_limit)."""
    docs = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > WINDOW).alias("over_limit"))
