"""Find short license notices in texts, allowing for small edits."""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.tables import free_name, read_table

#: Phrases that name a license when their words stand side by side.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices that are also found with one edit for every EDIT_EVERY characters.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu library general public license": "lgpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
}
EDIT_EVERY = 12
#: Words a few edits away from another license's; like numbers, they must stand unchanged.
EXACT_WORDS = {"mit", "nc"}

_WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass
class Notice:
    """A notice with the pattern that checks a candidate, its pieces and a pattern for each of its words."""

    label: str
    phrase: str
    edits: int
    pattern: regex.Pattern
    pieces: list[tuple[int, str]]
    words: list[regex.Pattern]

    def says(self, found: str) -> bool:
        """Whether a match has the notice's words, each with few edits, or just other spaces between them."""
        words = found.split()
        if len(words) != len(self.words):
            return "".join(words) == self.phrase.replace(" ", "")
        return all(pattern.fullmatch(word) for pattern, word in zip(self.words, words))


def _edits_of(word: str) -> int:
    return 0 if word.isdigit() or word in EXACT_WORDS else (len(word) + 1) // 4


def notices(phrases: dict[str, str]) -> list[Notice]:
    """Split each phrase so that ``edits`` edits leave at least one piece untouched."""
    out = []
    for phrase, label in phrases.items():
        phrase = phrase.encode().decode("latin-1")
        edits = len(phrase) // EDIT_EVERY
        cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
        words = [regex.compile(f"(?:{regex.escape(word)}){{e<={_edits_of(word)}}}") for word in phrase.split()]
        out.append(Notice(label, phrase, edits, regex.compile(f"(?b) (?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}} "),
                          [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])], words))
    return out


class NoticeSearch:
    """Searches texts whose words are lower-cased and joined by single spaces."""

    def __init__(self, exact: dict[str, str], fuzzy: dict[str, str]):
        self.exact = {f" {k} ": v for k, v in exact.items()}
        self.notices = notices(fuzzy)
        pieces: dict[str, list[tuple[Notice, int]]] = {}
        for notice in self.notices:
            for at, piece in notice.pieces:
                pieces.setdefault(piece, []).append((notice, at))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def fuzzy(self, text: str) -> list[tuple[int, int, str, int]]:
        """(start, end, label, edits) of each notice; of overlapping ones the nearest wins."""
        found, done = set(), {}
        for last, (length, uses) in self.seeds.iter(text):
            for notice, at in uses:
                first = done.get(notice.phrase, 0)
                if last + 1 - length < first:
                    continue
                start = max(first, last - length - at - notice.edits)
                stop = start + len(notice.phrase) + 2 * notice.edits + 2
                # The spaces around a notice belong to the match, so it begins and ends with whole words.
                if (match := notice.pattern.search(text, start, stop)) and notice.says(match[0]):
                    found.add((sum(match.fuzzy_counts), match.start() + 1, match.end() - 1, notice.label))
                    done[notice.phrase] = match.end() - 1
        kept: list[tuple[int, int, str, int]] = []
        for edits, start, end, label in sorted(found):
            if all(end <= a or start >= b for a, b, _, _ in kept):
                kept.append((start, end, label, edits))
        return kept

    def search(self, text: str) -> list[dict]:
        """Spans of one text, in words counted from 0."""
        spans = []
        for phrase, label in self.exact.items():
            at = text.find(phrase)
            while at >= 0:
                spans.append((at, at + len(phrase) - 1, label, 0, True))
                at = text.find(phrase, at + 1)
        spans += [(a, b, label, edits, False) for a, b, label, edits in self.fuzzy(text)]
        out, words, counted = [], 0, 0
        for start, end, label, edits, exact in sorted(spans):
            words += text.count(" ", counted, start + 1)
            counted = start + 1
            first = words - 1 if text[start] == " " else max(words - 1, 0)
            out.append({"label": label, "word": first, "words": text.count(" ", start + 1, end) + 1, "edits": edits,
                        "exact": exact, "score": 1 - edits / max(end - start, 1)})
        return out


SPAN = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64()),
                  ("exact", pa.bool_()), ("score", pa.float64())])


def find_licenses(docs: DataFrame, text: str = "text", exact: dict[str, str] | None = None,
                  fuzzy: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: (n_words, spans).

    Words are runs of letters, digits and non-ASCII characters; A-Z are
    lower-cased. A span has its label, first word, number of words, edits,
    whether it is one of the ``exact`` phrases, and a score. A ``fuzzy``
    notice is cut into one piece more than it may have edits, so one piece
    must occur unchanged; around each such piece the whole notice is matched
    with bounded errors, none of them in numbers, very short words and
    EXACT_WORDS, and no word may be missing or more. Null and empty texts have
    no words and no spans. If ``docs`` has a column ``licenses``, the new one is ``licenses_2``.
    """
    exact, fuzzy = PHRASES if exact is None else exact, NOTICES if fuzzy is None else fuzzy

    def scan(batches):
        search = NoticeSearch(exact, fuzzy)
        for texts in batches:
            counts, spans = np.zeros(len(texts), np.int64), []
            for i, value in enumerate(texts.cast(pa.large_binary())):
                words = (value.as_py() or b"").translate(_WORD_BYTES).split()
                counts[i] = len(words)
                spans.append(search.search(f" {b' '.join(words).decode('latin-1')} ") if words else [])
            yield pa.StructArray.from_arrays([pa.array(counts), pa.array(spans, pa.list_(SPAN))], ["n_words", "spans"])

    kind = "n_words long, spans array<struct<label:string,word:long,words:long,edits:long,exact:boolean,score:double>>"
    return docs.withColumn(free_name(docs, "licenses"), F.arrow_udf(scan, kind, F.ArrowUDFType.SCALAR_ITER)(F.col(text)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document, exact phrases and all notices apart."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("licenses.spans")
    exact = F.filter(spans, lambda s: s["exact"])

    def labels(chosen):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(chosen, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("score"))
