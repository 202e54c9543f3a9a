"""Text scores against the same model built with dictionaries."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from cartoflow.llm.words import PIECE_BYTES, word_codes


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def grams_of(text, n):
    tokens = [""] * (n - 1) + words_of(text) + [""]
    return list(zip(*(tokens[i:] for i in range(n))))


def test_a_word_has_one_code_wherever_it_stands():
    long = "x" * (PIECE_BYTES + 5)
    words = ["a", "Bc", long, "é"] * 3 + ["word"] * PIECE_BYTES
    alone = {w: word_codes(pa.array([w])).codes[0] for w in set(words)}
    found = word_codes(pa.array([None, " \t".join(words[:5]), "", "\n" + " ".join(words[5:])]))
    assert found.first.tolist() == [0, 0, 5, 5, len(words)]
    assert found.codes.tolist() == [alone[w] for w in words]
    assert len(set(alone.values())) == len(alone)
