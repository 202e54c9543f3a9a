"""Token counts against the tokenizer's library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from cartoflow.llm.tokens import SAFE, load_counter, with_token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="no tokenizer files")

# Made up for the test: special strings, marks that join the letter before them, text without spaces.
ODD = ["", " ", "Hello  World", "it's we'll 123abc", "a<|endoftext|>b <|startoftext|>", "é ́x", " 　 x",
       "x" * 9000, "1 2 3 " * 3000, "ab cd, ef. " * 4000, "中文" * 5000, "\U0001f600 ok " * 900, "A B" * 30000]


def test_counts_equal_those_of_whole_texts(spark):
    whole = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    rows = [(i, t, 7) for i, t in enumerate(ODD + ODD[:3])] + [(90, None, 7)]
    got = with_token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    assert {r.n_tokens for r in got} == {7}
    assert [r.n_tokens_2 for r in got] == [len(whole.encode(t or "", add_special_tokens=False)) for _, t, _ in rows]
    empty = with_token_counts(spark.createDataFrame([], "text string"))
    assert empty.columns == ["text", "n_tokens"] and empty.count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_cuts_change_no_count(name):
    count = load_counter(f"$TOKENIZER_DIR/{name}")
    for text in ODD:
        cut = SAFE.split(text)
        assert "".join(cut) == text
        if not text.startswith(" "):
            assert sum(count(cut)) == count([text])[0]
