"""The whole pipeline on a small table with odd rows and columns that its steps use themselves."""

import pytest

from cartoflow.session import new_work_path

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = ("cuts", "mix_copies", "language", "turn", "batch", "place", "n_words", "n_removed", "personal_data", "slot", "doc", "key")


def made_documents():
    """Texts in two languages with a common line, near copies, repeated rows and texts without words."""
    rows = []
    for i in range(60):
        lang, word = ("en", "the house of number") if i % 2 else ("de", "das Haus mit der Nummer")
        text = " ".join(f"{word} {i * 31 + k}" for k in range(12 + i)) + "\nAccept all cookies"
        rows.append((i, text, lang if i % 7 else None, f"s{i % 12}", len(text)))
    rows += [(100, rows[0][1].replace("Nummer 5", "Nummer fünf", 1), "de", "s0", 9), rows[3], rows[3]]
    return rows + [(101, None, "en", "s1", 0), (102, "", None, None, 0), (103, "12 !?", "en", None, 5), (104, "one word", None, None, 8)]


def run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = new_work_path(spark, "tables")
    docs.selectExpr("*", *(f"concat('{c}', doc_id) as {c}" for c in COLUMNS)).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_columns_keep_their_values(spark):
    result = run(spark, made_documents())
    got = result.collect()
    assert {"slot_2", "n_words_2", "batch_2", "place_2", "padded_length"} <= set(result.columns)
    assert all(r[c] == f"{c}{r.doc_id}" for r in got for c in COLUMNS)
    ids = {r.doc_id for r in got}
    assert not ids & {100, 101, 102, 103}
    assert {r.source for r in got} == {None, *(f"s{i}" for i in range(12))}  # the mix thins sources out, but takes some of each
    assert all(r.lang in ("en", "de") for r in got)
    assert len({r.text for r in got if "cookies" in r.text}) == 1


def test_an_empty_table(spark):
    assert run(spark, []).count() == 0


def test_steps_hand_over_small_plans(spark):
    """The driver holds each plan whole, so a step must not carry all the steps before it along."""
    folder = new_work_path(spark, "plans")
    spark.createDataFrame(made_documents(), "doc_id long, text string, lang string, source string, n_chars long").write.parquet(folder)
    docs = spark.read.parquet(folder)
    for stage, most in ((corpus_pipeline.one_of_each, 8), (corpus_pipeline.mixed, 12), (corpus_pipeline.packed, 12)):
        plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") <= most, stage.__name__
