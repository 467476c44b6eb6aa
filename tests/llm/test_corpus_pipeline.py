"""Stages on rows with odd ids, nulls and extra columns: what a stage keeps stays as it was."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed int, own string"


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(1)
    words = {"en": "the of and house river walks under green light often".split(),
             "fr": "le la et maison rivière marche sous verte lumière souvent".split()}
    rows = []
    for i in range(300):
        lang = draw.choice(["en", "fr"])
        text = "\n".join(" ".join(draw.choices(words[lang], k=draw.randrange(8, 20))) for _ in range(draw.randrange(1, 6)))
        rows.append((i, text, lang, f"{lang}-source", len(text), 1, ""))
    text = rows[0][1]
    rows += [(None, "la maison verte et la rivière sous la lumière " * 3, "fr", "no id", 1, 1, ""), (7, "the house of the river and the green light", "en", "again", 1, 1, ""),
             (400, None, "en", "null", None, 1, ""), (401, "", None, None, 0, 1, ""), (402, text, "en", "copy", 1, 1, ""), (403, "12 34 !!", "en", "none", 1, 1, "")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_line_stage_keeps_each_rows_own_columns(spark, documents, sf001):
    kept = pipeline.remove_repeated_lines(spark, documents, sf001).collect()
    found = {(r.doc_id, r.lang, r.source) for r in kept}
    assert (None, "fr", "no id") in found and {(7, "en", "again")} < found
    assert found <= {(r.doc_id, r.lang, r.source) for r in documents.collect()}
    assert all(r.n_chars == len(r.text) for r in kept)
    assert 402 not in {r.doc_id for r in kept}  # all its lines stand in document 0


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_every_stage_takes_odd_rows_and_no_rows(spark, documents, sf001, name, stage):
    for docs in (documents, documents.limit(0)):
        out = stage(spark, docs, sf001)
        ids = {r.doc_id for r in out.select("doc_id").collect()}
        assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        if name != pipeline.STAGES[-1][0]:
            assert out.columns == pipeline.COLUMNS
