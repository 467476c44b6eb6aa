import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import jobs
from martkit.llm.language_id import LONGEST_RUN, identify, runs, train, words_of


def test_held_out_documents_are_recognised(spark, sf001):
    found = jobs.document_languages(spark, sf001).alias("p").join(jobs.documents(spark, sf001), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_new_words_short_texts_and_texts_without_letters(spark):
    rows = [("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("x", None)] * 3
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["gardens", "Hausgarten und", None, "", "12 + 3 = ?", "…—…", "日本", "the " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    found = [r.lang_pred for r in identify(docs, model).orderBy("doc_id").collect()]
    assert found[:6] == ["en", "de", "und", "und", "und", "und"]
    assert found[6] in ("de", "en") and found[7] == "en"
    empty = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(docs, empty).collect()} == {"und"}


def test_scores_equal_a_plain_count_of_words_and_character_runs(spark):
    rows = [("École école maison", "fr"), ("maison rivière", "fr"), ("школа дом река", "ru"), ("дом дом школа", "ru"),
            ("school house river", "en"), ("House house", "en")]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["en", "fr", "ru"]

    def logs(x, parts):
        known = {p for text, _ in rows for p in parts(text)}
        total = sum(np.array([sum(parts(text).count(p) for text, lang in rows if lang == name) for name in model.languages]) + 0.1
                    for p in known)
        own = np.array([sum(parts(text).count(x) for text, lang in rows if lang == name) for name in model.languages]) + 0.1
        found = np.log(own / total)
        return (found - found.mean()) if x in known else None

    for word in ["école", "maison", "дом", "house", "домик", "écolier", "housing", "xx"]:
        expected = logs(word.encode(), words_of)
        for n in range(LONGEST_RUN, 0, -1):
            if expected is None:
                held = [found for r in runs(word.encode(), n)
                        if (found := logs(r, lambda text, n=n: [r for w in words_of(text) for r in runs(w, n)])) is not None]
                expected = np.mean(held, 0) if held else None
        assert np.allclose(model.score(word.encode()), expected, atol=1e-5), word


def test_training_holds_few_strings_at_a_time(spark):
    rng = random.Random(5)
    texts = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(500)), "en") for _ in range(80)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    tracemalloc.start()
    try:
        model = train(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.words.logs) > 39_000
    assert peak < 50e6, peak
