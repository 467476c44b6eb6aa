import random

from martkit.llm import decontamination, jobs
from martkit.llm.decontamination import common_subsequence, find_benchmark_items


def test_common_subsequence_equals_the_full_table():
    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 12)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert common_subsequence(a, b) == row[-1]


def test_items_are_found_word_for_word_and_reworded(spark, sf001, monkeypatch):
    docs, benchmark = jobs.documents(spark, sf001), spark.read.parquet(f"{sf001}/benchmark.parquet")
    items = {r.item_id: r.text for r in benchmark.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    exact = {(d, i) for d, t in texts.items() for i, x in items.items() if x in (t or "")}
    # Reworded copies made up for the test: every eighth word is replaced, in the middle of a clean text.
    clean = next(t for d, t in texts.items() if t and len(t.split()) > 300 and not any((d, i) in exact for i in items)).split()
    reworded = []
    for i, x in items.items():
        words = [w if k % 8 else "other" for k, w in enumerate(x.split(), 1)]
        reworded.append((10_000 + i, " ".join(clean[:150] + words + clean[150:300]), 0.5))
    odd = [(20_000, None, None), (20_001, "", None), (20_002, " \n", None)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(reworded + odd, "doc_id long, text string, cosine double").drop("cosine"))
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 25)
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(more, benchmark).collect()}
    assert exact <= found
    assert len({(10_000 + i, i) for i in items} & found) >= 0.9 * len(items)
    assert len({d for d, _ in found if d < 10_000} - {d for d, _ in exact}) <= 3
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_long_items_are_found_too(spark, sf001):
    # Items made up for the test: words of the documents in random order, put into a clean text whole
    # or with every fifth word replaced.
    rng = random.Random(3)
    texts = [r.text.split() for r in jobs.documents(spark, sf001).orderBy("doc_id").collect() if r.text]
    words, long = [w for t in texts for w in t], [t for t in texts if len(t) > 300]
    items = {i: rng.choices(words, k=250) for i in range(40)}
    docs = []
    for i, item in items.items():
        around = rng.choice(long)
        at = rng.randrange(100, 200)
        held = item if i < 20 else [w if k % 5 else "other" for k, w in enumerate(item)]
        docs.append((i, " ".join(around[:at] + held + around[at:300])))
    more = jobs.documents(spark, sf001).selectExpr("doc_id + 1000000 AS doc_id", "text").union(
        spark.createDataFrame(docs, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(more, benchmark).collect()}
    assert {(i, i) for i in range(20)} <= found
    assert len({(i, i) for i in range(20, 40)} & found) >= 18


def test_words_of_every_document_have_a_direction(spark):
    # Texts made up for the test: each document has words of its own, and each item is one of them.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(6000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(texts[::200], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(i, i) for i, _ in texts[::200]}
