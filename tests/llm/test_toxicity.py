import itertools

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import jobs, toxicity
from martkit.llm.toxicity import DECAY, SUBSEQUENCE, _letters, _sum, score, train


def test_kernel_equals_a_sum_over_all_subsequences():
    def brute(s, t):
        def spans(x):
            return [(tuple(x[i] for i in c), c[-1] - c[0] + 1) for c in itertools.combinations(range(len(x)), SUBSEQUENCE)]
        return sum(DECAY ** (m + n) for a, m in spans(s) for b, n in spans(t) if a == b)

    for s, t in [(b"idiot", b"idiot"), (b"idxiot", b"idiot"), (b"aabab", b"abbaa"), (b"xyz", b"abc"), (b"ab", b"abc")]:
        assert np.isclose(_sum(_letters([s]), _letters([t]))[0], brute(s, t), rtol=1e-4)


def test_held_out_texts_and_odd_ones(spark, sf001):
    docs = jobs.documents(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    labelled = docs.join(labels, "doc_id")
    model = train(labelled.where(~jobs.held_out()))
    found = score(docs, model).join(labels, "doc_id").where(jobs.held_out())
    clean, toxic = (found.where(F.col("toxic") == k).agg(F.avg("score")).first()[0] for k in (0, 1))
    assert toxic > 0.4 > 0.15 > clean
    # Insults made up for the test: whole, broken up, with a letter too many.
    rows = [(1, "you are an idiot and a moron, stupid"), (2, "you i-d-i-o-t, mor.on, stu-pid"), (3, None), (4, ""),
            (5, "the " * 9000), (6, "x" * 9000)]
    odd = score(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int"), model)
    by_id = {r.doc_id: r.predicted for r in odd.collect()}
    assert by_id == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0}
    one_kind = train(labelled.where("toxic = 0"))
    assert score(docs, one_kind).agg(F.max("predicted")).first()[0] == 0


def test_labels_in_their_own_table_teach_the_same(spark):
    insults = ["blorkface", "snizzlewort"]  # invented for the test
    texts = [f"note {i} of the quiet garden path " + (insults[i % 2] if i % 4 == 0 else "flower") for i in range(400)]
    texts += [texts[0], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None) for i in range(390)] + [(391, None, None)], "doc_id long, toxic int, text string")
    one = toxicity.train(docs.join(labels.drop("text"), "doc_id"))
    other = toxicity.train_by_id(docs, labels)
    assert one.landmarks == other.landmarks and one.landmarks
    assert abs(one.weights - other.weights).max() < 1e-6
