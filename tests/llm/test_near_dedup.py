import itertools
import random
import re

import numpy as np

from martkit.llm.hashing import mix
from martkit.llm.near_dedup import near_duplicates, sketch


def brute_force(rows, width, percent):
    """Expected (n_shingles, component, kept) by comparing every two documents."""
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            ra, rb = sorted((root(a), root(b)))
            group[rb] = ra
    return {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}


def made_up_docs():
    """Invented texts: copies, chains of close copies, short, empty, null and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ["", None, "   \t\n", "one", "ONE", "one two", "One  Two", "é x y", "É x y"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([12, 60, 150]))
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            base = copy if rng.random() < 0.5 else base
            texts.append("\n".join(copy))
    texts.append(" ".join(rng.choices(vocabulary, k=30_000)))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_equal_a_comparison_of_every_two_documents(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component string, i int")
    for width in (2, 5):
        found = near_duplicates(docs, width=width)
        assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        assert {tuple(r) for r in found.collect()} == brute_force(rows, width, 80)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("martkit.llm.near_dedup.BLOCK_SHINGLES", 300)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, width=2).collect()} == brute_force(rows, 2, 80)


def test_no_rows_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in sorted(found, key=str)] == [
        (4, 4, True), (4, 4, True), (None, None, True), (None, 4, False)]


def test_sketches_estimate_resemblance():
    rng = np.random.default_rng(3)
    for n in (1, 3, 40, 700):
        values = mix(rng.integers(0, 2**62, 2 * n).astype(np.uint64))
        a, b = values[:n + n // 2], values[n // 2:]
        same = (sketch(a) == sketch(b)).mean()
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(same - exact) < 0.15
        assert (sketch(a) == sketch(np.flip(a))).all()
