"""Phrases and scores against a plain count of every phrase."""
import random
import re
from collections import Counter, defaultdict

from martkit.llm import collocations

SCHEMA = "text string, lang string, n long, phrase string, word string, a int"


def recount(rows, min_count, longest, most, covered):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if (q := p[i:i + k]) in found and 100 * a >= covered * found[q]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def documents(seed):
    draw = random.Random(seed)
    sets = ["new york city hall".split(), "a a a".split(), "Éa éa".split(), "x\x00 x \x00".split(" "), "of the".split(), ["long" * 9, "long" * 9 + "er"]]
    rows = []
    for _ in range(400):
        words = []
        for _ in range(draw.randrange(12)):
            words += draw.choice(sets) if draw.random() < 0.6 else draw.choices("the of to a York Hall".split(), k=3)
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ". "]) for w in words)
        rows.append((text, draw.choice(["en", "en", "de", "", None])))
    return rows + [(None, "en"), ("", "fr"), (" ,. ", None), ("new york " * 3000, "en")] + [rows[0]] * 9


def test_phrases_equal_a_plain_count(spark):
    for seed, covered, most in ((1, 100, 2000), (2, 60, 7)):
        rows = documents(seed)
        df = spark.createDataFrame([(*r, 1, "clash", "clash", 2) for r in rows], SCHEMA).repartition(5)
        found = collocations.find_collocations(df, 20, 5, most, covered)
        assert sorted(tuple(r) for r in found.collect()) == recount(rows, 20, 5, most, covered)


def test_full_filters_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)  # every key passes
    rows = documents(3)[:150]
    df = spark.createDataFrame([(*r, 1, "", "", 2) for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in collocations.find_collocations(df, 10).collect()) == recount(rows, 10, 5, 2000, 100)


def test_no_rows_and_no_frequent_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([("one two", "en", 1, "", "", 1)], SCHEMA)
    assert collocations.find_collocations(few).count() == 0
