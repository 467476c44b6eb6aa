"""Targets against filling up source by source; samples against their targets."""
import random
import re
from fractions import Fraction

import numpy as np

from martkit.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, id string, bucket int, each int, weight int"


def fill_up(sizes, weights, share, most):
    """Share by weight, stop the sources that are full, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, target, going = Fraction(share) * sum(sizes.values()), {}, set(names)
    while going:
        level = rest / sum(weight[s] for s in going)
        full = {s for s in going if level * weight[s] >= most * sizes[s]}
        for s in full or going:
            target[s] = most * sizes[s] if full else level * weight[s]
            rest -= target[s]
        going -= full or going
    return target


def rows(texts_and_sources):
    return [(i, t, s, 1, "clash", 2, 3, 4) for i, (t, s) in enumerate(texts_and_sources)]


def documents(draw, n, sources):
    return [(" ".join(["w"] * int(draw.lognormvariate(4, 1.5))), draw.choice(sources)) for _ in range(n)]


def test_every_source_gives_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET", 700)  # several buckets and rounds
    draw = random.Random(1)
    given = documents(draw, 4000, ["hot"] * 5 + ["a", "b", "Z", "é", None])
    given += [(None, "a"), ("", "a"), (" \t\n", None), (None, "no words"), ("one\x00word x two", "small")]
    df = spark.createDataFrame(rows(given), SCHEMA)
    found = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(given)))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (t, _) in enumerate(given)}
    of = {s: [i for i, x in enumerate(given) if x[1] == s] for _, s in given}
    target = fill_up({s: sum(size[i] for i in ids) for s, ids in of.items()}, (5, 2, 1), 1.5, 2)
    for r in found:
        assert (r.size, r.source) == (size[r.doc_id], given[r.doc_id][1])
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
        assert r.source_size == sum(size[i] for i in of[r.source]) and abs(r.target - target[r.source]) < 1e-6 * (1 + r.target)
    for s, ids in of.items():
        mine = [r for r in found if r.source == s]
        if len(ids) > 50:
            assert abs(sum(r.taken for r in mine) - target[s]) <= 5
            assert abs(sum(r.copies for r in mine) - len(ids) * target[s] / max(1, mine[0].source_size)) <= 8
    again = mixing.mix_sources(df.repartition(3, "text")).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_no_rows_repeated_rows_and_missing_ids(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(None, "a b c", "s", 1, "", 1, 1, 1)] * 30
    found = mixing.mix_sources(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(found) == 30 and sum(r.taken for r in found) == 135


def test_chances_hold_on_average_and_totals_hold_always(monkeypatch):
    sizes = np.sort(np.random.default_rng(3).lognormal(5, 1.5, 400).round())[::-1]
    taken, seeds = [], iter(range(10_000))
    new = np.random.default_rng
    monkeypatch.setattr(mixing.np.random, "default_rng", lambda _: new(next(seeds)))
    for _ in range(600):
        after = mixing.fly(sizes, mixing.decide_large_first(sizes, np.full(400, 0.3)))
        assert abs(after @ sizes - 0.3 * sizes.sum()) < 1e-3 and abs(after.sum() - 120) < 5
        assert ((after > 0) & (after < 1)).sum() <= mixing.OPEN
        taken.append(after)
    off = np.abs(np.mean(taken, 0) - 0.3)[:350]  # the last, smallest ones make up for the others
    assert off.mean() < 0.03 and off.max() < 0.15
