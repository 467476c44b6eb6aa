import collections
import itertools
import random

import numpy as np
import pytest

from martkit.llm.line_dedup import (EDITS, edits_allowed, letter_counts, maybe_near, probes, remove_repeated_lines,
                                    within)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, n):
    out = list(text)
    for _ in range(n):
        at, kind = rng.randrange(len(out) + 1), rng.randrange(3)
        out[at:at + (kind > 0)] = rng.choice("abcdé") if kind < 2 else ""
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_banded_distance_equals_the_full_table(edits):
    rng = random.Random(edits)
    for _ in range(4000):
        a = "".join(rng.choices("abc", k=rng.randrange(0, 14)))
        b = edited(rng, a, rng.randrange(5)) if a and rng.random() < 0.8 else "".join(rng.choices("abc", k=rng.randrange(0, 14)))
        assert within(a, b, edits) == (distance(a, b) <= edits), (a, b)


def test_removed_lines_equal_a_comparison_of_every_two_lines(spark):
    rng = random.Random(9)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randrange(3, 90))) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "same short"), (4, "same shorT\nsame short\n same short ")]
    for d in rng.sample(range(10, 4000), 60):
        rows.append((d, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 1, 2, 4])) for _ in range(rng.randrange(1, 9)))))
    lines = [(d, i, x.strip()) for d, t in sorted(rows) for i, x in enumerate((t or "").split("\n")) if x.strip()]
    distinct = sorted({x for _, _, x in lines})
    group = {x: x for x in distinct}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(distinct, 2):
        shorter = min(len(a), len(b))
        allowed = 2 if shorter >= 32 else 1 if shorter >= 16 else 0
        if abs(len(a) - len(b)) <= allowed and distance(a, b) <= allowed:
            group[root(a)] = root(b)
    first, gone = {}, {}
    for d, i, x in lines:
        if first.setdefault(root(x), (d, i)) != (d, i):
            gone.setdefault(d, set()).add(i)
    docs = spark.createDataFrame([(d, t, "") for d, t in rows], "doc_id long, text string, line string").repartition(4)
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    for d, t in rows:
        assert {r.line for r in found[d].removed} == gone.get(d, set())
        assert found[d].text == "\n".join(x for i, x in enumerate((t or "").split("\n")) if i not in gone.get(d, ()))


def test_short_lines_within_one_edit_are_found_at_every_length(spark):
    rng, rows, near = random.Random(4), [], {}
    for n in range(10, 36):
        for _ in range(12):
            line = "".join(rng.choices("abcdefghijklmnop", k=n))
            other = edited(rng, line, 1)
            at = len(rows)
            rows += [(at, line), (at + 1, other)]
            near[at + 1] = line == other or min(n, len(other.strip())) >= 16
    found = {r.doc_id: bool(r.removed) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i] for i in near} == near


def test_no_rows_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a line"), (1, "a line"), (2, "a line\nanother")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in remove_repeated_lines(spark.createDataFrame(rows, schema)).collect()))) == [
        "(1, 'a line')", "(2, 'another')", "(None, 'a line')"]


def keys_of(line):
    return {(seed, line[a:b] + line[c:d]) for seed, a, b, c, d in probes(len(line), EDITS)}


def test_lines_within_the_edits_share_a_key():
    rng = random.Random(12)
    for _ in range(20_000):
        a = "".join(rng.choices("abcdefghijklmnop"[:rng.choice([2, 16])], k=rng.randrange(14, 80)))
        b = edited(rng, a, rng.choice([1, 2]))
        allowed = edits_allowed(min(len(a), len(b)), EDITS)
        if allowed and within(a, b, allowed):
            assert keys_of(a) & keys_of(b), (a, b)


def test_few_unlike_lines_of_common_words_share_a_key():
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 6))) for _ in range(30)]
    lines = {" ".join(rng.choices(words, k=20))[:rng.randrange(32, 60)].strip() for _ in range(30_000)}
    holders = collections.Counter(key for line in lines for key in keys_of(line))
    assert sum(n * (n - 1) // 2 for n in holders.values()) < len(lines) / 10


def test_holders_of_a_key_in_many_batches_are_compared_with_each_other(spark):
    # All lines share their middle, and the two alike are never the first to hold it.
    rng, middle = random.Random(14), "".join(random.Random(15).choices("abcdefgh", k=60))
    ends = ["".join(rng.choices("ijklmnop", k=60)) for _ in range(60)]
    texts = [e[:30] + middle + e[30:] for e in ends] + [e[:30] + middle + e[30:-1] + "z" for e in ends]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12)
    found = {r.doc_id: [x.kept_in for x in r.removed] for r in remove_repeated_lines(docs).collect()}
    assert found == {i: [i - 60] if i >= 60 else [] for i in range(120)}


def test_letter_counts_keep_every_near_copy_and_few_others():
    rng = random.Random(16)
    lines = ["".join(rng.choices("abcdefghijklmnop é", k=rng.randrange(60, 70))) for _ in range(400)]
    near = [edited(rng, x, 2) for x in lines[:40]]

    def found(some):
        return maybe_near(letter_counts(some), np.array([len(x) for x in some]), 2)

    assert found(lines + near)[[*range(40), *range(400, 440)]].all()
    assert found(lines).sum() < 20
