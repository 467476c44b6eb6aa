"""Differences between two copies of a table against a comparison of all rows."""

import random

from martkit.operators import copy_diff
from martkit.operators.copy_diff import diff_copies

SCHEMA = "id long, leaf string, side int, note string"


def compare(a, b):
    a, b = {r[0]: r for r in a}, {r[0]: r for r in b}
    out = set()
    for k in a.keys() | b.keys():
        if k not in b or k not in a:
            out.add((k, "missing_in_target" if k in a else "missing_in_source", None))
        elif names := tuple(n for n, x, y in zip(("leaf", "side", "note"), a[k][1:], b[k][1:], strict=True) if x != y):
            out.add((k, "differs", tuple(sorted(names))))
    return out


def found(diff):
    return {(r[0], r.status, r.differing_columns and tuple(r.differing_columns)) for r in diff.differences.collect()}


def test_differences_equal_a_comparison_of_all_rows(spark):
    draw = random.Random(1)

    def row(k):
        return (k, draw.choice(["a", "a ", "A", None]), draw.choice([0, 1, None]), draw.choice(["x", None]))

    a = [row(k) for k in draw.sample(range(-5000, 90_000), 3000)]
    b = [row(r[0]) if draw.random() < 0.02 else r for r in a if draw.random() > 0.01] + [row(k) for k in (95_000, -2**62)]
    copies = [spark.createDataFrame(draw.sample(x, len(x)), SCHEMA) for x in (a, b)]
    assert found(diff_copies(*copies, "id")) == compare(a, b)
    assert found(diff_copies(*copies[::-1], "id")) == compare(b, a)


def test_one_changed_value_moves_few_rows(spark):
    rows = spark.range(100_000).selectExpr("id", "'a' leaf", "cast(id AS int) side", "cast(null AS string) note")
    changed = rows.selectExpr("id", "if(id = 77777, null, leaf) leaf", "side", "if(id = 77777, 'a', note) note").repartition(3)
    diff = diff_copies(rows, changed, "id")
    assert found(diff) == {(77777, "differs", ("leaf", "note"))}
    assert diff.moved_rows < 0.01 * diff.all_rows == 2000
    assert found(diff_copies(rows, rows.repartition(5), "id")) == set()
    assert found(diff_copies(rows.limit(0), rows.limit(0), "id")) == set()


def test_no_step_holds_more_than_one_table_of_groups(spark, monkeypatch):
    plans = []

    def recorded(df, store=copy_diff.materialize):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(copy_diff, "materialize", recorded)
    rows = spark.range(1000).selectExpr("id", "'a' leaf", "cast(id AS int) side", "cast(null AS string) note")
    assert found(diff_copies(rows, rows.where("id != 7"), "id")) == {(7, "missing_in_target", None)}
    assert max(plan.count("Aggregate [") for plan in plans) == 1
