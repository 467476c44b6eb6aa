"""Loads of changed orders against statements over all rows, and what they leave alone."""

import pytest
from pyspark.sql import functions as F

from martkit import sqltext
from martkit.plans import order_loads
from martkit.sources.months import MonthTable
from tests.compare import assert_same, duck


def split(orders, n):
    bucket = F.pmod(F.xxhash64(*orders.columns), F.lit(n))
    return [orders.where(bucket == i) for i in range(n)]


def test_reported_changes_match_the_statement(spark, odd, out_dir):
    found = order_loads.fact_orders_load_changes(spark, odd, run_ts="2025-01-01 00:00:00", root=out_dir)
    assert_same(found, duck(odd, sqltext.statement("martkit.plans", "fact_orders_load_changes")))
    fact = order_loads.fact_table(spark, out_dir)
    expected = duck(odd, sqltext.statement("martkit.plans", "fact_orders_upsert"))
    assert_same(fact.read().drop("loaded_at"), expected.drop(columns="loaded_at"))

    before = {month: r["attempt"] for month, r in fact.months().items()}
    orders = spark.read.parquet(f"{odd}/retail_orders.parquet")
    assert order_loads.load_orders(spark, out_dir, orders.limit(500)).count() == 0
    one = orders.where("order_date IS NOT NULL").limit(1).withColumns(
        {"order_id": F.lit(-1).cast("long"), "updated_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    (report,) = order_loads.load_orders(spark, out_dir, one).collect()
    assert (report.inserted, report.updated, report.moved_in, report.moved_out) == (1, 0, 0, 0)
    now = {month: r["attempt"] for month, r in fact.months().items()}
    assert {m for m in now if now[m] != before.get(m)} == {(report.order_year, report.order_month)}


def test_an_order_that_changes_month_leaves_the_old_one(spark, out_dir):
    def order(i, day, changed, customer=1, total="10.00"):
        return spark.sql(f"""SELECT {i}L order_id, {customer}L customer_id, {day} order_date, 'x' order_status,
            cast('{total}' AS decimal(10,2)) order_total, timestamp_ntz'2024-01-01 00:00:00' created_at,
            timestamp_ntz'{changed}' updated_at""")

    order_loads.load_orders(spark, out_dir, order(1, "date'2024-01-31'", "2024-02-01").union(order(2, "date'2024-03-01'", "2024-03-01")))
    order_loads.refresh_sales(spark, out_dir)
    report = order_loads.load_orders(spark, out_dir, order(1, "cast(null AS date)", "2024-02-02", customer=2, total="700.00")).collect()
    assert {tuple(r) for r in report} == {(2024, 1, 0, 0, 0, 1, 0), (None, None, 0, 0, 1, 0, 1)}
    order_loads.refresh_sales(spark, out_dir)
    found = order_loads.customer_sales(spark, out_dir).collect()
    assert {(r.customer_id, r.order_year, r.order_count, r.customer_segment) for r in found} == {
        (1, 2024, 1, "Low Value"), (2, None, 1, "Medium Value")}


def test_a_load_groups_its_orders_once(spark, odd, out_dir, monkeypatch):
    plans = []

    def recorded(df, store=order_loads.materialize):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(order_loads, "materialize", recorded)
    order_loads.load_orders(spark, out_dir, spark.read.parquet(f"{odd}/retail_orders.parquet").limit(300))
    grouped = [line for plan in plans for line in plan.splitlines() if "Aggregate [order_id" in line]
    assert len(grouped) == 1 and "valid_order_total" not in grouped[0]


def test_sales_after_any_batches_match_the_statement(spark, odd, out_dir, monkeypatch):
    for i, batch in enumerate(split(spark.read.parquet(f"{odd}/retail_orders.parquet"), 3)):
        order_loads.load_orders(spark, out_dir, batch)
        if i == 1:  # a refresh that stops before its months count
            with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
                m.setattr(MonthTable, "replace", lambda *a: 1 / 0)
                order_loads.refresh_sales(spark, out_dir)
        else:
            order_loads.refresh_sales(spark, out_dir)
    assert_same(order_loads.customer_sales(spark, out_dir), duck(odd, sqltext.statement("martkit.plans", "customer_sales_refresh")))
