"""Order reports, the archive's sign-off and source checks on small rows with known answers."""

import csv
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martkit.plans import builds, checks, migration_jobs, order_reports
from martkit.sources.sinks import read_table

ORDERS = ("order_id bigint, customer_id bigint, order_date date, order_status string, order_total decimal(10,2), "
          "created_at timestamp_ntz, updated_at timestamp_ntz")


def order(order_id, customer_id=1, date=None, status="shipped", total="10", updated=1):
    day = dt.date.fromisoformat(date) if date else None
    moment = dt.datetime(2024, 1, updated)
    return order_id, customer_id, day, status, D(total) if total else None, moment, moment


def test_net_sales_count_each_order_in_its_latest_month(spark):
    rows = [order(1, date="2024-01-05"), order(1, date="2024-02-01", total="7", updated=2), order(2, status="cancelled"),
            order(3, date="2024-02-09", status=None, total=None)]
    found = order_reports.net_sales(spark.createDataFrame(rows, ORDERS)).collect()
    assert {tuple(r) for r in found} == {(2024, 1, 1, D(10), 0, D(0)), (2024, 2, 2, D(7), 2, D(7)), (None, None, 1, D(10), 0, D(0))}


def test_orders_meet_the_version_valid_at_midnight(spark):
    at = dt.datetime
    versions = [(1, "old", at(2024, 1, 5), at(2024, 2, 1)), (1, "new", at(2024, 2, 1), at(2024, 3, 1, 12)), (2, "open", at(2024, 1, 1, 1), None)]
    history = (spark.createDataFrame(versions, "customer_id bigint, customer_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
               .withColumns({c: F.lit("x") for c in ("email", "city", "region_code")}))
    rows = [order(1, 1, "2024-01-04"), order(2, 1, "2024-01-05"), order(3, 1, "2024-02-01"), order(4, 1, "2024-03-01"),
            order(5, 1, "2024-03-02"), order(6, 2, "2024-01-01"), order(7, 2, "2025-01-01"), order(8, 2), order(9, 3, "2024-01-01")]
    found = order_reports.with_customer_as_of(spark.createDataFrame(rows, ORDERS), history).collect()
    assert {r.order_id: r.customer_name for r in found} == {
        1: None, 2: "old", 3: "new", 4: "new", 5: None, 6: None, 7: "open", 8: None, 9: None}
    assert len(found) == len(rows)


def test_archived_orders_are_added_unless_live(spark):
    live = spark.createDataFrame([order(1, date="2024-01-01"), order(1, date="2024-01-01")], ORDERS)
    archive = spark.createDataFrame([order(1), order(2, date="2016-03-04", status="cancelled"), order(2), order(None)], ORDERS)
    found = order_reports.extended_orders(live, archive, "2025-01-01 00:00:00").collect()
    assert sorted((r.origin, r.order_id or 0, r.order_year or 0, r.valid_order_total) for r in found) == [
        ("archive", 0, 0, D(10)), ("archive", 2, 0, D(10)), ("archive", 2, 2016, D(0)), ("live", 1, 2024, D(10)), ("live", 1, 2024, D(10))]


def test_order_history_holds_every_live_row(spark, odd, out_dir):
    stored = order_reports.order_history_build(spark, odd, out_dir)
    assert stored.where("origin = 'live'").count() == spark.read.parquet(f"{odd}/retail_orders.parquet").count()
    assert stored.where("origin = 'archive'").count() > 0


def test_rows_missing_from_the_archive_fail_their_year(spark):
    types = [("order_id", "BIGINT", False), ("order_date", "DATE", False)]
    # Export lines made up for the test: a reloaded line, an impossible date, an id that is no number.
    lines = [("1", "2016-01-01", "a", 1), ("1", "2016-01-01", "a", 1), ("2", "2017-01-01", "a", 2), ("3", "2017-02-31", "a", 3),
             ("x", "2017-01-01", "a", 4), ("5", " ", "a", 5)]
    export = spark.createDataFrame(lines, "order_id string, order_date string, export_file string, line_number int")
    archive = spark.createDataFrame([(dt.date(2016, 1, 1),), (None,)], "order_date date")
    found = migration_jobs.reconcile_archive(export, types, archive).collect()
    assert {tuple(r) for r in found} == {(2016, 2, 0, 1, 1, "PASS"), (2017, 2, 1, 0, 0, "FAIL"), (None, 2, 1, 0, 1, "PASS")}


def test_values_that_break_their_declaration_are_counted(spark):
    df = spark.createDataFrame([("äbc", 2**31, D("99.50")), ("ab ", 5, D("100")), (None, None, D("1.25")), ("ab", -2**31, None)],
                               "name string, n bigint, price decimal(10,2)")
    declared = spark.createDataFrame(
        [("t", "name", 2, "N", "STRING"), ("t", "n", None, "Y", "INT"), ("t", "price", 1, "N", "DECIMAL(3,1)"), ("u", "price", None, "n", None)],
        "table_name string, column_name string, column_length int, nullable string, target_type string").collect()
    found = migration_jobs.type_fit(df, declared).drop("target_type").collect()
    assert [tuple(r) for r in found] == [("t", "name", 1, 2, 0), ("t", "n", 0, 0, 1), ("t", "price", 1, 0, 2), ("u", "price", 0, 0, 0)]


def test_lookups_from_csv_keep_their_text_or_fail_as_a_whole(spark, out_dir, tmp_path):
    regions = [("007", " a,\"b\"\nc "), ("NA", ""), ("null", "Zürich\r\n\\"), ("", "x")]

    def write(name, header, rows):
        with open(tmp_path / name, "w", newline="") as f:
            csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([header, *rows])
        return str(tmp_path / name)

    header = ("category_id", "category_name", "department")
    files = {"region_codes": write("r.csv", ("region_code", "region_name"), regions),
             "product_categories": write("p.csv", header, [(7, "Tents", "Outdoor")])}
    found = {tuple(r) for r in builds.seed_load_csv(spark, files, out_dir).collect()}
    assert found == {("region_codes", *r, None) for r in regions} | {("product_categories", "7", "Tents", "Outdoor")}
    for row in [("x", "Tents", "Outdoor"), (8, "Tents"), (8, "Tents", "Outdoor", "more")]:
        changed = files | {"region_codes": write("r2.csv", ("region_code", "region_name"), [("1", "new")]),
                           "product_categories": write("p2.csv", header, [row])}
        with pytest.raises(Exception, match="(?i)malformed"):
            builds.seed_load_csv(spark, changed, out_dir)
        assert read_table(spark, f"{out_dir}/reference_data/region_codes").count() == len(regions)


def test_validated_orders_are_stored_whole(spark, odd, out_dir):
    bad = checks.orders_quarantine(spark, odd, out_dir).count()
    clean = read_table(spark, f"{out_dir}/validated/orders_clean").count()
    assert bad > 0 and bad + clean == spark.read.parquet(f"{odd}/retail_orders.parquet").count()
