"""Small hand-made frames shared by the edge-case tests. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from martkit.sources.tables import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA


def customers(spark, rows):
    base = dict(customer_name="c", email=None, phone=None, address=None, city=None, state=None,
                zip_code=None, country=None, region_code=None, created_at=None, updated_at=None)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in CUSTOMERS_SCHEMA.fields) for r in full],
                                 CUSTOMERS_SCHEMA)


def orders(spark, rows):
    base = dict(order_date=None, order_status=None, order_total=None, created_at=None, updated_at=None)
    full = []
    for r in rows:
        r = {**base, **r}
        if isinstance(r["order_date"], str):
            r["order_date"] = dt.date.fromisoformat(r["order_date"])
        if r["order_total"] is not None:
            r["order_total"] = Decimal(r["order_total"])
        full.append(r)
    return spark.createDataFrame([tuple(r[f.name] for f in ORDERS_SCHEMA.fields) for r in full], ORDERS_SCHEMA)


def products(spark, rows):
    base = dict(product_name="p", description=None, price=None, category_id=None, created_at=None, updated_at=None)
    full = []
    for r in rows:
        r = {**base, **r}
        if r["price"] is not None:
            r["price"] = Decimal(r["price"])
        full.append(r)
    return spark.createDataFrame([tuple(r[f.name] for f in PRODUCTS_SCHEMA.fields) for r in full], PRODUCTS_SCHEMA)


def regions(spark):
    return spark.createDataFrame([("N", "North"), ("E", "East"), ("W", "West"), ("EU", "Europe")],
                                 "region_code string, region_name string")


def categories(spark):
    return spark.createDataFrame([(2, "Computers", "Technology"), (3, "Smartphones", "Technology")],
                                 "category_id int, category_name string, department string")


def sample_customers(spark):
    return customers(spark, [
        dict(customer_id=1, email="a@example.com", region_code="E"),
        dict(customer_id=2, email="b@example.com", region_code="W"),
        dict(customer_id=3, email="c@example", region_code="XX"),
        dict(customer_id=4, email=None, region_code=None),
        dict(customer_id=5, email="e@example.com", region_code="N"),
        dict(customer_id=6, email="f@example.com", region_code="EU"),
    ])


def sample_orders(spark):
    return orders(spark, [
        dict(order_id=101, customer_id=1, order_date="2024-01-31", order_status="delivered", order_total="1000.01"),
        dict(order_id=102, customer_id=2, order_date="2024-02-01", order_status="shipped", order_total="600.00"),
        dict(order_id=103, customer_id=2, order_date="2024-02-29", order_status="cancelled", order_total="400.00"),
        dict(order_id=104, customer_id=3, order_date="2023-12-31", order_status="processing", order_total="500.00"),
        dict(order_id=105, customer_id=4, order_date="2024-01-01", order_status=None, order_total="499.99"),
        dict(order_id=106, customer_id=6, order_date="2024-01-10", order_status="pending", order_total="0.00"),
        dict(order_id=107, customer_id=6, order_date="2024-03-10", order_status="returned", order_total="-5.00"),
        dict(order_id=108, customer_id=99, order_date="2024-01-15", order_status="delivered", order_total="10.00"),
    ])
