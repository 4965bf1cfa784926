"""Builders for small, hand-made extract rows and stored state.

All names, emails and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.model import EXTRACT_SCHEMA, LABELS_SCHEMA, CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA

BASE = dict(
    source_file="lines_20240301_000.csv",
    line_no=1,
    loaded_at=dt.datetime(2024, 3, 2, 2, 0, 0),
    item_id=1,
    sale_id=1,
    sale_date="2024-03-01",
    customer_id=10,
    first_name="Ana",
    last_name="Moreau",
    email="ana@example.test",
    gender="Female",
    age_range="25-34",
    signup_date=dt.date(2020, 1, 1),
    country="France",
    product_id=100,
    product_name="Linen Dress",
    category="Dresses",
    brand="Ardelle",
    color="Blue",
    size="M",
    catalog_price=Decimal("32.00"),
    cost_price=Decimal("12.00"),
    channel="Website",
    channel_campaigns="Spring Newsletter",
    quantity=2,
    original_price=Decimal("32.00"),
    discount_applied=Decimal("1.00"),
    unit_price=Decimal("31.00"),
    item_total=Decimal("62.00"),
    total_amount=Decimal("62.00"),
    discount_percent="3%",
    discounted=1,
)


def line(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[f.name] for f in EXTRACT_SCHEMA.fields)


def extract(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def labels(spark, rows=None):
    rows = rows or [
        ("country", 1, "France", None),
        ("category", 1, "Dresses", None),
        ("brand", 1, "Ardelle", None),
        ("color", 1, "Blue", None),
        ("size", 1, "M", None),
        ("age_range", 1, "25-34", None),
        ("channel", 1, "Website", "Spring Newsletter"),
    ]
    return spark.createDataFrame(rows, LABELS_SCHEMA)


def customers(spark, rows=()):
    return spark.createDataFrame(list(rows), CUSTOMERS_SCHEMA)


def products(spark, rows=()):
    return spark.createDataFrame(list(rows), PRODUCTS_SCHEMA)
