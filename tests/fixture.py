"""A seven-order marketplace built row by row for golden tests.

All ids, cities and amounts are made up for the tests.  The orders cover a split
payment, a repeated payment method, a line with two units, two orders on one day,
an undelivered order, a canceled order with units, a created order without units,
an unregistered seller, an uncategorised product and a person with two addresses.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from bazaarlytics.sources.schemas import SCHEMAS


def ts(s: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(s) if s else None


def money(x: str) -> Decimal:
    return Decimal(x)


ORDERS = [
    # order_id, customer_id, status, purchase, delivered, estimated
    ("o1", "c1", "delivered", "2018-01-10 10:00:00", "2018-01-20 23:00:00", "2018-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2018-07-31 09:00:00", "2018-08-24 12:00:00", "2018-08-10 00:00:00"),
    ("o3", "c3", "delivered", "2018-02-28 08:00:00", "2018-03-20 12:00:00", "2018-03-10 00:00:00"),
    ("o4", "c4", "delivered", "2018-02-28 20:00:00", "2018-03-25 12:00:00", "2018-03-10 00:00:00"),
    ("o5", "c5", "shipped", "2018-03-01 12:00:00", None, "2018-03-15 00:00:00"),
    ("o6", "c6", "canceled", "2018-08-15 12:00:00", None, "2018-08-30 00:00:00"),
    ("o7", "c7", "created", "2018-04-01 12:00:00", None, "2018-04-20 00:00:00"),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "40.00", "5.00"),
    ("o1", 2, "p1", "s1", "42.00", "3.00"),
    ("o1", 3, "p2", "s2", "8.00", "2.00"),
    ("o2", 1, "p1", "s1", "45.00", "5.00"),
    ("o3", 1, "p2", "s2", "18.00", "2.00"),
    ("o4", 1, "p3", "s9", "25.00", "5.00"),
    ("o5", 1, "p1", "s1", "60.00", "10.00"),
    ("o6", 1, "p2", "s2", "9.00", "1.00"),
]

PAYMENTS = [
    ("o1", 1, "voucher", 1, "30.00"),
    ("o1", 2, "credit_card", 3, "70.00"),
    ("o2", 1, "credit_card", 1, "50.00"),
    ("o3", 1, "voucher", 1, "10.00"),
    ("o3", 2, "voucher", 1, "10.00"),
    ("o4", 1, "debit_card", 1, "30.00"),
    ("o6", 1, "credit_card", 1, "10.00"),
]

CUSTOMERS = [
    ("c1", "u1", "alpha", "AA"),
    ("c2", "u1", "beta", "BB"),
    ("c3", "u2", "alpha", "AA"),
    ("c4", "u2", "alpha", "AA"),
    ("c5", "u3", "beta", "BB"),
    ("c6", "u4", "alpha", "AA"),
    ("c7", "u5", "beta", "BB"),
]

SELLERS = [("s1", "alpha", "AA"), ("s2", "beta", "BB")]
PRODUCTS = [("p1", "toys"), ("p2", "books"), ("p3", None)]
REVIEWS = [("r1", "o1", 5), ("r2", "o1", 3), ("r3", "o2", 1), ("r4", "o3", 4)]


def tables() -> dict[str, list[tuple]]:
    return {
        "purchase_orders": [
            (o, c, s, ts(p), None, None, ts(d), ts(e)) for o, c, s, p, d, e in ORDERS
        ],
        "order_lines": [
            (o, i, p, s, ts("2018-01-01 00:00:00"), money(pr), money(fr)) for o, i, p, s, pr, fr in ITEMS
        ],
        "order_payments": [(o, q, t, n, money(v)) for o, q, t, n, v in PAYMENTS],
        "order_reviews": [
            (rid, o, sc, None, None, ts("2018-09-01 00:00:00"), None) for rid, o, sc in REVIEWS
        ],
        "buyer_accounts": [(c, u, 10000 + i, city, st) for i, (c, u, city, st) in enumerate(CUSTOMERS)],
        "seller_accounts": [(s, 20000 + i, city, st) for i, (s, city, st) in enumerate(SELLERS)],
        "catalog_products": [(p, cat, None, None, None, 100, 10, 10, 10) for p, cat in PRODUCTS],
        "category_translation": [("toys", "toys_en"), ("books", "books_en")],
    }


def write_tables(spark: SparkSession, rows: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with the declared schema."""
    folder = folder or tempfile.mkdtemp(prefix="bazaarlytics-fixture-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
