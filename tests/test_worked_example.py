"""A small marketplace worked out by hand: two loads, the mart after each, and a refresh without news.

All members, orders and figures are made up for the test.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime
from decimal import Decimal

from starweave.operators import quality
from starweave.plans.star import build_star_from_staged
from starweave.schemas import STAGING_SCHEMA

CRAFTSMEN = {
    1: (11, "Maker A", "North 1", date(1980, 1, 1), "ma@example.com"),
    2: (12, "Maker B", "North 2", date(1981, 1, 1), "mb@example.com"),
}
PRODUCTS = {
    1: (21, "bowl", "clay", "kitchen", Decimal("100.00")),
    2: (22, "hat", "wool", "clothes", Decimal("50.05")),
    3: (23, "scarf", "silk", "clothes", Decimal("30.00")),
}
CUSTOMERS = {
    1: (31, "Buyer A", "South 1", date(1990, 1, 1), "ba@example.com"),
    2: (32, "Buyer B", "South 2", date(1991, 1, 1), "bb@example.com"),
}
FIRST, SECOND = datetime(2024, 2, 10, 9), datetime(2024, 2, 11, 9)


def delivery(source, order, customer, craftsman, product, created, completed, status, arrived=FIRST):
    buyer = CUSTOMERS[customer] if isinstance(customer, int) else customer
    return (source, order, created, completed, status, *CRAFTSMEN[craftsman], *PRODUCTS[product], *buyer, arrived)


FIRST_LOAD = [
    delivery(1, 1, 1, 1, 1, date(2024, 1, 5), date(2024, 1, 7), "done"),
    delivery(2, 1, 1, 2, 2, date(2024, 1, 10), date(2024, 1, 15), "done"),
    delivery(3, 1, 1, 2, 3, date(2024, 1, 31), None, "delivery"),
    delivery(4, 1, 2, 2, 1, date(2024, 1, 20), None, "created"),
    delivery(1, 2, 2, 1, 2, date(2024, 1, 21), None, "in progress"),
    delivery(2, 2, 1, 1, 1, date(2024, 2, 1), None, "cancelled"),
    delivery(3, 2, 1, 1, 3, date(2024, 2, 2), None, None),
]
MOVED = (31, "Buyer A", "South 9", date(1990, 1, 1), "ba@example.com")
SECOND_LOAD = [delivery(3, 1, MOVED, 2, 3, date(2024, 1, 31), date(2024, 2, 9), "done", SECOND)]

SHOWN = [
    "customer_id", "report_period", "customer_address", "customer_money_spent", "platform_money", "count_order",
    "avg_price_order", "median_time_order_completed", "top_product_category", "favourite_craftsman",
    "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done", "count_order_not_done",
]


def test_outcomes_of_rows_that_claim_one_fact(spark, monkeypatch):
    monkeypatch.setattr(quality, "_COPIES_AT_ONCE", 2)
    day = date(2024, 1, 31)
    newest = delivery(3, 1, 1, 2, 3, day, date(2024, 2, 9), "done", SECOND)
    rows = [newest] * 5 + [
        delivery(3, 1, 1, 2, 3, day, None, "done", SECOND),  # the same delivery with another value
        delivery(3, 1, 1, 2, 3, day, None, "delivery"),
        delivery(1, 7, 1, 2, 3, day, None, "created"),
        delivery(1, 7, 1, 2, 3, day, None, "created"),
        delivery(1, None, 1, 2, 3, day, None, "created"),
        delivery(1, 8, 1, 2, 3, None, None, "created"),  # claims no fact
    ]
    staged = spark.createDataFrame(rows, STAGING_SCHEMA)
    found = quality.resolve_duplicates(staged, build_star_from_staged(staged).dims).collect()
    assert sorted((r["source"], r["order_id"] or 0, r["outcome"]) for r in found) == [
        (1, 0, "other_order"),
        (1, 7, "other_order"),
        (1, 7, "repeated_row"),
        (3, 1, "kept"),
        (3, 1, "older_delivery"),
        *[(3, 1, "repeated_row")] * 5,
    ]
