"""Product pairs stay the same when large baskets are paired in several tasks."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

from starweave.operators.analytics import product_co_purchase


def test_large_baskets_are_split_without_losing_pairs(spark):
    baskets = {1: range(40), 2: range(20, 60), 3: [1, 50], 4: [7]}
    rows = [(c, p, dt.date(2024, 1, 3)) for c, products in baskets.items() for p in products]
    facts = spark.createDataFrame(rows, "customer_id long, product_id long, order_created_date date")
    counts = Counter(pair for products in baskets.values() for pair in itertools.combinations(sorted(products), 2))
    want = {pair: n for pair, n in counts.items() if n >= 2}
    for large_basket in (7, 2000):
        got = product_co_purchase(facts, large_basket=large_basket).collect()
        assert len(got) == len(want)
        assert {(r.product_a, r.product_b): r.baskets for r in got} == want


def test_facts_are_read_once(spark, scratch):
    rows = [(c, p, dt.date(2024, 1, 3)) for c in (1, 2) for p in (5, 6, 7)]
    path = f"{scratch}/purchases"
    spark.createDataFrame(rows, "customer_id long, product_id long, order_created_date date").write.parquet(path)
    pairs = product_co_purchase(spark.read.parquet(path))
    assert pairs.inputFiles() == []
    assert pairs.count() == 3
