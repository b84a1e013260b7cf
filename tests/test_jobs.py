"""Jobs without a plain-SQL statement, checked by brute force, round trips or tolerances."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from table_rows import FEED_TABLES, data_dir, duck_rows, spark_rows

from starweave.functions.columns import fold_text_py, most_frequent_text
from starweave.operators import quality
from starweave.operators.keys import assign_surrogate_keys
from starweave.plans import queries
from starweave.plans.reference_sql import reference_sql

SCALE = "sf0.001"


def test_most_frequent_text_ties_and_null_group(spark):
    # Made-up categories: ties go to the smallest text, NULL loses ties and wins alone.
    rows = [(1, "b"), (1, "a"), (1, None), (1, "b"), (1, "a"), (1, None),
            (2, None), (2, None), (2, "z"),
            (3, "B"), (3, "a"),
            (4, None)]
    df = spark.createDataFrame(rows, "g int, t string").repartition(3)
    got = dict(df.groupBy("g").agg(most_frequent_text("t").alias("m")).collect())
    assert got == {1: "a", 2: None, 3: "B", 4: None}


def test_surrogate_keys_match_row_number(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(3, "k050")]
    df = spark.createDataFrame(rows, "a int, b string")
    out = assign_surrogate_keys(df, "id", ["a", "b"], start_after=10, num_partitions=5)
    got = sorted((r["id"], r["a"], r["b"]) for r in out.collect())
    ordered = sorted(rows)
    want = [(11 + i, a, b) for i, (a, b) in enumerate(ordered)]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sorted((g[1], g[2]) for g in got) == ordered


def test_preview_staging_rows_come_from_staging(spark):
    d = data_dir(SCALE)
    preview = spark_rows(queries.preview_staging(spark, d))
    assert len(preview) == 10
    cols = ["source", "order_id", "order_created_date", "order_status", "craftsman_name", "product_name",
            "product_price", "customer_name", "arrived_at"]
    staged = Counter(spark_rows(queries.stage_order_feeds(spark, d).select(*cols)))
    assert not Counter(preview) - staged


def test_data_quality_profile_matches_pandas(spark):
    d = data_dir(SCALE)
    got = {(r[0], r[1]): r[2:] for r in spark_rows(queries.data_quality_profile(spark, d))}
    for name in FEED_TABLES:
        pdf = pd.read_parquet(f"{d}/{name}.parquet")
        for col in pdf.columns:
            s = pdf[col]
            blank = 0
            if s.dtype == object and s.map(lambda v: isinstance(v, str)).any():
                blank = int(s.map(lambda v: isinstance(v, str) and v.strip(" \t\n\r\f\v") == "").sum())
            want = (len(pdf), int(s.isna().sum()), int(s.dropna().nunique()), blank)
            assert got[(name, col)] == want, (name, col)


def test_table_violations_lists_every_broken_rule(spark):
    rows = [(1, "2024-01", "a"), (1, "2024-01", None), (2, None, "b"), (3, "2024-02", "c"), (3, "2024-02", "c"),
            (3, "2024-02", "d")]
    df = spark.createDataFrame(rows, "customer_id bigint, report_period string, name string")
    got = {(r[0], r[1]): r[2] for r in quality.table_violations(df, ["customer_id", "report_period", "name"],
                                                                ["customer_id", "report_period"]).collect()}
    assert got == {("not_null", "report_period"): 1, ("not_null", "name"): 1,
                   ("unique_key", "customer_id,report_period"): 3}
    with pytest.raises(quality.TableCheckError):
        quality.assert_table_valid(df, ["customer_id"], ["customer_id", "report_period"], "t")


def test_mart_integrity_check_counts_nulls(spark):
    d = data_dir("odd")
    got = {(r[0], r[1]): r[2] for r in spark_rows(queries.mart_integrity_check(spark, d))}
    report = spark_rows(queries.customer_report(spark, d))
    cols = queries.customer_report(spark, d).columns
    for i, c in enumerate(cols):
        n = sum(1 for r in report if r[i] is None)
        if c != "median_time_order_completed" and n:
            assert got[("not_null", c)] == n
    assert ("unique_key", "customer_id,report_period") not in got


def test_identity_resolution_matches_union_find(spark):
    d = data_dir(SCALE)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(queries.customer_identity_resolution(spark, d))}
    cust = spark_rows(queries.load_dim_customer(spark, d).select("customer_id", "customer_email"))
    _, links = duck_rows(
        reference_sql("cross_source_customers").split("\n, sm AS")[0]
        + "\nSELECT DISTINCT u.customer_id, s.source, s.customer_id FROM staged s JOIN d_customer u"
        " ON s.customer_name = u.customer_name AND s.customer_email = u.customer_email",
        d,
    )
    parent = {c: c for c, _ in cust}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email: dict[str, int] = {}
    for c, e in cust:
        key = fold_text_py(e)
        if key in by_email:
            union(c, by_email[key])
        else:
            by_email[key] = c
    by_src: dict[tuple, int] = {}
    for c, s, sid in links:
        if (s, sid) in by_src:
            union(c, by_src[(s, sid)])
        else:
            by_src[(s, sid)] = c
    comps: dict[int, list[int]] = {}
    for c, _ in cust:
        comps.setdefault(find(c), []).append(c)
    for root, members in comps.items():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_change_day_parameters_are_dates():
    assert queries.CHANGE_DAY == date(2025, 3, 15)


def test_stage_rows_from_built_feeds(spark):
    # Made-up feed rows: one linked and one unlinked delivery per source, plus a repeated row.
    from starweave.sources.feeds import feeds_from_frames

    ts = pd.Timestamp("2024-01-02 10:00:00").to_pydatetime()
    wide = (1, date(2024, 1, 1), None, "created", 10, "Ann", "x", None, "ann@x", 20, "cup", "d", "t", None,
            30, "Bob", "y", None, "bob@y", ts)
    feeds = feeds_from_frames(
        spark,
        {
            "market_wide": [wide, wide],
            "orders_customers": [(2, None, None, None, 10, 20, 30, "Bob", None, None, "bob@y", ts),
                                 (3, None, None, None, 11, 20, 30, "Bob", None, None, "bob@y", ts)],
            "masters_products": [(10, "Ann", None, None, "ann@x", 20, "cup", "d", None, None)] * 2,
        },
    )
    from starweave.operators import staging

    staged = staging.stage_order_feeds(feeds)
    assert sorted((r["source"], r["order_id"]) for r in staged.collect()) == [(1, 1), (1, 1), (2, 2)]
    unmatched = [(r["source"], r["order_id"], r["missing"]) for r in staging.unmatched_feed_rows(feeds).collect()]
    assert unmatched == [(2, 3, "craftsman_product")]

