"""Reports move each row between tasks no more often than they have to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators import changes, dimensions, identity, quality
from starweave.operators.dimensions import CUSTOMER
from starweave.plans import queries
from starweave.plans.star import Star
from starweave.schemas import STAGING_SCHEMA


def numbered(spark, n=20):
    """Made-up staged rows whose values all follow from a number; row i arrives on day i."""
    day = F.date_from_unix_date(F.col("id").cast("int"))
    kinds = {T.DateType(): day, T.TimestampNTZType(): day.cast("timestamp_ntz")}
    return spark.range(n).select(*[kinds.get(f.dataType, F.col("id").cast(f.dataType)).alias(f.name) for f in STAGING_SCHEMA.fields])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_deliveries_of_a_fact_are_shuffled_once(spark):
    assert plan(changes.fact_change_times(numbered(spark))).count("Exchange") == 1


def test_only_what_was_delivered_on_a_day_is_looked_at(spark):
    staged = numbered(spark)
    again = staged.where("order_id = 3").withColumn("arrived_at", F.lit("1970-01-10").cast("timestamp_ntz"))
    found = changes._delivered_on(staged.unionByName(again), [CUSTOMER.digest_col], F.lit(dt.date(1970, 1, 10)))
    assert sorted(r.order_id for r in found.collect()) == [3, 3, 9]


def test_a_table_is_checked_in_one_pass(spark):
    checked = quality.table_violations(numbered(spark), ["order_id", "customer_name"], ["order_id"])
    assert plan(checked).count("Range (") == 1


def test_cohorts_need_no_customer_ids(spark, monkeypatch):
    monkeypatch.setattr(Star, "customers", property(lambda star: 1 / 0))
    monkeypatch.setattr(queries, "_star", lambda *_: Star(numbered(spark)))
    assert [tuple(r)[1:] for r in queries.customer_cohort_retention(spark, "").collect()] == [(0, 20, 20, 1.0)]


def counting(spark, function, column, kind):
    """``function`` with a count of how often the rows of its result are computed."""
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    return seen, lambda *args: (out := function(*args)).withColumn(column, F.udf(counted, kind)(column)).select(*out.columns)


def test_only_orders_that_moved_to_another_fact_are_traced(spark, monkeypatch):
    staged = numbered(spark)
    moved = staged.where("order_id = 3").withColumns({"customer_name": F.lit("new"), "arrived_at": F.lit("1970-02-01").cast("timestamp_ntz")})
    star = Star(staged.unionByName(moved))
    dims, facts, traced, with_ids = star.dims, star.facts, [], quality.with_member_ids
    monkeypatch.setattr(quality, "with_member_ids", lambda rows, dims: traced.append(rows.count()) or with_ids(rows, dims))
    gone = quality.superseded_facts(star.staged, dims, facts).collect()
    assert [(r.order_created_date, r.source_orders) for r in gone] == [(dt.date(1970, 1, 4), 1)] and gone[0].replaced_by != gone[0].order_id
    assert traced == [2]


def test_customers_of_several_sources_are_counted_before_they_are_joined(spark):
    staged = numbered(spark)
    again = staged.where("order_id IN (3, 4)").withColumns({"source": F.lit(99), "customer_id": F.lit(7).cast("long")})
    star = Star(staged.unionByName(again))
    found = identity.cross_source_customers(star.staged, star.customers, star.natural_priced(with_type=False))
    assert sorted((r.customer_name, r.sources, r.source_ids, r.orders) for r in found.collect()) == [("3", 2, 2, 1), ("4", 2, 2, 1)]


def test_deliveries_before_the_watermark_count_as_one(spark, monkeypatch):
    keys = [c for spec in dimensions.MEMBER_SPECS for c in spec.key]
    star = Star(numbered(spark).withColumns({c: F.lit("1").cast(dict(numbered(spark).dtypes)[c]) for c in keys}))
    compared, change_points = [], changes.change_points
    monkeypatch.setattr(changes, "change_points", lambda rows, *args: compared.append(rows.count()) or change_points(rows, *args))
    found = changes.changed_orders_since(star.staged, star.dims, star.facts, dt.datetime(1970, 1, 18), keep=("order_status",))
    assert sorted((int(r.order_status), r.last_change.day) for r in found.collect()) == [(i, 20) for i in range(20)]
    assert compared == [3, 3, 3]
