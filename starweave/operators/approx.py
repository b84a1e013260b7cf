"""Approximate aggregates for dashboards: one pass, memory bounded per group.

- distinct customers per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard error;
- completion-day percentiles: the Greenwald-Khanna summary behind
  ``percentile_approx``, whose rank error is at most 1/accuracy;
- heavy craftsmen: a frequent-items sketch (``approx_top_k``) that tracks a
  bounded number of candidates and merges partial sketches before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import report_period

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000
# Candidates the frequent-items sketch tracks, and how many top items it returns.
HEAVY_TRACKED = 10_000
HEAVY_TOP = 100


def approx_distinct_customers_by_month(facts: DataFrame, customer_key: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Estimated distinct ordering customers per creation month."""
    # A composite key enters the sketch as one 64-bit hash of its columns.
    who = F.col(customer_key[0]) if len(customer_key) == 1 else F.xxhash64(*customer_key)
    return facts.groupBy(report_period("order_created_date").alias("report_period")).agg(
        F.approx_count_distinct(who, DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_completion_percentiles(detail: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of completion days per month; exact count."""
    d = detail.where(F.col("completion_days").isNotNull())
    agg = d.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("completed"),
        F.percentile_approx("completion_days", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "report_period",
        "completed",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )


def approx_heavy_craftsmen(facts: DataFrame, min_share: float = 0.05, floor_share: float = 0.04) -> DataFrame:
    """Craftsmen holding at least ``min_share`` of all facts, with their estimated share.

    Items are reported when the estimate reaches the midpoint of ``floor_share``
    and ``min_share``; the sketch's count error (a small fraction of all facts)
    keeps every craftsman above ``min_share`` in and every one below
    ``floor_share`` out.
    """
    sketch = facts.agg(
        F.expr(f"approx_top_k(craftsman_id, {HEAVY_TOP}, {HEAVY_TRACKED})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = sketch.select(F.explode("_top").alias("_i"), "_n")
    out = items.select(
        F.col("_i.item").cast("long").alias("craftsman_id"),
        (F.col("_i.count") / F.col("_n")).cast("double").alias("est_share"),
    )
    return out.where(F.col("est_share") >= (min_share + floor_share) / 2)
