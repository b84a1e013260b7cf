"""Small monthly summaries that answer questions about any span of months.

Each month of facts is summarised once: exact counts, a HyperLogLog sketch of its customers
and a KLL sketch of its completion days. Sketches merge, so a span is answered from the
summaries of its months alone, a few ten kilobytes each, however many facts the months have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starweave.functions.columns import completion_days
from starweave.plans.warehouse import Warehouse

SUMMARIES = "month_summaries"
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("orders", T.LongType()),
        T.StructField("completed", T.LongType()),
        T.StructField("customers", T.BinaryType()),
        T.StructField("days", T.BinaryType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("report_period", T.StringType()),
    ]
)
# 2^14 registers: a standard error of 0.8 % of the customers.
CUSTOMER_SKETCH = 14
# A rank error below 0.5 % of the completed orders.
DAYS_SKETCH = 1000


def month_summaries(wh: Warehouse) -> DataFrame:
    return wh.store.read(SUMMARIES, SUMMARY_SCHEMA)


def refresh_month_summaries(wh: Warehouse) -> list[str]:
    """Summarise the months whose facts changed since their last summary; returns these months.

    A month has changed if its latest change or its number of facts is another, so removed facts count too.
    """
    facts = wh.facts()
    state = ["report_period", "orders", "changed_at"]
    now = facts.groupBy(F.col("created_month").alias("report_period")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("changed_at").alias("changed_at")
    )
    # One row per month on both sides.
    current = {tuple(r) for r in now.select(*state).collect()}
    stored = {tuple(r) for r in month_summaries(wh).select(*state).collect()}
    months = sorted({month for month, *_ in current ^ stored})
    if months:
        fresh = (
            facts.where(F.col("created_month").isin(months))
            .withColumn("completion_days", completion_days("order_completion_date", "order_created_date").cast("long"))
            .groupBy(F.col("created_month").alias("report_period"))
            .agg(
                F.count(F.lit(1)).alias("orders"),
                F.count("completion_days").alias("completed"),
                F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"),
                F.kll_sketch_agg_bigint("completion_days", DAYS_SKETCH).alias("days"),
                F.max("changed_at").alias("changed_at"),
            )
        )
        staged = wh.store.stage(SUMMARIES, fresh.select(*SUMMARY_SCHEMA.names), "report_period")
        wh.store.commit(SUMMARIES, staged, "report_period", emptied=[f"report_period={m}" for m in months])
    return months


def month_span_estimates(summaries: DataFrame) -> DataFrame:
    """One row per first and last month: exact counts, estimated customers and completion percentiles of the span."""
    periods = [r["report_period"] for r in summaries.select("report_period").collect()]
    firsts = F.filter(F.lit(periods).cast("array<string>"), lambda p: p <= F.col("report_period"))
    # Each month joins the spans that began before it, and every span grows month by month.
    span = Window.partitionBy("first_period").orderBy("report_period").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.withColumn("first_period", F.explode(firsts)).select(
        "first_period",
        F.col("report_period").alias("last_period"),
        F.sum("orders").over(span).alias("orders"),
        F.sum("completed").over(span).alias("completed"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).cast("double").alias("customers_estimate"),
        F.kll_merge_agg_bigint("days").over(span).alias("days"),
    )
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return merged.withColumns(
        {
            name: F.when(F.col("completed") > 0, F.kll_sketch_get_quantile_bigint("days", F.lit(q).cast("double"))).cast("int")
            for name, q in percentiles.items()
        }
    ).drop("days")
