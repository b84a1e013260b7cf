"""Reports over the star: the customer-by-month report and the sales summaries.

Each report is one grouped aggregation over facts priced by their product.
Favourite craftsman and top category use deterministic ``mode`` and the
median uses exact ``percentile``; all three merge partial buffers, so every
report needs a single shuffle on its group key and hot groups are combined
map-side. Member attributes are joined after aggregating, on the much smaller
grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import (
    average_money,
    completion_days,
    count_where,
    median_days,
    money,
    most_frequent,
    most_frequent_text,
    platform_fee,
    report_period,
)
from starweave.schemas import REPORT_COLUMNS


def _status_counts(status: str = "order_status") -> list:
    s = F.col(status)
    return [
        count_where(s == "created").alias("count_order_created"),
        count_where(s == "in progress").alias("count_order_in_progress"),
        count_where(s == "delivery").alias("count_order_delivery"),
        count_where(s == "done").alias("count_order_done"),
        count_where(s != "done").alias("count_order_not_done"),
    ]


def customer_month_metrics(priced: DataFrame) -> DataFrame:
    """Metrics per (customer_id, report_period) from priced facts, before member attributes."""
    days = completion_days("order_completion_date", "order_created_date")
    return priced.groupBy("customer_id", "report_period").agg(
        money(F.sum("product_price")).alias("customer_money_spent"),
        platform_fee(F.sum("product_price")).alias("platform_money"),
        F.count(F.lit(1)).alias("count_order"),
        average_money(F.sum("product_price"), F.count(F.lit(1))).alias("avg_price_order"),
        median_days(days).alias("median_time_order_completed"),
        most_frequent_text("product_type").alias("top_product_category"),
        most_frequent("craftsman_id").alias("favourite_craftsman"),
        *_status_counts(),
    )


def customer_report(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer-by-month report (one row per customer and creation month)."""
    metrics = customer_month_metrics(priced)
    members = customers.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"
    )
    return metrics.join(members, "customer_id", "inner").select(*REPORT_COLUMNS)


def latest_report_rows(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the newest report_period, ties to the smallest customer_id."""
    return report.orderBy(F.desc("report_period"), F.asc("customer_id")).limit(n).select(
        "customer_id",
        "report_period",
        "customer_name",
        "customer_money_spent",
        "count_order",
        "top_product_category",
        "favourite_craftsman",
    )


def _sales_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("product_price")).alias("revenue"),
        platform_fee(F.sum("product_price")).alias("platform_fee"),
    ]


def sales_by_product(priced: DataFrame, products: DataFrame, customer_key: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Orders, revenue, fee and distinct customers per product member."""
    agg = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct(*customer_key).alias("customers")
    )
    p = products.select("product_id", "product_name", "product_type", "product_price")
    j = agg.join(p, "product_id", "inner")
    revenue = money(F.col("orders") * F.col("product_price"))
    return j.select(
        "product_id",
        "product_name",
        "product_type",
        "product_price",
        "orders",
        revenue.alias("revenue"),
        platform_fee(F.col("orders") * F.col("product_price")).alias("platform_fee"),
        "customers",
    )


def sales_by_customer(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue, fee, first/last order date and active months per customer."""
    agg = priced.groupBy("customer_id").agg(
        *_sales_aggs(),
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count_distinct("report_period").cast("int").alias("months"),
    )
    c = customers.select("customer_id", "customer_name", "customer_email")
    return agg.join(c, "customer_id", "inner").select(
        "customer_id",
        "customer_name",
        "customer_email",
        "orders",
        "revenue",
        "platform_fee",
        "first_order_date",
        "last_order_date",
        "months",
    )


def _sales_by(priced: DataFrame, key, name: str, customer_key: tuple[str, ...]) -> DataFrame:
    return priced.groupBy(key.alias(name)).agg(
        *_sales_aggs(),
        F.count_distinct(*customer_key).alias("customers"),
        count_where(F.col("order_status") == "done").alias("done_orders"),
    )


# Columns identifying a customer: the surrogate id, or the natural key on id-free facts.
CUSTOMER_ID = ("customer_id",)


def sales_by_day(priced: DataFrame, customer_key: tuple[str, ...] = CUSTOMER_ID) -> DataFrame:
    """Orders, revenue, fee, distinct customers and finished orders per creation day."""
    return _sales_by(priced, F.col("order_created_date"), "order_date", customer_key)


def sales_by_month(priced: DataFrame, customer_key: tuple[str, ...] = CUSTOMER_ID) -> DataFrame:
    """As ``sales_by_day``, per creation month 'YYYY-MM'."""
    return _sales_by(priced, report_period("order_created_date"), "report_period", customer_key)


def sales_by_year(priced: DataFrame, customer_key: tuple[str, ...] = CUSTOMER_ID) -> DataFrame:
    """As ``sales_by_day``, per creation year."""
    return _sales_by(priced, F.year("order_created_date").cast("int"), "order_year", customer_key)


def sales_by_craftsman(
    priced: DataFrame,
    craftsmen: DataFrame,
    customer_key: tuple[str, ...] = ("customer_id",),
    product_key: tuple[str, ...] = ("product_id",),
) -> DataFrame:
    """Orders, revenue, fee, distinct customers and products per craftsman member."""
    agg = priced.groupBy("craftsman_id").agg(
        *_sales_aggs(),
        F.count_distinct(*customer_key).alias("customers"),
        F.count_distinct(*product_key).alias("products"),
    )
    m = craftsmen.select("craftsman_id", "craftsman_name", "craftsman_email")
    return agg.join(m, "craftsman_id", "inner").select(
        "craftsman_id", "craftsman_name", "craftsman_email", "orders", "revenue", "platform_fee", "customers", "products"
    )


def craftsman_monthly_report(
    priced: DataFrame, craftsmen: DataFrame, customer_key: tuple[str, ...] = ("customer_id",)
) -> DataFrame:
    """The monthly report from the seller side: one row per craftsman and creation month."""
    days = completion_days("order_completion_date", "order_created_date")
    status = F.col("order_status")
    agg = priced.groupBy("craftsman_id", "report_period").agg(
        money(F.sum("product_price")).alias("revenue"),
        platform_fee(F.sum("product_price")).alias("platform_fee"),
        F.count(F.lit(1)).alias("count_order"),
        average_money(F.sum("product_price"), F.count(F.lit(1))).alias("avg_price_order"),
        median_days(days).alias("median_completion_days"),
        most_frequent_text("product_type").alias("top_product_category"),
        count_where(status == "done").alias("count_order_done"),
        count_where(status != "done").alias("count_order_not_done"),
        F.count_distinct(*customer_key).alias("customers"),
    )
    m = craftsmen.select("craftsman_id", "craftsman_name")
    return agg.join(m, "craftsman_id", "inner").select(
        "craftsman_id",
        "report_period",
        "craftsman_name",
        "revenue",
        "platform_fee",
        "count_order",
        "avg_price_order",
        "median_completion_days",
        "top_product_category",
        "count_order_done",
        "count_order_not_done",
        "customers",
    )


def category_monthly_sales(priced: DataFrame, customer_key: tuple[str, ...] = CUSTOMER_ID) -> DataFrame:
    """Orders, revenue and distinct customers per product category (exact text) and month."""
    return priced.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("product_price")).alias("revenue"),
        F.count_distinct(*customer_key).alias("customers"),
    )


def top_products_by_revenue(by_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties to the smallest product_id, ranked."""
    top = by_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    # At most n rows reach this window, so its single partition is bounded.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name", "revenue", "orders"
    )


def top_craftsmen_per_month(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the ``n`` craftsmen with the highest revenue and their share of the month."""
    # rank <= n under row_number lets Spark cut each month to n rows before the shuffle.
    w = Window.partitionBy("report_period").orderBy(F.desc("revenue"), F.asc("craftsman_id"))
    ranked = monthly.select("report_period", "craftsman_id", "revenue", F.row_number().over(w).alias("rank"))
    totals = monthly.groupBy("report_period").agg(F.sum("revenue").alias("_total"))
    top = ranked.where(F.col("rank") <= n).join(totals, "report_period", "inner")
    return top.select(
        "report_period",
        F.col("rank").cast("int"),
        "craftsman_id",
        "revenue",
        (F.col("revenue").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def status_counts_by_month(facts: DataFrame) -> DataFrame:
    """Order funnel per creation month: facts in each known status, other values and NULL."""
    s = F.col("order_status")
    known = s.isin("created", "in progress", "delivery", "done")
    return facts.groupBy(report_period("order_created_date").alias("report_period")).agg(
        count_where(s == "created").alias("created"),
        count_where(s == "in progress").alias("in_progress"),
        count_where(s == "delivery").alias("delivery"),
        count_where(s == "done").alias("done"),
        count_where(s.isNotNull() & ~known).alias("other"),
        count_where(s.isNull()).alias("missing"),
    )
