"""Customer and category analytics over the order detail and the sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import (
    average_money,
    count_where,
    median_days,
    money,
    most_frequent_text,
    report_period,
    utc_date,
)
from starweave.session import ensure_checkpoint_dir


def month_index(period: str | Column) -> Column:
    """Calendar month number of a 'YYYY-MM' period, so that consecutive months differ by 1."""
    p = F.col(period) if isinstance(period, str) else period
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def customer_lifetime_summary(detail: DataFrame) -> DataFrame:
    """Per customer: active span, months, orders, revenue, average order, finished share, favourite category."""
    return detail.groupBy("customer_id").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count_distinct("report_period").cast("int").alias("active_months"),
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("product_price")).alias("revenue"),
        average_money(F.sum("product_price"), F.count(F.lit(1))).alias("avg_order_value"),
        (count_where(F.col("order_status") == "done") / F.count(F.lit(1))).cast("double").alias("done_share"),
        most_frequent_text("product_type").alias("favourite_category"),
    )


def _activity(detail: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with a fact, with the customer's first month."""
    active = detail.select("customer_id", "report_period").distinct()
    first = active.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    return active.join(first, "customer_id", "inner")


def customer_cohort_retention(detail: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time customers and the share still ordering each later month."""
    act = _activity(detail).withColumn(
        "months_after", (month_index("report_period") - month_index("cohort")).cast("int")
    )
    sizes = act.where(F.col("months_after") == 0).groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = act.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort", "inner").select(
        "cohort",
        "months_after",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_customers_by_month(detail: DataFrame) -> DataFrame:
    """Per month: active customers, how many are new, how many return, and new customers' revenue."""
    first = detail.groupBy("customer_id").agg(F.min("report_period").alias("_first"))
    d = detail.join(first, "customer_id", "inner")
    is_new = F.col("report_period") == F.col("_first")
    agg = d.groupBy("report_period").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct(F.when(is_new, F.col("customer_id"))).alias("new_customers"),
        F.sum(F.when(is_new, F.col("product_price"))).alias("_new_rev"),
    )
    return agg.select(
        "report_period",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        money(F.coalesce(F.col("_new_rev"), F.lit(0))).alias("new_revenue"),
    )


def rolling_customer_spend(report: DataFrame) -> DataFrame:
    """Per customer and active month: the month's spend and the trailing twelve calendar months'."""
    r = report.select("customer_id", "report_period", "customer_money_spent", "count_order").withColumn(
        "_m", month_index("report_period")
    )
    # One row per active month of a customer: the window holds at most the customer's months.
    w = Window.partitionBy("customer_id").orderBy("_m").rangeBetween(-11, 0)
    return r.select(
        "customer_id",
        "report_period",
        F.col("customer_money_spent").alias("month_spend"),
        money(F.sum("customer_money_spent").over(w)).alias("rolling_12m_spend"),
        F.sum("count_order").over(w).cast("long").alias("rolling_12m_orders"),
    )


def category_growth_month_over_month(category_sales: DataFrame) -> DataFrame:
    """Revenue of each category against its previous calendar month (0.00 when absent)."""
    c = category_sales.select("product_type", "report_period", "revenue").withColumn("_m", month_index("report_period"))
    # One row per month of a category, so each window partition is small.
    w = Window.partitionBy("product_type").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("revenue").over(w)).otherwise(F.lit(0))
    out = c.withColumn("prev_revenue", money(prev))
    return out.select(
        "product_type",
        "report_period",
        "revenue",
        "prev_revenue",
        F.when(
            F.col("prev_revenue") != 0,
            (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
        ).alias("growth"),
    )


def late_delivery_report(deliveries: DataFrame) -> DataFrame:
    """How late deliveries reach the warehouse, per source and creation month.

    ``deliveries`` holds (source, order_id, arrived_at, order_created_date) of the raw
    order tables; repeated rows are counted once.
    """
    d = (
        deliveries.select("source", "order_id", "arrived_at", "order_created_date")
        .where(F.col("order_created_date").isNotNull())
        .distinct()
        .withColumn("lag_days", F.datediff(utc_date("arrived_at"), F.col("order_created_date")))
    )
    agg = d.groupBy("source", report_period("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        count_where(F.col("lag_days") > 30).alias("late_deliveries"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
    return agg.withColumn("late_share", (F.col("late_deliveries") / F.col("deliveries")).cast("double"))


def report_month_completeness(priced: DataFrame) -> DataFrame:
    """How much of each creation month was known by the end of each month in which some of it arrived.

    A fact becomes known with its first delivery. ``orders`` and ``revenue`` add up from the first
    month on, so a period's last row has all of it.
    """
    known = priced.groupBy("report_period", report_period(utc_date("first_arrived_at")).alias("known_by")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").alias("revenue")
    )
    # One row for each month in which a period grew: a window holds a few dozen.
    period = Window.partitionBy("report_period")
    so_far = period.orderBy("known_by").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(period)
    return known.select(
        "report_period",
        "known_by",
        F.sum("orders").over(so_far).alias("orders"),
        money(F.sum("revenue").over(so_far)).alias("revenue"),
        F.when(total != 0, F.sum("revenue").over(so_far).cast("double") / total.cast("double")).alias("revenue_share"),
    )


def completion_time_by_category(detail: DataFrame) -> DataFrame:
    """Exact median and spread of completion days per product category and month."""
    d = detail.where(F.col("completion_days").isNotNull())
    return d.groupBy("product_type", "report_period").agg(
        F.count(F.lit(1)).alias("completed"),
        median_days("completion_days").alias("median_days"),
        F.min("completion_days").cast("int").alias("min_days"),
        F.max("completion_days").cast("int").alias("max_days"),
        count_where(F.col("completion_days") < 0).alias("negative_days"),
    )


def age_in_years(birthday: str | Column, on: str | Column) -> Column:
    """Whole years completed from ``birthday`` to ``on``."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    d = F.col(on) if isinstance(on, str) else on
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    """Age band labels; 'unknown' for a missing birthday or an age outside 0..110."""
    return (
        F.when(age.isNull() | (age < 0) | (age > 110), "unknown")
        .when(age < 25, "under 25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65+")
    )


def customer_age_band_spend(priced: DataFrame, customer_key: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Orders, revenue and customers per order year and customer age band at order time.

    ``priced`` carries each fact's ``customer_birthday`` (the member's current value).
    """
    band = age_band(age_in_years("customer_birthday", "order_created_date"))
    return priced.groupBy(F.year("order_created_date").cast("int").alias("order_year"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("product_price")).alias("revenue"),
        F.count_distinct(*customer_key).alias("customers"),
    )


# A basket with more products is paired in several tasks.
LARGE_BASKET = 2000

_BASKET = ["customer_id", "report_period"]


def _small_basket_pairs(baskets: DataFrame) -> DataFrame:
    """(customer_id, product_a, product_b, baskets) with product_a < product_b, each customer paired in one task.

    With a customer's baskets in one place, neither pairing nor counting them moves a pair.
    """
    listed = baskets.repartition("customer_id").groupBy(*_BASKET).agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    first = listed.select("customer_id", "products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    return _per_customer(first.select("customer_id", "product_a", F.explode(later).alias("product_b")))


def _large_basket_pairs(baskets: DataFrame, sizes: DataFrame, large: int) -> DataFrame:
    """The same rows for customers with large baskets.

    The products of a basket are dealt into portions, each of which meets the whole basket in
    a task of its own; there are as many portions as the basket is times too large.
    """
    sized = baskets.join(sizes, _BASKET).withColumn("portions", F.ceil(F.col("size") / large).cast("int"))
    dealt = sized.select(*_BASKET, F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "portions").cast("int").alias("portion"))
    every = F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
    copied = sized.select(*_BASKET, F.col("product_id").alias("product_b"), every.alias("portion"))
    return _per_customer(dealt.join(copied, [*_BASKET, "portion"]).where("product_a < product_b"))


def _per_customer(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("customer_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def product_co_purchase(facts: DataFrame, min_customers: int = 2, large_basket: int = LARGE_BASKET) -> DataFrame:
    """Product pairs bought together in one customer's month by at least ``min_customers`` customers.

    A basket is a customer's distinct products in one month; the baskets are stored once.
    Products bought by fewer than ``min_customers`` customers cannot be in any reported pair,
    so they are dropped before pairing. Pairs are counted per customer first, and those counts
    are combined map-side before the only shuffle of pairs.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    baskets = facts.select(
        "customer_id", report_period("order_created_date").alias("report_period"), "product_id"
    ).distinct().checkpoint()
    support = baskets.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("support"), F.count_distinct("customer_id").alias("_buyers")
    )
    eligible = support.where(F.col("_buyers") >= min_customers).select("product_id")
    b = baskets.join(eligible, "product_id", "left_semi")
    sizes = b.groupBy(*_BASKET).agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > large_basket).select("customer_id").distinct()
    pairs = _small_basket_pairs(b.join(large, "customer_id", "left_anti")).unionByName(
        _large_basket_pairs(b.join(large, "customer_id", "left_semi"), sizes, large_basket)
    )
    counted = pairs.groupBy("product_a", "product_b").agg(
        F.sum("baskets").alias("baskets"), F.count(F.lit(1)).alias("customers")
    )
    s = support.select("product_id", "support")
    out = (
        counted.where(F.col("customers") >= min_customers)
        .join(s.withColumnRenamed("product_id", "product_a").withColumnRenamed("support", "support_a"), "product_a")
        .join(s.withColumnRenamed("product_id", "product_b").withColumnRenamed("support", "support_b"), "product_b")
    )
    return out.select("product_a", "product_b", "baskets", "customers", "support_a", "support_b")
