"""Ready-to-run jobs over a folder of feed tables: each takes ``(spark, source_dir)``.

``source_dir`` holds one Parquet dataset per feed table
(``market_wide.parquet``, ``orders_customers.parquet``, ...). Jobs that only
report on the current star compute it from the feeds without writing; jobs
whose purpose is to maintain tables write under a fresh folder of the
warehouse root (see ``starweave.session.warehouse_root``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import analytics, approx, changes, identity, quality, reports, similar_names, staging
from starweave.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT, MemberSpec, member_candidates
from starweave.operators.facts import FACT_PUBLIC, priced_facts
from starweave.plans import retirement, summaries
from starweave.plans.star import Star, build_star
from starweave.schemas import FEED_SCHEMAS, MART_KEY, ORDER_TABLES, REPORT_COLUMNS
from starweave.session import configure, job_dir, new_run_dir
from starweave.sources.feeds import read_feeds
from starweave.sources.storage import write_clustered


def _star(spark: SparkSession, source_dir: str) -> Star:
    configure(spark)
    return build_star(read_feeds(spark, source_dir))


def _written(spark: SparkSession, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` under a fresh run folder and return the written rows."""
    path = f"{new_run_dir(spark, name)}/{name}"
    write_clustered(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_order_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries of the four feeds that find their linked rows, conformed and written to a staging table."""
    configure(spark)
    return _written(spark, "staging", staging.stage_order_feeds(read_feeds(spark, source_dir)))


def unmatched_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries dropped by staging for a missing craftsman, product or customer link."""
    configure(spark)
    return staging.unmatched_feed_rows(read_feeds(spark, source_dir))


def preview_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten staged rows for a quick look."""
    configure(spark)
    return staging.preview_staging(staging.stage_order_feeds(read_feeds(spark, source_dir)))


def load_dim_craftsman(spark: SparkSession, source_dir: str) -> DataFrame:
    """The craftsman dimension after loading every staged row, written to its table."""
    return _written(spark, "d_craftsman", _star(spark, source_dir).member_view("d_craftsman"))


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after loading every staged row, written to its table."""
    return _written(spark, "d_product", _star(spark, source_dir).member_view("d_product"))


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after loading every staged row, written to its table."""
    return _written(spark, "d_customer", _star(spark, source_dir).member_view("d_customer"))


def load_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact after loading every staged row, written to a table partitioned by creation month."""
    facts = _star(spark, source_dir).facts.select(*FACT_PUBLIC, "created_month")
    return _written(spark, "f_order", facts, partition_by="created_month").select(*FACT_PUBLIC)


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with its member attributes, completion days and report month."""
    return _star(spark, source_dir).order_detail()


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer-by-month report over the fully loaded star."""
    star = _star(spark, source_dir)
    return reports.customer_report(star.keyed(CUSTOMER, CRAFTSMAN), star.customers)


def latest_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five newest rows of the customer-by-month report."""
    return reports.latest_report_rows(customer_report(spark, source_dir))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.sales_by_product(star.keyed(PRODUCT, with_type=False), star.products, NATURAL_CUSTOMER)


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.sales_by_customer(star.keyed(CUSTOMER), star.customers)


# Reports that show no surrogate id run on facts keyed by natural values and skip id assignment.
NATURAL_CUSTOMER = (CUSTOMER.digest_col,)


def _natural(spark: SparkSession, source_dir: str, with_type: bool = True) -> DataFrame:
    return _star(spark, source_dir).natural_priced(with_type)


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_day(_natural(spark, source_dir, with_type=False), NATURAL_CUSTOMER)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(_natural(spark, source_dir, with_type=False), NATURAL_CUSTOMER)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_year(_natural(spark, source_dir, with_type=False), NATURAL_CUSTOMER)


def sales_by_craftsman(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.sales_by_craftsman(star.keyed(CRAFTSMAN), star.craftsmen, NATURAL_CUSTOMER, (PRODUCT.digest_col,))


def craftsman_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.craftsman_monthly_report(star.keyed(CRAFTSMAN), star.craftsmen, NATURAL_CUSTOMER)


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_monthly_sales(_natural(spark, source_dir), NATURAL_CUSTOMER)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top_products_by_revenue(reports.sales_by_product(star.keyed(PRODUCT, with_type=False), star.products, NATURAL_CUSTOMER))


def top_craftsmen_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top_craftsmen_per_month(
        reports.craftsman_monthly_report(star.keyed(CRAFTSMAN), star.craftsmen, NATURAL_CUSTOMER)
    )


def status_counts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_counts_by_month(_natural(spark, source_dir, with_type=False))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(_star(spark, source_dir).keyed(CUSTOMER))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    natural = _natural(spark, source_dir, with_type=False)
    return analytics.customer_cohort_retention(natural.withColumnRenamed(CUSTOMER.digest_col, "customer_id"))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_customers_by_month(_star(spark, source_dir).keyed(CUSTOMER, with_type=False))


def rolling_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_customer_spend(customer_report(spark, source_dir))


def category_growth_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_growth_month_over_month(category_monthly_sales(spark, source_dir))


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return analytics.late_delivery_report(staging.raw_deliveries(read_feeds(spark, source_dir)))


def _natural_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _natural(spark, source_dir)
    return d.withColumn("completion_days", F.datediff("order_completion_date", "order_created_date"))


def completion_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.completion_time_by_category(_natural_detail(spark, source_dir))


def report_month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each report month had arrived by the end of each later month, to decide when to close it."""
    return analytics.report_month_completeness(_natural(spark, source_dir, with_type=False))


def customer_age_band_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    birthdays = member_candidates(star.staged, CUSTOMER).select(CUSTOMER.digest(), "customer_birthday")
    priced = star.natural_priced(with_type=False).join(birthdays, CUSTOMER.digest_col, "inner")
    return analytics.customer_age_band_spend(priced, NATURAL_CUSTOMER)


def product_co_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_co_purchase(_star(spark, source_dir).keyed(PRODUCT, CUSTOMER, with_type=False))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows the load refuses, with the reason, written to a quarantine table."""
    configure(spark)
    staged = staging.stage_order_feeds(read_feeds(spark, source_dir))
    return _written(spark, "quarantine", quality.quarantine_rejected_rows(staged))


def suspicious_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows failing plausibility checks, written to a review table."""
    configure(spark)
    staged = staging.stage_order_feeds(read_feeds(spark, source_dir))
    return _written(spark, "suspicious_values", quality.suspicious_values_report(staged))


def duplicate_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that several source orders collapse into."""
    star = _star(spark, source_dir)
    return quality.duplicate_fact_keys(star.staged, star.dims)


def resolve_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staged rows that claim a fact, kept or rejected with the reason; the rejected get a table of their own."""
    star = _star(spark, source_dir)
    resolved = _written(spark, "resolved_rows", quality.resolve_duplicates(star.staged, star.dims))
    _written(spark, "rejected_duplicates", resolved.where(F.col("outcome") != "kept"))
    return resolved


def superseded_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts that no order's latest delivery supports any more; reports count those purchases twice."""
    star = _star(spark, source_dir)
    return quality.superseded_facts(star.staged, star.dims, star.facts)


def feed_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows delivered, dropped, staged, rejected, accepted, and facts reached."""
    configure(spark)
    feeds = read_feeds(spark, source_dir)
    star = build_star(feeds)
    tables = {src: feeds.table(name) for src, name in ORDER_TABLES.items()}
    return quality.feed_load_reconciliation(tables, staging.unmatched_feed_rows(feeds), star.staged, star.dims)


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values and blank strings of every column of the eight feed tables."""
    configure(spark)
    feeds = read_feeds(spark, source_dir)
    parts = [quality.column_profile(name, feeds.table(name)) for name in FEED_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def mart_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and unique-key violations of the customer report, one row per broken rule."""
    report = customer_report(spark, source_dir)
    not_null = [c for c in REPORT_COLUMNS if c != "median_time_order_completed"]
    return quality.table_violations(report, not_null, MART_KEY)


# Default parameters of the change-tracking reports.
CHANGE_WATERMARK = dt.datetime(2025, 7, 1, 0, 0, 0)
CHANGE_DAY = dt.date(2025, 3, 15)
AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
# Two month ends that reports compare.
MONTH_ENDS = (dt.datetime(2025, 2, 28, 23, 59, 59, 999999), dt.datetime(2025, 3, 31, 23, 59, 59, 999999))


def open_order_changes(spark: SparkSession, source_dir: str, moments: tuple[dt.datetime, dt.datetime] = MONTH_ENDS) -> DataFrame:
    """Orders that are new, changed or gone between the lists of unfinished orders at two month ends."""
    configure(spark)
    return changes.open_order_changes(staging.raw_deliveries(read_feeds(spark, source_dir)), *moments)


def changed_orders_since(spark: SparkSession, source_dir: str, watermark: dt.datetime = CHANGE_WATERMARK) -> DataFrame:
    """Facts changed after the watermark, directly or through one of their members."""
    star = _star(spark, source_dir)
    return changes.changed_orders_since(star.staged, star.dims, star.facts, watermark)


def affected_customer_months(spark: SparkSession, source_dir: str, day: dt.date = CHANGE_DAY) -> DataFrame:
    """Customer-months a refresh must recompute after the deliveries of one arrival day."""
    star = _star(spark, source_dir)
    return changes.affected_customer_months(star.staged, star.dims, star.facts, day)


def detect_member_changes(spark: SparkSession, source_dir: str, day: dt.date = CHANGE_DAY) -> DataFrame:
    """One day's customer versions tagged new, changed or unchanged."""
    configure(spark)
    staged = staging.stage_order_feeds(read_feeds(spark, source_dir))
    return changes.detect_member_changes(staged, CUSTOMER, day)


def legacy_delta_report(spark: SparkSession, source_dir: str, watermark: dt.datetime = CHANGE_WATERMARK) -> DataFrame:
    """The report rules applied to changed facts only, as an aggregate-the-delta refresh computes it."""
    star = _star(spark, source_dir)
    values = ("order_created_date", "order_completion_date", "order_status")
    changed = changes.changed_orders_since(star.staged, star.dims, star.facts, watermark, keep=values)
    priced = priced_facts(changed, star.products)
    return reports.customer_month_metrics(priced).select(
        "customer_id",
        "report_period",
        "customer_money_spent",
        "platform_money",
        "count_order",
        "avg_price_order",
        "median_time_order_completed",
        "top_product_category",
        "favourite_craftsman",
        "count_order_not_done",
    )


def customer_report_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The customer-by-month report from the deliveries that had arrived by ``as_of``."""
    configure(spark)
    feeds = read_feeds(spark, source_dir)
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cut = {name: feeds.table(name).where(F.col("arrived_at") <= cutoff) for name in ORDER_TABLES.values()}
    star = build_star(feeds.with_tables(**cut))
    return reports.customer_report(star.priced(), star.customers)


# Report periods the backfill job rewrites.
BACKFILL_MONTHS = ["2023-01", "2023-02", "2023-03"]


# The tables hold six years of arrivals; a first load takes them in batches of two years.
DAYS_PER_BATCH = 730


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return staging.stage_order_feeds(read_feeds(spark, source_dir))


# The feed that was down while the others were loaded.
DELAYED_SOURCE = 3


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++)."""
    return approx.approx_distinct_customers_by_month(_natural(spark, source_dir, with_type=False), NATURAL_CUSTOMER)


def approx_completion_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th completion-day percentiles per month."""
    return approx.approx_completion_percentiles(_natural_detail(spark, source_dir))


def approx_heavy_craftsmen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Craftsmen with a large share of all orders, from a bounded frequent-items sketch."""
    return approx.approx_heavy_craftsmen(_star(spark, source_dir).keyed(CRAFTSMAN, with_type=False))


def cross_source_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members delivered by more than one source under different source ids."""
    star = _star(spark, source_dir)
    return identity.cross_source_customers(star.staged, star.customers, star.natural_priced(with_type=False))


def spelling_variant_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members equal up to case, surrounding white space and Unicode form."""
    star = _star(spark, source_dir)
    return identity.spelling_variant_members(star.customers, star.keyed(CUSTOMER, with_type=False))


def similar_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer names that one or two typing errors tell apart, with the birthdays both have."""
    return similar_names.similar_customer_names(member_candidates(_staged(spark, source_dir), CUSTOMER))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids grouping customer members linked by folded email or shared source ids."""
    star = _star(spark, source_dir)
    return identity.customer_identity_resolution(star.staged, star.customers)
