"""The order fact: one row per (craftsman, product, customer, creation date).

Staged rows are first reduced to one candidate per natural fact key with a hash
aggregate (partial aggregation absorbs repeated deliveries and hot sellers),
and only then joined to the three dimensions to swap natural keys for
surrogate ids. The winning delivery is the latest arrival; ties go to the
latest completion date, then the smallest status, NULL last in both. That is a
single ``min`` over a struct whose fields are arranged so that ascending order
is the preference order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.columns import completion_days, report_period
from starweave.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT, MemberSpec, member_candidates
from starweave.operators.keys import assign_surrogate_keys, number_new_rows

FACT_KEY = ["craftsman_id", "product_id", "customer_id", "order_created_date"]
# The order in which facts are numbered.
FACT_ORDER = ["first_arrived_at", "customer_id", "craftsman_id", "product_id", "order_created_date"]
FACT_PUBLIC = [
    "order_id",
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
]
FACT_STORED = FACT_PUBLIC + ["first_arrived_at", "last_arrived_at", "created_month", "key_bucket"]
# The stored fact is partitioned by creation month and a hash bucket of the customer, so a
# batch of (mostly recent, partly late) deliveries rewrites only the partitions it touches.
# A warehouse stores its bucket count when it is created, so later runs can't change it.
# Choose it by data volume so that a (month, bucket) partition stays a modest rewrite.
FACT_PARTITIONS = ["created_month", "key_bucket"]
DEFAULT_FACT_BUCKETS = 4

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("craftsman_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("order_created_date", T.DateType(), True),
        T.StructField("order_completion_date", T.DateType(), True),
        T.StructField("order_status", T.StringType(), True),
        T.StructField("first_arrived_at", T.TimestampNTZType(), True),
        T.StructField("last_arrived_at", T.TimestampNTZType(), True),
        T.StructField("created_month", T.StringType(), True),
        T.StructField("key_bucket", T.IntegerType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]
)

# A fact before it has ids: the digests of its members' natural keys, and the date.
DIGEST_KEY = [CRAFTSMAN.digest_col, PRODUCT.digest_col, CUSTOMER.digest_col, "order_created_date"]
_FAR_FUTURE_DAYS = 10**9


def key_bucket(customer_id: str | Column = "customer_id", buckets: int = DEFAULT_FACT_BUCKETS) -> Column:
    """Hash bucket of a customer id, the second partition level of the stored fact."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def partition_filter(pairs: list[tuple[str, int]]) -> Column:
    """Predicate on (created_month, key_bucket) matching exactly ``pairs``; prunes at the scan."""
    by_month: dict[str, list[int]] = {}
    for month, bucket in pairs:
        by_month.setdefault(month, []).append(int(bucket))
    terms = [
        (F.col("created_month") == F.lit(m)) & F.col("key_bucket").isin(sorted(b)) for m, b in sorted(by_month.items())
    ]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def fact_usable(staged: DataFrame) -> Column:
    """Rows the fact load can use: all member keys and the creation date present."""
    conds = [
        CRAFTSMAN.key_present(),
        PRODUCT.key_present(),
        CUSTOMER.key_present(),
        F.col("order_created_date").isNotNull(),
    ]
    return reduce(lambda a, b: a & b, conds)


def with_digests(staged: DataFrame, *columns: str) -> DataFrame:
    """The rows that the fact load can use, with ``DIGEST_KEY`` and the named columns."""
    usable = staged.where(fact_usable(staged))
    return usable.select(CRAFTSMAN.digest(), PRODUCT.digest(), CUSTOMER.digest(), "order_created_date", *columns)


def _ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def delivery_preference(arrived: str, completed: str, status: str) -> Column:
    """Ascending order of this struct is the order of preference between deliveries."""
    return F.struct(
        (-_ntz_micros(F.col(arrived))).alias("neg_arrival"),
        F.coalesce(-F.unix_date(F.col(completed)), F.lit(_FAR_FUTURE_DAYS)).alias("neg_completion"),
        F.col(status).isNull().cast("int").alias("status_null"),
        F.col(status).alias("status"),
        F.col(arrived).alias("arrived_at"),
        F.col(completed).alias("completion"),
    )


def fact_candidates(staged: DataFrame) -> DataFrame:
    """One row per ``DIGEST_KEY``: its price, first/last arrival and the winning delivery's values."""
    agg = (
        with_digests(staged, "product_price", "arrived_at", "order_completion_date", "order_status")
        .groupBy(*DIGEST_KEY)
        .agg(
            # The price is part of the product's key, so all rows of a fact have the same.
            F.min("product_price").alias("product_price"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.min(delivery_preference("arrived_at", "order_completion_date", "order_status")).alias("_w"),
        )
    )
    return agg.select(
        *DIGEST_KEY,
        "product_price",
        "first_arrived_at",
        F.col("_w.arrived_at").alias("last_arrived_at"),
        F.col("_w.completion").alias("order_completion_date"),
        F.col("_w.status").alias("order_status"),
    )


def with_member_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows with the surrogate ids of their three members in place of the digests."""
    out = rows
    for spec in (CRAFTSMAN, PRODUCT, CUSTOMER):
        out = out.join(dims[spec.table].select(spec.id_col, spec.digest()), spec.digest_col).drop(spec.digest_col)
    return out


def map_to_members(candidates: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the member digests of fact candidates for surrogate ids."""
    mapped = with_member_ids(candidates, dims)
    return mapped.select(
        *FACT_KEY,
        "first_arrived_at",
        "last_arrived_at",
        "order_completion_date",
        "order_status",
    )


def resolve_facts(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact table after loading every staged row at once (stored columns)."""
    cand = map_to_members(fact_candidates(staged), dims)
    with_ids = assign_surrogate_keys(cand, "order_id", FACT_ORDER)
    return (
        with_ids.withColumn("created_month", report_period("order_created_date"))
        .withColumn("key_bucket", key_bucket())
        .select(*FACT_STORED)
    )


def upsert_facts(existing: DataFrame, batch_candidates: DataFrame, stamp: Column) -> DataFrame:
    """Merge mapped fact candidates of a batch into the stored facts of the months it touches.

    ``existing`` must hold every stored fact (with ``changed_at``) of those
    months. Facts the batch creates or whose completion date or status it alters
    get ``changed_at = stamp``; new facts have no ``order_id`` yet.
    """
    e = existing.select(
        *FACT_KEY,
        F.col("order_id").alias("_id"),
        F.col("first_arrived_at").alias("_ef"),
        F.col("changed_at").alias("_ec"),
        delivery_preference("last_arrived_at", "order_completion_date", "order_status").alias("_ew"),
    )
    c = batch_candidates.select(
        *FACT_KEY,
        F.col("first_arrived_at").alias("_cf"),
        delivery_preference("last_arrived_at", "order_completion_date", "order_status").alias("_cw"),
    )
    j = e.join(c, FACT_KEY, "full_outer")
    w = (
        F.when(F.col("_ew").isNull(), F.col("_cw"))
        .when(F.col("_cw").isNull(), F.col("_ew"))
        .otherwise(F.least("_ew", "_cw"))
    )
    merged = j.select(
        *FACT_KEY, "_id", "_ec", F.least("_ef", "_cf").alias("first_arrived_at"), w.alias("_nw"), "_ew"
    )
    changed = F.col("_ew").isNull() | ~(
        F.col("_ew.completion").eqNullSafe(F.col("_nw.completion")) & F.col("_ew.status").eqNullSafe(F.col("_nw.status"))
    )
    return merged.select(
        *FACT_KEY,
        F.col("_id").alias("order_id"),
        "first_arrived_at",
        F.col("_nw.arrived_at").alias("last_arrived_at"),
        F.col("_nw.completion").alias("order_completion_date"),
        F.col("_nw.status").alias("order_status"),
        F.when(changed, stamp).otherwise(F.col("_ec")).alias("changed_at"),
    )


def number_facts(merged: DataFrame, max_order_id: int, buckets: int = DEFAULT_FACT_BUCKETS) -> DataFrame:
    """The merged facts as they are stored; new ones are numbered after ``max_order_id``."""
    full = (
        number_new_rows(merged, "order_id", FACT_ORDER, max_order_id)
        .withColumn("created_month", report_period("order_created_date"))
        .withColumn("key_bucket", key_bucket(buckets=buckets))
    )
    return full.select(*FACT_STORED, "changed_at")


def order_detail(facts: DataFrame, craftsmen: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact with its customer, craftsman and product attributes, completion days and month."""
    f = facts.select(*FACT_PUBLIC)
    c = customers.select("customer_id", "customer_name", "customer_email")
    m = craftsmen.select("craftsman_id", "craftsman_name")
    p = products.select("product_id", "product_name", "product_type", "product_price")
    j = f.join(c, "customer_id", "inner").join(m, "craftsman_id", "inner").join(p, "product_id", "inner")
    return j.select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_email",
        "craftsman_id",
        "craftsman_name",
        "product_id",
        "product_name",
        "product_type",
        "product_price",
        "order_created_date",
        "order_completion_date",
        "order_status",
        completion_days("order_completion_date", "order_created_date").alias("completion_days"),
        report_period("order_created_date").alias("report_period"),
    )


def natural_priced(staged: DataFrame, with_type: bool = True) -> DataFrame:
    """Facts identified by the digests of their members' natural keys, with price, current product type and month.

    Equivalent to ``priced_facts`` for reports that show no surrogate id: the
    natural fact key maps one-to-one to the surrogate one, and the price is part
    of the product key, so no dimension ids or sorts are needed. Only the product
    type needs a join; leave it out where a report doesn't show categories.
    """
    if not with_type:
        return fact_candidates(staged).withColumn("report_period", report_period("order_created_date"))
    types = member_candidates(staged, PRODUCT).select(PRODUCT.digest(), "product_type")
    facts = fact_candidates(staged)
    return facts.join(types, PRODUCT.digest_col, "inner").withColumn(
        "report_period", report_period("order_created_date")
    )


def priced_facts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with their product's price and type, the input of every sales report."""
    p = products.select("product_id", "product_price", "product_type")
    return facts.select(*FACT_PUBLIC).join(p, "product_id", "inner").withColumn(
        "report_period", report_period("order_created_date")
    )
