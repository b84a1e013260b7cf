"""Conform the four order feeds into one staging table.

Each feed is projected onto the same twenty-one columns (source number, the
nineteen order/craftsman/product/customer columns with source ids, arrival
time) and the four are stacked with a positional-free ``unionByName``.
Linked tables (craftsmen, products, customers) are de-duplicated before the
join so that copies of a linked row do not fan the orders out. Joins are plain
equi-joins: adaptive execution turns them into broadcasts when the linked
side proves small at run time and splits skewed keys otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.schemas import STAGING_COLUMNS
from starweave.sources.feeds import Feeds


def _conform(df: DataFrame, source: int) -> DataFrame:
    return df.select(F.lit(source).cast("int").alias("source"), *STAGING_COLUMNS[1:])


def source_rows(feeds: Feeds) -> dict[int, DataFrame]:
    """Each source's deliveries joined to their linked rows, before the union."""
    products = feeds.masters_products.dropDuplicates()
    craftsmen3 = feeds.market_craftsmen.dropDuplicates()
    customers3 = feeds.market_customers.dropDuplicates()
    customers4 = feeds.external_customers.dropDuplicates()

    s1 = feeds.market_wide
    s2 = feeds.orders_customers.join(products, ["craftsman_id", "product_id"], "inner")
    s3 = feeds.market_orders.join(craftsmen3, "craftsman_id", "inner").join(
        customers3, "customer_id", "inner"
    )
    s4 = feeds.external_orders.join(customers4, "customer_id", "inner")
    return {1: s1, 2: s2, 3: s3, 4: s4}


def stage_order_feeds(feeds: Feeds) -> DataFrame:
    """All deliveries that find their linked rows, one staging row each, repeats kept.

    Values pass through exactly as delivered: no trimming, case or Unicode changes.
    """
    parts = [_conform(df, src) for src, df in source_rows(feeds).items()]
    return reduce(DataFrame.unionByName, parts)


def unmatched_feed_rows(feeds: Feeds) -> DataFrame:
    """Deliveries the staging drops because a linked row is missing, with the first absent link.

    Sources 2-4 link by id; a NULL id never matches. Implemented as left joins
    against the distinct link keys, so every delivery row keeps its multiplicity.
    """
    prod_keys = (
        feeds.masters_products.select("craftsman_id", "product_id")
        .dropDuplicates()
        .withColumn("_has_product", F.lit(True))
    )
    craft_keys = (
        feeds.market_craftsmen.select("craftsman_id").dropDuplicates().withColumn("_has_craftsman", F.lit(True))
    )
    cust3_keys = (
        feeds.market_customers.select("customer_id").dropDuplicates().withColumn("_has_customer", F.lit(True))
    )
    cust4_keys = (
        feeds.external_customers.select("customer_id")
        .dropDuplicates()
        .withColumn("_has_customer", F.lit(True))
    )

    s2 = (
        feeds.orders_customers.join(prod_keys, ["craftsman_id", "product_id"], "left")
        .where(F.col("_has_product").isNull())
        .select(F.lit(2).alias("source"), "order_id", "arrived_at", F.lit("craftsman_product").alias("missing"))
    )
    s3 = (
        feeds.market_orders.join(craft_keys, "craftsman_id", "left")
        .join(cust3_keys, "customer_id", "left")
        .where(F.col("_has_craftsman").isNull() | F.col("_has_customer").isNull())
        .select(
            F.lit(3).alias("source"),
            "order_id",
            "arrived_at",
            F.when(F.col("_has_craftsman").isNull(), "craftsman").otherwise("customer").alias("missing"),
        )
    )
    s4 = (
        feeds.external_orders.join(cust4_keys, "customer_id", "left")
        .where(F.col("_has_customer").isNull())
        .select(F.lit(4).alias("source"), "order_id", "arrived_at", F.lit("customer").alias("missing"))
    )
    out = s2.unionByName(s3).unionByName(s4)
    return out.select(F.col("source").cast("int"), "order_id", "arrived_at", "missing")


def preview_staging(staged: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` staged rows, for a quick look; which ones is unspecified."""
    return staged.select(
        "source",
        "order_id",
        "order_created_date",
        "order_status",
        "craftsman_name",
        "product_name",
        "product_price",
        "customer_name",
        "arrived_at",
    ).limit(n)


def raw_deliveries(feeds: Feeds) -> DataFrame:
    """Order columns of every row of the four order tables, linked or not, with its source."""
    parts = []
    for source, name in ((1, "market_wide"), (2, "orders_customers"), (3, "market_orders"), (4, "external_orders")):
        parts.append(
            feeds.table(name).select(
                F.lit(source).cast("int").alias("source"),
                "order_id",
                "order_created_date",
                "order_completion_date",
                "order_status",
                "arrived_at",
            )
        )
    return reduce(DataFrame.unionByName, parts)
