"""Customer identity: members known to several sources, spelling variants, and persons.

Linking never emits all pairs of a group: each group (equal folded email, or a
shared source id) links its members to the group's smallest id only, and
persons are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import fold_text
from starweave.operators.components import connected_components
from starweave.operators.dimensions import CUSTOMER


def staged_members(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """(source, source customer id, customer_id) for every staged row with a customer key."""
    rows = staged.where(CUSTOMER.key_present()).select(
        "source", F.col("customer_id").alias("source_customer_id"), *CUSTOMER.key
    )
    ids = customers.select("customer_id", *CUSTOMER.key)
    return rows.join(ids, list(CUSTOMER.key), "inner").select("source", "source_customer_id", "customer_id")


def _orders(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def cross_source_customers(staged: DataFrame, customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Members whose staged rows come from at least two sources.

    ``facts`` name their customer by the digest of the natural key. Rows are counted by it too, so that
    only the members found, not their deliveries and facts, are joined with the dimension.
    """
    digest = CUSTOMER.digest_col
    rows = staged.where(CUSTOMER.key_present()).select(CUSTOMER.digest(), "source", F.col("customer_id").alias("source_customer_id"))
    agg = rows.distinct().groupBy(digest).agg(
        F.size(F.collect_set("source")).alias("sources"),
        F.count_if(F.col("source").isNotNull() & F.col("source_customer_id").isNotNull()).alias("source_ids"),
    )
    orders = facts.groupBy(digest).agg(F.count(F.lit(1)).alias("orders"))
    found = agg.where(F.col("sources") >= 2).join(orders, digest, "left")
    members = customers.select("customer_id", "customer_name", "customer_email", CUSTOMER.digest())
    return found.join(members, digest).select(
        "customer_id",
        "customer_name",
        "customer_email",
        "sources",
        "source_ids",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


def spelling_variant_members(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Folded (name, email) pairs shared by two or more customer members."""
    folded = customers.select(
        "customer_id",
        fold_text("customer_name").alias("folded_name"),
        fold_text("customer_email").alias("folded_email"),
    )
    with_orders = folded.join(_orders(facts), "customer_id", "left")
    agg = with_orders.groupBy("folded_name", "folded_email").agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
    )
    return agg.where(F.col("members") >= 2)


def _star_links(groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """Edges from each group's smallest member id to every member of the group."""
    root = groups.groupBy(*group_cols).agg(F.min("customer_id").alias("root"))
    return groups.join(root, group_cols, "inner").select(
        F.col("customer_id").alias("a"), F.col("root").alias("b")
    ).where(F.col("a") != F.col("b"))


def customer_identity_resolution(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Person ids for customer members linked by equal folded email or a shared source id."""
    members = customers.select("customer_id", fold_text("customer_email").alias("folded_email"))
    by_email = _star_links(members.where(F.col("folded_email").isNotNull()), ["folded_email"])
    sm = staged_members(staged, customers).distinct()
    by_source = _star_links(sm, ["source", "source_customer_id"])
    edges = by_email.unionByName(by_source)
    nodes = customers.select(F.col("customer_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("person_size"))
    return comp.join(sizes, "label", "inner").select(
        F.col("node").alias("customer_id"), F.col("label").alias("person_id"), "person_size"
    )
