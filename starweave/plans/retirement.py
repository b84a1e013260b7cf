"""Taking superseded facts out of the star, so that reports stop counting their purchases twice.

A delivery that corrects a key value of an order, such as its price, makes a new fact; the
loader keeps the old one. The job first records the facts to retire, then rewrites the fact
partitions that hold them and last the customer-months they were in. Each step looks at what
is stored, so a run after a stop does what is left, and one more run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.columns import money, report_period
from starweave.operators import quality
from starweave.operators.facts import FACT_PARTITIONS, partition_filter
from starweave.plans import mart
from starweave.plans.warehouse import Warehouse
from starweave.schemas import MART_KEY, MONEY

RETIRED = "retired_facts"
RETIRED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("order_id", "customer_id", "craftsman_id", "product_id")]
    + [T.StructField("order_created_date", T.DateType()), T.StructField("product_price", MONEY)]
)


def _no_hook(_: str) -> None:
    return None


def retired_facts(wh: Warehouse) -> DataFrame:
    return wh.store.read(RETIRED, RETIRED_SCHEMA)


def _lost(wh: Warehouse) -> DataFrame:
    """Retired facts and their value per customer-month; one that came back and was retired again counts once."""
    facts = retired_facts(wh).drop("order_id").distinct()
    return facts.groupBy("customer_id", report_period("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("lost_orders"), F.sum("product_price").alias("lost_spend")
    )


def _delete_facts(wh: Warehouse) -> None:
    """Rewrite the fact partitions that still hold retired facts."""
    facts, gone = wh.facts(), retired_facts(wh).select("order_id")
    held = facts.join(gone, "order_id", "left_semi").select(*FACT_PARTITIONS).distinct().collect()
    if held:
        rest = facts.where(partition_filter([tuple(r) for r in held])).join(gone, "order_id", "left_anti")
        staged = wh.store.stage("f_order", rest, FACT_PARTITIONS)
        touched = ["/".join(f"{c}={r[c]}" for c in FACT_PARTITIONS) for r in held]
        wh.store.commit("f_order", staged, FACT_PARTITIONS, emptied=touched)


def _correct_mart(wh: Warehouse, hook) -> None:
    """Recompute the customer-months with retired facts that the mart still counts."""
    counts = wh.facts().groupBy("customer_id", F.col("created_month").alias("report_period")).agg(F.count(F.lit(1)).alias("n"))
    shown = mart.mart(wh).select(*MART_KEY, "count_order")
    stale = _lost(wh).join(shown, MART_KEY).join(counts, MART_KEY, "left").where(F.col("count_order") != F.coalesce("n", F.lit(0)))
    mart.recompute_customer_months(wh, stale.select(*MART_KEY), hook)


def retire_superseded_facts(wh: Warehouse, staged: DataFrame, hook=_no_hook) -> DataFrame:
    """Delete every fact that no order's latest delivery supports; returns the customer-months that lost any.

    ``staged`` holds the deliveries that the star was loaded from. ``hook(step)`` is called after each write.
    """
    staged = staged.persist()
    found = quality.superseded_facts(staged, wh.dims(), wh.facts()).select(*RETIRED_SCHEMA.names)
    known = retired_facts(wh)
    added = found.join(known.select("order_id"), "order_id", "left_anti").select(*RETIRED_SCHEMA.names).checkpoint()
    staged.unpersist()
    if not added.isEmpty():
        wh.store.replace(RETIRED, known.unionByName(added))
        hook("retired_facts")
    _delete_facts(wh)
    hook("f_order")
    _correct_mart(wh, hook)
    after = mart.mart(wh).select(*MART_KEY, "count_order", "customer_money_spent")
    orders, spend = F.coalesce("count_order", F.lit(0)), F.coalesce("customer_money_spent", F.lit(0).cast(MONEY))
    return _lost(wh).join(after, MART_KEY, "left").select(
        *MART_KEY,
        (orders + F.col("lost_orders")).cast("long").alias("orders_before"),
        orders.cast("long").alias("orders_after"),
        money(spend + F.col("lost_spend")).alias("spend_before"),
        money(spend).alias("spend_after"),
    )
