"""Data-quality operators: rejected rows, implausible values, duplicate keys,
feed reconciliation, column profiles and pre-write table checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT
from starweave.operators.facts import DIGEST_KEY, FACT_KEY, delivery_preference, with_digests, with_member_ids


class TableCheckError(ValueError):
    """Raised when a table breaks a not-null or unique-key rule before it is written."""


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rejection_reason() -> F.Column:
    """First reason the fact load refuses a staged row, or NULL when it can use it."""
    return (
        F.when(_any_null(CRAFTSMAN.key), "missing_craftsman_key")
        .when(_any_null(PRODUCT.key), "missing_product_key")
        .when(_any_null(CUSTOMER.key), "missing_customer_key")
        .when(F.col("order_created_date").isNull(), "missing_created_date")
    )


def quarantine_rejected_rows(staged: DataFrame) -> DataFrame:
    """Staged rows the fact load cannot use, each with the first reason; repeats kept."""
    return (
        staged.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("source", "order_id", "arrived_at", "reason")
    )


def suspicious_values_report(staged: DataFrame) -> DataFrame:
    """One row per staged row and each plausibility check it fails; repeats kept."""
    created = F.col("order_created_date")
    completed = F.col("order_completion_date")
    status = F.col("order_status")
    floor = F.lit("1901-01-01").cast("date")

    def bad_birthday(c: str):
        b = F.col(c)
        return b.isNotNull() & ((b < floor) | (created.isNotNull() & (b > created)))

    def bad_email(c: str):
        e = F.col(c)
        return e.isNotNull() & (F.size(F.split(e, "@", -1)) != 2)

    checks = [
        ("completion_before_creation", completed.isNotNull() & created.isNotNull() & (completed < created)),
        ("completion_without_done", completed.isNotNull() & (status.isNull() | (status != "done"))),
        ("unknown_status", status.isNotNull() & ~status.isin("created", "in progress", "delivery", "done")),
        ("bad_birthday", bad_birthday("customer_birthday") | bad_birthday("craftsman_birthday")),
        ("bad_email", bad_email("customer_email") | bad_email("craftsman_email")),
        ("bad_price", F.col("product_price").isNotNull() & (F.col("product_price") <= 0)),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return staged.select("source", "order_id", "arrived_at", F.explode(failed).alias("check_name"))


def duplicate_fact_keys(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys reached by more than one distinct (source, source order id) pair."""
    rows = with_member_ids(with_digests(staged, "source", "order_id"), dims)
    agg = rows.groupBy(*FACT_KEY).agg(
        F.count_distinct("source", "order_id").alias("source_orders"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source").cast("int").alias("sources"),
    )
    return agg.where(F.col("source_orders") > 1).select(*FACT_KEY, "source_orders", "deliveries", "sources")


# Copies of one row are written out in blocks of this many.
_COPIES_AT_ONCE = 10_000


def resolve_duplicates(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every staged row that the fact load can use, with its fact key and an ``outcome``.

    Per fact one row is ``kept``: the latest arrival, then the latest completion date, the
    smallest status, source and order id, NULL last in each. Further copies of a delivery
    (equal source, order id and arrival) are a ``repeated_row``. The rest are an
    ``older_delivery`` of the order that was kept, or an ``other_order``.

    Copies are counted before any shuffle and written out again in blocks at the end, so
    a row repeated very often, or a fact claimed by very many rows, spreads over tasks.
    """
    delivery = ["source", "order_id", "arrived_at"]
    values = ["order_completion_date", "order_status"]
    rows = with_digests(staged, *delivery, *values)
    counted = rows.groupBy(*DIGEST_KEY, *delivery, *values).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = with_member_ids(counted, dims)
    rank = F.struct(
        delivery_preference("arrived_at", *values).alias("values"),
        "source",
        F.col("order_id").isNull().alias("order_null"),
        "order_id",
    )
    ranked = distinct.withColumn("_rank", rank)
    winners = ranked.groupBy(*FACT_KEY).agg(F.min("_rank").alias("_best"))
    versions = Window.partitionBy(*FACT_KEY, *delivery)
    ranked = ranked.withColumn("_first", F.min("_rank").over(versions) == F.col("_rank")).join(winners, FACT_KEY)
    same_order = (F.col("source") == F.col("_best.source")) & F.col("order_id").eqNullSafe(F.col("_best.order_id"))
    blocks = ranked.select(
        *delivery,
        *FACT_KEY,
        *values,
        "_copies",
        F.when(~F.col("_first"), "repeated_row")
        .when(F.col("_rank") == F.col("_best"), "kept")
        .when(same_order, "older_delivery")
        .otherwise("other_order")
        .alias("_outcome"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(_COPIES_AT_ONCE).cast("long"))).alias("_from"),
    ).repartition(*delivery, "_from")
    last = F.least(F.col("_from") + _COPIES_AT_ONCE, F.col("_copies")) - 1
    return blocks.withColumn("_copy", F.explode(F.sequence("_from", last))).select(
        *delivery,
        *FACT_KEY,
        *values,
        F.when(F.col("_copy") > 0, "repeated_row").otherwise(F.col("_outcome")).alias("outcome"),
    )


def _of_orders(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of rows with source orders; an order id may be NULL."""
    named = orders.select(F.col("source").alias("_source"), F.col("source_order").alias("_order"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")) & F.col("source_order").eqNullSafe(F.col("_order")), how)


def superseded_facts(staged: DataFrame, dims: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """Facts that are the latest state of no source order, because a key value changed between its deliveries.

    Reports count such a purchase twice. ``source_orders`` counts the orders that once were in the fact,
    ``replaced_by`` is the fact where they are now, the smallest if they went to several.

    Only an order that was in several facts can leave one. These orders are found from two hashes of
    each fact's key, and only their deliveries get ids. They are few, so they are kept at hand: Spark
    then knows their size and need not shuffle all deliveries to pick theirs.
    """
    order, name = ["source", "source_order"], ["_hash", "_other_hash"]
    rows = with_digests(staged, "source", "order_id", "arrived_at").withColumnRenamed("order_id", "source_order")
    rows = rows.withColumns({"_hash": F.xxhash64(*DIGEST_KEY), "_other_hash": F.xxhash64(*reversed(DIGEST_KEY))})
    ends = rows.groupBy(*order).agg(*[end(h).alias(f"{end.__name__}{h}") for h in name for end in (F.min, F.max)])
    moved = ends.where(reduce(lambda a, b: a | b, [F.col(f"min{h}") != F.col(f"max{h}") for h in name])).select(*order).persist()
    moved.count()
    found = _of_orders(rows, moved, "left_semi").groupBy(*order, *DIGEST_KEY, *name).agg(F.max("arrived_at").alias("at")).persist()
    found.count()
    # A fact that also has an order which never moved is in use.
    settled = _of_orders(rows.join(found.select(*name).distinct(), name, "left_semi"), moved, "left_anti").select(*name).distinct()
    found = found.join(settled.withColumn("settled", F.lit(True)), name, "left").drop(*name)
    ids = facts.select(F.col("order_id").alias("fact"), *FACT_KEY)
    traced = with_member_ids(found, dims).join(ids, FACT_KEY)
    # Deliveries of one order are few.
    latest = F.max(F.struct("at", (-F.col("fact")).alias("minus_fact"))).over(Window.partitionBy(*order))
    current = -F.col("latest.minus_fact")
    gone = traced.withColumn("latest", latest).groupBy("fact", *FACT_KEY).agg(
        F.count(F.lit(1)).alias("source_orders"),
        F.min(current).alias("replaced_by"),
        F.max((current == F.col("fact")) | F.col("settled").isNotNull()).alias("in_use"),
    ).where(~F.col("in_use"))
    prices = dims[PRODUCT.table].select("product_id", "product_price")
    return gone.join(prices, "product_id").select(
        F.col("fact").alias("order_id"), "customer_id", "craftsman_id", "product_id", "order_created_date", "product_price", "source_orders", "replaced_by"
    )


def feed_load_reconciliation(
    order_tables: dict[int, DataFrame], unmatched: DataFrame, staged: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """Per source: delivery rows, distinct rows, unmatched, staged, rejected, accepted and facts.

    ``order_tables`` maps each source number to its raw order table; every
    source appears in the result, with zeros where it has no rows.
    """
    spark = staged.sparkSession
    parts = []
    for source, table in order_tables.items():
        parts.append(
            table.agg(F.count(F.lit(1)).alias("delivery_rows")).crossJoin(
                table.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
            ).select(F.lit(source).cast("int").alias("source"), "delivery_rows", "distinct_rows")
        )
    delivered = reduce(DataFrame.unionByName, parts)
    unm = unmatched.groupBy("source").agg(F.count(F.lit(1)).alias("unmatched"))
    stg = staged.groupBy("source").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(rejection_reason().isNotNull()).alias("rejected"),
    )
    rows = with_member_ids(with_digests(staged, "source").distinct(), dims)
    fct = rows.groupBy("source").agg(F.count_distinct(*FACT_KEY).alias("facts"))
    sources = spark.createDataFrame([(s,) for s in sorted(order_tables)], "source int")
    out = sources
    for part in (delivered, unm, stg, fct):
        out = out.join(part, "source", "left")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        F.col("source").cast("int"),
        zero("delivery_rows").alias("delivery_rows"),
        zero("distinct_rows").alias("distinct_rows"),
        zero("unmatched").alias("unmatched"),
        zero("staged").alias("staged"),
        zero("rejected").alias("rejected"),
        (zero("staged") - zero("rejected")).alias("accepted"),
        zero("facts").alias("facts"),
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Row count, NULLs, distinct non-null values and blank strings of every column, in one pass.

    Distinct counts are exact; each is a separate distinct aggregate that Spark
    expands into one shuffle of (column, value) pairs rather than one per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        aggs.append(F.count_distinct(c).alias(f"d_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.regexp_like(c, F.lit(r"^\s*$"))).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n_{f.name}").alias("null_count"),
                    F.col(f"d_{f.name}").alias("distinct_values"),
                    F.col(f"b_{f.name}").alias("blank_strings"),
                )
                for f in df.schema.fields
            ]
        )
    ).alias("_c")
    return wide.select(F.col("_rows").alias("row_count"), stack).select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        "row_count",
        F.col("_c.null_count").cast("long").alias("null_count"),
        F.col("_c.distinct_values").cast("long").alias("distinct_values"),
        F.col("_c.blank_strings").cast("long").alias("blank_strings"),
    )


def table_violations(df: DataFrame, not_null: list[str], key: list[str]) -> DataFrame:
    """Rows (rule, column_name, violations) for every broken not-null or unique-key rule."""
    # One pass: rows are counted per key, and the counts added up.
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)]
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *nulls)
    sums = [F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}") for i in range(len(not_null))]
    totals = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_repeated"), *sums)

    def rule(name: str, column: str, violations: str) -> F.Column:
        return F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name"), F.col(violations).alias("violations"))

    rules = [rule("not_null", c, f"_null_{i}") for i, c in enumerate(not_null)] + [rule("unique_key", ",".join(key), "_repeated")]
    return totals.select(F.explode(F.array(*rules)).alias("v")).select("v.*").where(F.col("violations") > 0)


def assert_table_valid(df: DataFrame, not_null: list[str], key: list[str], name: str) -> None:
    """Raise ``TableCheckError`` listing every violated rule, before ``df`` is written."""
    bad = table_violations(df, not_null, key).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}({r['column_name']})={r['violations']}" for r in bad)
        raise TableCheckError(f"{name}: {detail}")
