"""When facts and members change, and what a refresh must recompute because of it.

Loading staged rows in arrival order, a member or fact changes at time t when
the rows arriving at t create it or leave it with values different from just
before (NULL equal to NULL). The state after t is the winner among the rows
arriving at t (they are later than everything before), so change times are the
change points of the per-time winners, computed with the skew-safe ordered
history operator.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import report_period, utc_date
from starweave.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT, MemberSpec
from starweave.operators.facts import DIGEST_KEY, FACT_KEY, with_digests, with_member_ids
from starweave.operators.history import change_points


def member_change_times(staged: DataFrame, spec: MemberSpec, since: Column | None = None) -> DataFrame:
    """(digest of the natural key, changed_at) for every time a member is created or its attributes change.

    With ``since`` only changes after that time are listed. All earlier deliveries of a member then
    count as one, its state at that time, which most tasks find before any row is shuffled.
    """
    rows = staged.where(spec.key_present()).select(spec.digest(), "arrived_at", *spec.attrs)
    at = F.col("arrived_at")
    state = F.max(F.struct("arrived_at", *spec.attrs)).alias("_w")
    per_t = rows.groupBy(spec.digest_col, (at if since is None else F.when(at > since, at)).alias("_at")).agg(state)
    per_t = per_t.select(spec.digest_col, *[F.col(f"_w.{c}").alias(c) for c in ("arrived_at", *spec.attrs)])
    cp = change_points(per_t, [spec.digest_col], ["arrived_at"], list(spec.attrs))
    found = cp.select(spec.digest_col, F.col("arrived_at").alias("changed_at"))
    return found if since is None else found.where(F.col("changed_at") > since)


def fact_change_times(staged: DataFrame) -> DataFrame:
    """(fact's ``DIGEST_KEY``, changed_at) for every time a fact is created or its completion/status changes."""
    rows = with_digests(staged, "order_completion_date", "order_status", "arrived_at")
    preference = F.struct(
        F.coalesce(-F.unix_date("order_completion_date"), F.lit(10**9)).alias("c"),
        F.col("order_status").isNull().cast("int").alias("n"),
        F.col("order_status").alias("s"),
        F.col("order_completion_date").alias("completion"),
    )
    # A fact has few deliveries, so they meet once and stay together for all that follows.
    per_t = rows.repartition(*DIGEST_KEY).groupBy(*DIGEST_KEY, "arrived_at").agg(F.min(preference).alias("_w"))
    before = F.lag("_w").over(Window.partitionBy(*DIGEST_KEY).orderBy(F.col("arrived_at").asc_nulls_first()))
    same = F.col("_w.completion").eqNullSafe(F.col("_b.completion")) & F.col("_w.s").eqNullSafe(F.col("_b.s"))
    changed = per_t.withColumn("_b", before).where(F.col("_b").isNull() | ~same)
    return changed.select(*DIGEST_KEY, F.col("arrived_at").alias("changed_at"))


def _with_id(changes: DataFrame, dims: dict[str, DataFrame], spec: MemberSpec) -> DataFrame:
    """Member changes with the surrogate id in place of the digest."""
    return changes.join(dims[spec.table].select(spec.id_col, spec.digest()), spec.digest_col).drop(spec.digest_col)


def changed_orders_since(
    staged: DataFrame, dims: dict[str, DataFrame], facts: DataFrame, watermark: dt.datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Facts whose own last change or a member's last change is strictly after ``watermark``.

    ``keep`` names further columns of the facts to return.
    """
    wm = F.lit(watermark.isoformat(sep=" ")).cast("timestamp_ntz")
    # Changes up to the watermark decide nothing, so they are left out before rows are joined.
    since = F.col("changed_at") > wm
    f = facts.select("order_id", *FACT_KEY, *[c for c in keep if c not in FACT_KEY])
    fact_last = fact_change_times(staged).where(since).groupBy(*DIGEST_KEY).agg(F.max("changed_at").alias("_f"))
    out = f.join(with_member_ids(fact_last, dims), FACT_KEY, "left")
    for spec, name in ((CUSTOMER, "_u"), (CRAFTSMAN, "_c"), (PRODUCT, "_p")):
        last = member_change_times(staged, spec, wm).groupBy(spec.digest_col).agg(F.max("changed_at").alias(name))
        out = out.join(_with_id(last, dims, spec), spec.id_col, "left")
    last_change = F.greatest("_f", "_u", "_c", "_p")
    return out.where(last_change > wm).select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        report_period("order_created_date").alias("report_period"),
        last_change.alias("last_change"),
        *keep,
    )


# A day with more facts or members than this doesn't narrow the rows down.
FEW_KEYS = 200_000


def _delivered_on(staged: DataFrame, key: list[str], day: Column) -> DataFrame:
    """Staged rows of all days whose fact or member, named by the digests in ``key``, has a delivery on ``day``.

    Nothing else can change on that day. With very many such keys all rows are returned.
    """
    specs = [spec for spec in (CRAFTSMAN, PRODUCT, CUSTOMER) if spec.digest_col in key]
    digests = [spec.digest() for spec in specs]
    others = [c for c in key if c not in {spec.digest_col for spec in specs}]
    keys = staged.where(utc_date("arrived_at") == day).select(*digests, *others).distinct()
    if len(keys.take(FEW_KEYS + 1)) > FEW_KEYS:
        return staged
    named = staged.select("*", *digests)
    return named.join(F.broadcast(keys), key, "left_semi").select(*staged.columns)


def affected_customer_months(
    staged: DataFrame, dims: dict[str, DataFrame], facts: DataFrame, day: dt.date
) -> DataFrame:
    """Customer-months touched by the changes of arrival day ``day``, with the first cause.

    Causes in order: the fact itself, then its customer, craftsman or product member.
    Facts are those loaded by the end of ``day``, and later deliveries are left out
    from the start: they change nothing on that day.
    """
    d = F.lit(day).cast("date")
    staged = staged.where(utc_date("arrived_at") <= d)
    loaded = facts.where(utc_date("first_arrived_at") <= d).select(
        "customer_id", "craftsman_id", "product_id", "order_created_date"
    )

    on_day = utc_date("changed_at") == d
    parts = []
    fact_days = with_member_ids(fact_change_times(_delivered_on(staged, DIGEST_KEY, d)).where(on_day).select(*DIGEST_KEY).distinct(), dims)
    parts.append(fact_days.select("customer_id", "order_created_date", F.lit(1).alias("_cause")))
    for rank, spec in ((2, CUSTOMER), (3, CRAFTSMAN), (4, PRODUCT)):
        delivered = _delivered_on(staged, [spec.digest_col], d)
        changed = _with_id(member_change_times(delivered, spec).where(on_day).select(spec.digest_col).distinct(), dims, spec)
        hit = loaded.join(changed, spec.id_col, "left_semi")
        parts.append(hit.select("customer_id", "order_created_date", F.lit(rank).alias("_cause")))
    allp = reduce(DataFrame.unionByName, parts).select(
        "customer_id", report_period("order_created_date").alias("report_period"), "_cause"
    )
    best = allp.groupBy("customer_id", "report_period").agg(F.min("_cause").alias("_cause"))
    names = F.element_at(F.array(*[F.lit(n) for n in ("fact", "customer", "craftsman", "product")]), F.col("_cause"))
    return best.select("customer_id", "report_period", names.alias("cause"))


def detect_member_changes(staged: DataFrame, spec: MemberSpec, day: dt.date) -> DataFrame:
    """Tag each member delivered on ``day`` as new, changed or unchanged against the state before it."""
    d = F.lit(day).cast("date")
    rows = staged.where(spec.key_present())
    win = F.max(F.struct(F.col("arrived_at"), *[F.col(a) for a in spec.attrs])).alias("_w")
    today = rows.where(utc_date("arrived_at") == d).groupBy(*spec.key).agg(win)
    before = rows.where(utc_date("arrived_at") < d).groupBy(*spec.key).agg(win.alias("_b"))
    j = today.join(before, list(spec.key), "left")
    same = reduce(lambda a, b: a & b, [F.col(f"_w.{a}").eqNullSafe(F.col(f"_b.{a}")) for a in spec.attrs])
    change = F.when(F.col("_b").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return j.select(*spec.key, *[F.col(f"_w.{a}").alias(a) for a in spec.attrs], change.alias("change"))


def open_order_changes(deliveries: DataFrame, first: dt.datetime, second: dt.datetime) -> DataFrame:
    """Orders that differ between the lists of unfinished orders at two moments: new, changed or gone.

    An order's state is its latest delivery up to the moment. It is unfinished with any status other
    than ``done``; without a status it is on no list. Both states come from one pass.
    """
    values = ["order_status", "order_created_date", "order_completion_date"]

    def state(moment: dt.datetime) -> Column:
        arrived = F.col("arrived_at") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
        return F.max(F.when(arrived, F.struct("arrived_at", *values)))

    states = deliveries.groupBy("source", "order_id").agg(state(first).alias("old"), state(second).alias("new"))
    was, is_now = (F.coalesce(F.col(f"{c}.order_status") != "done", F.lit(False)) for c in ("old", "new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    change = F.when(is_now & ~was, "new").when(was & ~is_now, "gone").when(was & ~same, "changed")
    return states.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "source", "order_id", "change", F.col("old.order_status").alias("old_status"), F.col("new.order_status").alias("new_status")
    )


def restated_rows(before: DataFrame, after: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keys whose row is new or differs between two versions of a report, with the names of the columns that differ."""
    old = before.select(*key, F.struct(*columns).alias("old"))
    both = after.select(*key, F.struct(*columns).alias("new")).join(old, key, "left")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    is_new = F.col("old").isNull()
    names = F.when(is_new, F.array().cast("array<string>")).otherwise(differing)
    return both.select(*key, F.when(is_new, "new").otherwise("changed").alias("change"), names.alias("changed_columns"), "old", "new").where(
        (F.col("change") == "new") | (F.size("changed_columns") > 0)
    )
