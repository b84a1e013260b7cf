"""Type 1 dimensions: one member per natural key, surrogate ids that never change.

A member's attributes come from its staged row with the latest ``arrived_at``;
ties go to the greatest attribute values in order, NULL lowest. That rule is
one ``max`` over a struct, so it is a hash aggregate with map-side partial
aggregation: a key that holds a large share of all rows is pre-aggregated in
every task before the shuffle. Merging a batch into the stored dimension
applies the same ``greatest`` to the stored winner and the batch winner, which
makes any split of the input by arrival time give the same members.

Ids number members in order of their earliest arrival, then natural key (code
point order). A batch's new members all arrive after every stored member, so
numbering them after the current maximum keeps that order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.keys import assign_surrogate_keys, number_new_rows


@dataclass(frozen=True)
class MemberSpec:
    """How one dimension is keyed and which attributes it tracks."""

    table: str
    id_col: str
    key: tuple[str, ...]
    attrs: tuple[str, ...]
    columns: tuple[str, ...]

    def key_present(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in self.key])

    @property
    def digest_col(self) -> str:
        return f"{self.table}_digest"

    def digest(self) -> Column:
        """Sixteen bytes that stand for the natural key where rows are grouped or joined by it.

        Names, emails and descriptions are long; shuffling them with every row costs several times
        as much. Sizes are part of the digested text, so different keys never give the same one.
        An absent key gives no bytes instead of NULL: joins then need no test for NULL, for which Spark
        would compute the digest of every row a second time.
        """
        parts = [F.col(k).cast("string") for k in self.key]
        sized = F.concat(*[c for p in parts for c in (F.octet_length(p).cast("string"), F.lit(":"), p)])
        return F.coalesce(F.substring(F.unhex(F.sha2(sized, 256)), 1, 16), F.lit(b"")).alias(self.digest_col)

    @property
    def stored_columns(self) -> list[str]:
        return list(self.columns) + ["first_arrived_at", "last_arrived_at"]


CRAFTSMAN = MemberSpec(
    table="d_craftsman",
    id_col="craftsman_id",
    key=("craftsman_name", "craftsman_email"),
    attrs=("craftsman_address", "craftsman_birthday"),
    columns=("craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"),
)
PRODUCT = MemberSpec(
    table="d_product",
    id_col="product_id",
    key=("product_name", "product_description", "product_price"),
    attrs=("product_type",),
    columns=("product_id", "product_name", "product_description", "product_type", "product_price"),
)
CUSTOMER = MemberSpec(
    table="d_customer",
    id_col="customer_id",
    key=("customer_name", "customer_email"),
    attrs=("customer_address", "customer_birthday"),
    columns=("customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"),
)
MEMBER_SPECS = (CRAFTSMAN, PRODUCT, CUSTOMER)


def stored_schema(spec: MemberSpec, staged_schema: T.StructType) -> T.StructType:
    """Schema of the stored dimension: its columns plus first and last arrival."""
    types = {f.name: f.dataType for f in staged_schema.fields}
    fields = [T.StructField(spec.id_col, T.LongType(), True)]
    fields += [T.StructField(c, types[c], True) for c in spec.columns if c != spec.id_col]
    fields += [
        T.StructField("first_arrived_at", T.TimestampNTZType(), True),
        T.StructField("last_arrived_at", T.TimestampNTZType(), True),
    ]
    ordered = {f.name: f for f in fields}
    return T.StructType([ordered[c] for c in spec.stored_columns])


def _winner_struct(arrived: str, attrs: tuple[str, ...]) -> Column:
    return F.struct(F.col(arrived).alias("arrived_at"), *[F.col(a).alias(a) for a in attrs])


def member_candidates(staged: DataFrame, spec: MemberSpec) -> DataFrame:
    """One row per natural key among ``staged``: earliest/latest arrival and winning attributes."""
    agg = (
        staged.where(spec.key_present())
        .groupBy(*spec.key)
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.max(_winner_struct("arrived_at", spec.attrs)).alias("_w"),
        )
    )
    return agg.select(
        *spec.key,
        "first_arrived_at",
        F.col("_w.arrived_at").alias("last_arrived_at"),
        *[F.col(f"_w.{a}").alias(a) for a in spec.attrs],
    )


def resolve_members(staged: DataFrame, spec: MemberSpec) -> DataFrame:
    """The dimension after loading every staged row at once (stored columns)."""
    cand = member_candidates(staged, spec)
    with_ids = assign_surrogate_keys(cand, spec.id_col, ["first_arrived_at", *spec.key])
    return with_ids.select(*spec.stored_columns)


def upsert_members(
    existing: DataFrame, staged_batch: DataFrame, spec: MemberSpec, stamp: Column
) -> DataFrame:
    """Merge a batch of staged rows into a stored dimension.

    ``existing`` holds the stored columns plus ``changed_at``. Members the batch
    creates, or whose tracked attributes it alters (NULL equal to NULL), get
    ``changed_at = stamp``; every other member passes through unchanged, and ids
    are never reassigned. New members have no id yet.
    """
    cand = member_candidates(staged_batch, spec)
    e = existing.select(
        *spec.key,
        F.col(spec.id_col).alias("_id"),
        F.col("first_arrived_at").alias("_ef"),
        F.col("changed_at").alias("_ec"),
        _winner_struct("last_arrived_at", spec.attrs).alias("_ew"),
    )
    c = cand.select(
        *spec.key,
        F.col("first_arrived_at").alias("_cf"),
        _winner_struct("last_arrived_at", spec.attrs).alias("_cw"),
    )
    j = e.join(c, list(spec.key), "full_outer")
    w = (
        F.when(F.col("_ew").isNull(), F.col("_cw"))
        .when(F.col("_cw").isNull(), F.col("_ew"))
        .otherwise(F.greatest("_ew", "_cw"))
    )
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"_ew.{a}").eqNullSafe(F.col(f"_nw.{a}")) for a in spec.attrs],
    )
    merged = j.select(
        *spec.key,
        "_id",
        "_ec",
        F.least("_ef", "_cf").alias("first_arrived_at"),
        w.alias("_nw"),
        "_ew",
    )
    changed = F.col("_ew").isNull() | ~same
    merged = merged.select(
        *spec.key,
        F.col("_id").alias(spec.id_col),
        "first_arrived_at",
        F.col("_nw.arrived_at").alias("last_arrived_at"),
        *[F.col(f"_nw.{a}").alias(a) for a in spec.attrs],
        F.when(changed, stamp).otherwise(F.col("_ec")).alias("changed_at"),
    )
    return merged.select(*spec.stored_columns, "changed_at")


def number_members(merged: DataFrame, spec: MemberSpec) -> DataFrame:
    """The merged members with ids for the new ones, numbered after the current maximum."""
    max_id = merged.agg(F.coalesce(F.max(spec.id_col), F.lit(0)).alias("m")).first()["m"]
    return number_new_rows(merged, spec.id_col, ["first_arrived_at", *spec.key], int(max_id)).select(*merged.columns)


def member_view(dim: DataFrame, spec: MemberSpec) -> DataFrame:
    """The dimension's public columns, as reports show them."""
    return dim.select(*spec.columns)
