"""Generic table merges for Parquet, which has no ``MERGE INTO``.

``merge_upsert`` has the shape of an SQL ``MERGE``: rows matched on the key take
the source's values for the update columns (a source NULL overwrites), unmatched
source rows are inserted, and target rows without a match are kept; nothing is
deleted. ``detect_changes`` tags source rows as new, changed or unchanged
against a target, comparing tracked columns with NULL equal to NULL.

Both are a single equi-join on the key, so Spark shuffles (or broadcasts) by
key; duplicate keys in the source are rejected because a ``MERGE`` would fail
on them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when the merge source holds a key more than once."""


def _require_unique(df: DataFrame, keys: list[str]) -> None:
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {[dup[0][k] for k in keys]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """The target after ``MERGE ... WHEN MATCHED UPDATE update_cols WHEN NOT MATCHED INSERT``.

    Columns of the target that are neither keys nor update columns keep their
    values on a match and are NULL on an insert, unless the source has them.
    """
    _require_unique(source, keys)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys]).withColumn(
        "_in_t", F.lit(True)
    )
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in source.columns if c not in keys]).withColumn(
        "_in_s", F.lit(True)
    )
    j = t.join(s, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return j.select(*out)


def detect_changes(target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Source rows with ``change`` = new, changed or unchanged against ``target``."""
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked]).withColumn("_in_t", F.lit(True))
    j = source.join(t, keys, "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in tracked])
    change = F.when(F.col("_in_t").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return j.select(*source.columns, change.alias("change"))
