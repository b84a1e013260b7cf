"""Helpers that pick whole document rows by id without touching their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in the single column of ``ids``, nulls matching nulls.

    The ids are the hashed side, so the texts are shuffled once and never sorted.
    """
    wanted = ids.toDF("_wanted_id").distinct()
    return docs.join(wanted.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(F.col("_wanted_id")), "left_semi")


def sample_per_class(labelled: DataFrame, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of every value of ``label``, and how many rows each value has.

    Rows are chosen by a hash of ``doc_id``, so the choice is the same in every run. There
    must be few labels: they are collected with their counts.
    """
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return labelled, sizes
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_class / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    return labelled.where(drawn < share[F.col("label")]), sizes
