"""Consecutive surrogate ids in a given sort order, assigned in parallel.

A global ``row_number()`` window runs in a single task. Instead the new rows are
range-partitioned on the sort key (range bounds are sampled, so the result is
checkpointed to fix them), each partition is sorted, every row gets its index
within its partition, and a prefix sum over the per-partition counts (one
number per partition) shifts those indices into one consecutive sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir


def assign_surrogate_keys(
    rows: DataFrame,
    id_col: str,
    order_by: list[str | Column],
    start_after: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` 1, 2, ... (plus ``start_after``) in ``order_by`` order as ``id_col``.

    ``order_by`` must be a total order over ``rows`` for the ids to be deterministic.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without a number, Spark joins neighbouring small ranges at run time, so few rows take few tasks.
    number = [] if num_partitions is None else [num_partitions]
    ranged = (
        rows.repartitionByRange(*number, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    ranged = ranged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # One small row per partition reaches the driver (as in RDD.zipWithIndex); the
    # prefix sums become a literal array, so later plans only read the checkpoint.
    sizes = dict(ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid in range(max(sizes, default=0) + 1):
        offsets.append(total)
        total += int(sizes.get(pid, 0))
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    out = ranged.withColumn(id_col, (base + offset + F.col("_idx") + F.lit(1)).cast("long"))
    return out.drop("_pid", "_mid", "_idx")


def number_new_rows(rows: DataFrame, id_col: str, order_by: list[str | Column], start_after: int) -> DataFrame:
    """``rows`` with an id for each: those that have one keep it, the others are numbered after ``start_after``.

    ``rows`` is read several times, so persist it first if it is costly to compute.
    """
    new = rows.where(F.col(id_col).isNull()).drop(id_col)
    return rows.where(F.col(id_col).isNotNull()).unionByName(assign_surrogate_keys(new, id_col, order_by, start_after))
