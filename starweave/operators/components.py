"""Connected components of a graph of any size, in a logarithmic number of rounds.

Alternates two steps on the edge table until every component is a star around
its smallest node: the large-star step links each node's larger neighbours to
the smallest node next to it, the small-star step does the same for its smaller
neighbours. Each step is one aggregation and one join on the node, so a hub is
combined before the shuffle and adaptive execution can split it. A chain of n
links needs about log(n) rounds. Every round is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

# A task takes about this many edges.
TASK_EDGES = 200_000


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.where(F.col("b") > F.col("a"))
    linked = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.coalesce(tasks).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    linked = moved.unionByName(smallest.select("a", F.col("low").alias("b"))).where(F.col("a") != F.col("b"))
    return linked.coalesce(tasks).distinct().coalesce(tasks)


def _signature(edges: DataFrame) -> tuple:
    # Two independent sums identify the edge set without comparing it row by row.
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
            F.sum(F.hash("b", "a").cast("long")),
        ).first()
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for every linked node that isn't its component's smallest.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type, in either
    direction; loops and edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    before = _signature(current)
    while before[0]:
        tasks = 1 + before[0] // TASK_EDGES
        current = _small_star(_large_star(current.coalesce(tasks), tasks), tasks).checkpoint(eager=True)
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) for every row of ``nodes``: the smallest node it is linked to, or itself."""
    stars = component_stars(edges).withColumnRenamed("component", "found")
    return nodes.select("node").join(stars, "node", "left").select("node", F.coalesce("found", "node").alias("label"))
