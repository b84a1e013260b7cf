"""Centroid clustering of vectors in whole numbers, with Orchard's search for the nearest centroid.

Every centroid keeps a list of all centroids, nearest first. A vector starts at one
centroid and walks along its list; whenever it meets a closer centroid it goes on in that
one's list. By the triangle inequality it can stop where the list is strictly beyond twice
its current distance. Centroids that it has met before are marked and not measured again.
All vectors of an Arrow batch walk together as numpy arrays.

Components are scaled to integers, so sums and distances are exact and the same in
every run, however Spark deals out the rows. A round sends one row for each task and
cluster; the driver holds the centroids and nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class OrchardSearch:
    """The nearest of a set of centroids by squared distance, the smaller number of equals."""

    centroids: np.ndarray
    order: np.ndarray
    gaps: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> OrchardSearch:
        """The neighbour lists of ``centroids``, one row of integers each."""
        gaps = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids]).reshape(len(centroids), len(centroids))
        order = np.argsort(gaps, axis=1, kind="stable")
        return cls(centroids, order, np.take_along_axis(gaps, order, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        best = np.zeros(len(vectors), dtype=np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        met = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        met[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)
        walking = np.arange(len(vectors))
        while len(walking):
            here, at = best[walking], place[walking]
            in_reach = self.gaps[here, at] <= 4 * distance[walking]
            walking, asked = walking[in_reach], self.order[here, at][in_reach]
            place[walking] += 1
            new = ~met[walking, asked]
            rows, asked = walking[new], asked[new]
            met[rows, asked] = True
            measured = ((vectors[rows] - self.centroids[asked]) ** 2).sum(axis=1)
            closer = (measured < distance[rows]) | ((measured == distance[rows]) & (asked < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = asked[closer], measured[closer], 0
            walking = walking[place[walking] < len(self.centroids)]
        return best, distance


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """The components times ``scale``, rounded down; null unless there are ``size`` finite ones."""
    largest = int(math.sqrt((1 << 60) / size) / 2)  # four times a squared distance then fits 64 bits
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    too_large = F.exists(vector, lambda x: F.abs(x.cast("double") * scale) >= largest)
    error = F.raise_error(F.lit(f"a component times {scale} reaches {largest}; use a smaller scale"))
    return F.when(usable, F.when(too_large, error.cast("array<int>")).otherwise(scaled.cast("array<int>")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; unchanged where there are none."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch.over(centroids)
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size)
            nearest, _ = search.nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            found, starts = np.unique(nearest[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(vectors[order], starts, axis=0)
                counts += np.bincount(nearest, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    parts = points.select("point").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = np.array(row["sums"], dtype=np.int64) // row["n"]
    return moved


def cluster(
    table: DataFrame, id_col: str, vector_col: str, size: int, scale: int = 1024, k: int = 8, rounds: int = 10, seed: int = 0
) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them.

    The first centroids are the vectors with the smallest SHA-256 digests of
    ``seed:id``. Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (the distances summed over the cluster and over all), and ``centroid_sha256``,
    the digest of the final centroid's components joined by commas.

    Vectors of another size, or with null or non-finite components, are left out. Rows that
    repeat an id or vector count each time. With fewer than ``k`` vectors each is a
    centroid; an empty table gives an empty result. ``table`` may have any other columns.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    points = table.select(table[id_col].alias("id"), whole_numbers(table[vector_col], size, scale).alias("point"))
    points = points.where(F.col("point").isNotNull()).persist()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([r["point"] for r in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch.over(centroids)
        for batch in filter(len, batches):
            nearest, distance = search.nearest(_matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    assigned = points.mapInArrow(assign, f"id {kind}, cluster int, distance long").checkpoint(eager=True)
    points.unpersist()
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [
        (i, inertia.get(i, 0), sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    # One row for each centroid: small by the parameter k.
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
