"""K-means in whole numbers, with each vector's nearest centroid found by the threshold algorithm.

Every dimension has its own list of the centroids in order of that component.  For a
vector, all lists are walked outward from its own value at once.  A centroid met in any
list is compared in full.  A centroid not met yet is at least as far away, in every
dimension, as the next entry of that list; once the sum of these gaps strictly exceeds
the best distance found, no other centroid can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.vectors import matrix, usable
from rivulet.session import stored

BLOCK_ROWS = 2048
LARGEST = 1 << 27
FAR = np.int64(1) << 40


class CentroidLists:
    """Centroids with one sorted list per dimension; whole-number components up to LARGEST."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), FAR)
        self.ranked = np.concatenate((-edge, np.take_along_axis(centroids, self.order, 0), edge))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; the smaller number wins a tie."""
        found = [self.walk(points[i:i + BLOCK_ROWS]) for i in range(0, len(points), BLOCK_ROWS)]
        cluster, distance = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return np.concatenate(cluster), np.concatenate(distance)

    def walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dims = len(self.centroids), np.arange(points.shape[1])
        distances = np.full((len(points), count), np.iinfo(np.int64).max)
        met = np.zeros((len(points), count), bool)
        above = np.stack([np.searchsorted(self.ranked[1:-1, d], points[:, d]) for d in dims], 1) + 1
        below = above - 1
        open_rows = np.arange(len(points))
        while len(open_rows):
            value, low, high = points[open_rows], below[open_rows], above[open_rows]
            gap_low, gap_high = value - self.ranked[low, dims], self.ranked[high, dims] - value
            best = distances[open_rows].min(1)
            frontier = np.minimum(gap_low, gap_high)
            left = ~met[open_rows].all(1)
            left[left] = (frontier[left] ** 2).sum(1) <= best[left]
            open_rows, low, high = open_rows[left], low[left], high[left]
            down = gap_low[left] <= gap_high[left]
            entry = np.where(down, low, high)
            seen = np.zeros((len(open_rows), count), bool)
            seen[np.arange(len(open_rows))[:, None], self.order[entry - 1, dims]] = True
            row, centroid = np.nonzero(seen & ~met[open_rows])
            distances[open_rows[row], centroid] = ((points[open_rows[row]] - self.centroids[centroid]) ** 2).sum(1)
            met[open_rows] |= seen
            below[open_rows], above[open_rows] = low - down, high + ~down
        return distances.argmin(1), distances.min(1)


def whole_numbers(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """floor(scale * component) of each vector, held within LARGEST."""
    return np.clip(np.floor(matrix(column, dimensions) * scale), -LARGEST, LARGEST).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; a draw that repeats for the same seed."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return whole_numbers(pa.array([row["vector"] for row in rows], pa.list_(pa.float64())), dimensions, scale)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, (count, dims) = CentroidLists(centroids), centroids.shape
        held, total = np.zeros(count, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = whole_numbers(batch.column("vector"), dims, scale)
            cluster = lists.nearest(points)[0]
            held += np.bincount(cluster, minlength=count)
            for number in np.unique(cluster):
                total[number] += points[cluster == number].sum(0)
        cells = np.flatnonzero(np.repeat(held > 0, dims))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(total.reshape(-1)[cells]), pa.array(held[cells // dims])], ["cell", "total", "held"])

    rows = (vectors.select("vector").mapInArrow(totals, "cell long, total long, held long")
            .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("held").alias("held")).collect())
    moved = centroids.copy()
    for row in rows:
        moved.reshape(-1)[row["cell"]] = row["total"] // row["held"]
    return moved


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = 16,
              rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: its id, cluster, squared distance, cluster_inertia, inertia and centroid_sha256.

    Components count as floor(scale * x), so every sum is exact and results don't depend
    on how rows are dealt out.  Vectors that are null, have another length than
    ``dimensions`` or hold a null or non-finite component are left out; repeated ids are
    vectors of their own.  Components beyond 2**27 / scale count as that.  With fewer
    vectors than ``clusters`` there are fewer clusters, and none for an empty table.
    Only centroids and their sums (clusters x dimensions numbers) pass through the driver.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    vectors = vectors.where((F.size("vector") == dimensions) & usable(F.col("vector")))
    centroids = first_centroids(vectors, clusters, dimensions, scale, seed)
    schema = f"id {kind}, cluster int, distance long"
    if not len(centroids):
        assigned, sums = vectors.sparkSession.createDataFrame([], schema), []
    else:
        for _ in range(rounds):
            centroids = moved_centroids(vectors, centroids, scale)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lists = CentroidLists(centroids)
            for batch in batches:
                cluster, distance = lists.nearest(whole_numbers(batch.column("vector"), dimensions, scale))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

        assigned = stored(vectors.mapInArrow(assign, schema), "clusters")
        sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()
    digest = [hashlib.sha256(",".join(map(str, one.tolist())).encode()).hexdigest() for one in centroids]
    inertia = sum(row["sum"] for row in sums)
    facts = vectors.sparkSession.createDataFrame(
        [(row["cluster"], row["sum"], inertia, digest[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
