"""Cluster vectors around centroids, in whole numbers, with Orchard's search for the nearest one.

Components are scaled and cut to integers, so that distances, sums and means
are exact and the clusters do not depend on how the table is partitioned.

Each centroid has a list of all others, nearest first. A vector starts at some
centroid and goes through its list; on meeting a closer centroid it goes on
with that one's list, past those it has already met. Once the next one on the
list is more than twice as far from the current centroid as the vector is, all
others are farther still. The vectors of a batch take these steps side by side.

Defined results: vectors with another number of components, or with null or
non-finite ones, are left out, as are those with a component of 2**20 or more,
whose distances do not fit a long; equal vectors fall into the same cluster;
ties go to the lower-numbered centroid; with fewer vectors than centroids each
vector starts one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import staged

CENTROIDS = 40
DIMENSIONS = 64
ROUNDS = 5
SEED = 2
SCALE = 256
_LARGEST = 1 << 20


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and point, the vector's components times SCALE, cut to whole numbers."""
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == dimensions) & F.forall(
        values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < _LARGEST), F.lit(False)))
    return vectors.where(usable).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * SCALE).cast("int")).alias("point"))


def first_centroids(points: DataFrame, k: int = CENTROIDS) -> np.ndarray:
    """The points of the k ids whose seeded hashes come first."""
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.orderBy(order, "point").limit(k).select("point").collect()
    return np.array([r[0] for r in rows], dtype=np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and its squared distance, by Orchard's search."""
    k = len(centroids)
    apart = squared_distances(centroids[:, None], centroids[None])
    neighbours = np.argsort(apart, axis=1, kind="stable")
    gaps = np.take_along_axis(apart, neighbours, axis=1)
    best = np.zeros(len(points), dtype=np.int64)
    distance = squared_distances(points, centroids[0])
    met = np.zeros((len(points), k), dtype=bool)
    met[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    going = np.arange(len(points))
    while len(going):
        # Squares: more than twice as far is more than four times the squared distance.
        going = going[gaps[best[going], place[going]] <= 4 * distance[going]]
        other = neighbours[best[going], place[going]]
        place[going] += 1
        new = ~met[going, other]
        asked, other = going[new], other[new]
        met[asked, other] = True
        found = squared_distances(points[asked], centroids[other])
        closer = (found < distance[asked]) | (found == distance[asked]) & (other < best[asked])
        moved = asked[closer]
        best[moved], distance[moved], place[moved] = other[closer], found[closer], 0
        going = going[place[going] < k]
    return best, distance


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def _summer(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros_like(centroids)
        for batch in batches:
            points = _points(batch)
            cluster, _ = nearest(points, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, points)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": held, "n": counts[held]} | {
            f"s{i}": np.ascontiguousarray(sums[held, i]) for i in range(sums.shape[1])})

    return add_up


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its points, rounded down; those without points stay.

    A task sends one row of sums per centroid, whatever it has read.
    """
    names = ["n", *(f"s{i}" for i in range(centroids.shape[1]))]
    sums = points.select("point").mapInArrow(
        _summer(centroids), "cluster long, " + ", ".join(f"{c} long" for c in names))
    moved = centroids.copy()
    for cluster, n, *total in sums.groupBy("cluster").agg(*[F.sum(c) for c in names]).collect():
        moved[cluster] = [value // n for value in total]
    return moved


def _assigner(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_points(batch), centroids)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance})

    return assign


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Every usable vector's cluster and squared distance, with the totals of its cluster and of all."""
    spark = vectors.sparkSession
    points = staged(whole_vectors(vectors, dimensions), "whole-vectors")
    centroids = first_centroids(points, k)
    columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {dict(points.dtypes)['vec_id']}, {columns}")
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    assigned = staged(points.mapInArrow(
        _assigner(centroids), f"vec_id {dict(points.dtypes)['vec_id']}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per centroid
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digest[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
