"""Cluster integer vectors around centroids, sparing most distance computations.

The vectors are rotated onto their principal axes.  The leading coordinates hold
most of what tells vectors apart, and of the others only the length is stored.  The
distance in the leading coordinates plus the squared difference of the lengths is
never more than the true distance, so it rules out most centroids.  The distances to
the rest are computed in integers, which makes every result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradewind.session import checkpoint_dir, ship_package

#: Rotated coordinates that are stored of each vector.
LEADING = 16
#: Steps of a component for each unit, and the largest number of steps: squared distances stay below 2**63.
SCALE, MOST = 256, 2**27
#: Vectors that are compared at a time.
_ROWS = 4096


class Rotation(NamedTuple):
    """The mean of all vectors and their principal axes as columns, the leading ones first."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading rotated coordinates, and the length of the rest."""
        rotated = (vectors - self.mean) @ self.axes
        return rotated[:, :LEADING], np.sqrt((rotated[:, LEADING:] ** 2).sum(axis=1))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    head, tail = rotation.project(centroids.astype(float))
    lower = (leading**2).sum(axis=1)[:, None] + (head**2).sum(axis=1) - 2 * leading @ head.T + (rest[:, None] - tail) ** 2
    rows = np.arange(len(vectors))
    exact = lambda row, centroid: ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    distance = np.full(lower.shape, np.iinfo(np.int64).max)
    guess = lower.argmin(axis=1)
    distance[rows, guess] = exact(rows, guess)
    # Rounding errors of the bounds are far below this share of the squared lengths.
    slack = 1 + 1e-9 * ((leading**2).sum(axis=1) + rest**2 + (head**2).sum(axis=1).max() + (tail**2).max())
    left = lower <= (distance[rows, guess] + slack)[:, None]
    left[rows, guess] = False
    row, centroid = np.nonzero(left)
    distance[row, centroid] = exact(row, centroid)
    best = distance.argmin(axis=1)
    return best, distance[rows, best]


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and integer ``components`` of the vectors that have ``width`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("long")
    return (vectors.select("vec_id", "embedding").filter((F.size("embedding") == width) & finite)
            .select("vec_id", F.transform("embedding", steps).alias("components")))


def principal_axes(whole: DataFrame, width: int) -> Rotation:
    """The rotation of all vectors, from sums of products that tasks add up first."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = matrix(batch.column(0), width).astype(float)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    cells = (whole.select("components").mapInArrow(moments, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell"))
    if cells.empty:
        return Rotation(np.zeros(width), np.eye(width))
    sums = cells["total"].to_numpy().reshape(width + 1, width + 1)
    count = max(sums[-1, -1], 1.0)
    mean = sums[-1, :-1] / count
    _, axes = np.linalg.eigh(sums[:-1, :-1] / count - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1])


def _stored(whole: DataFrame, rotation: Rotation, width: int) -> DataFrame:
    """The vectors with their leading rotated coordinates and the length of the rest."""
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation.project(matrix(batch.column("components"), width).astype(float))
            ends = np.arange(len(leading) + 1, dtype=np.int32) * leading.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(leading.ravel())), pa.array(rest)],
                ["vec_id", "components", "leading", "rest"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(rotate, f"vec_id {kind}, components array<long>, leading array<double>, rest double").checkpoint()


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch: first row, vectors, nearest centroids and distances."""
    for start in range(0, batch.num_rows, _ROWS):
        part = batch.slice(start, _ROWS)
        vectors = matrix(part.column("components"), centroids.shape[1])
        leading = matrix(part.column("leading"), min(LEADING, centroids.shape[1]))
        yield start, vectors, *nearest(vectors, leading, part.column("rest").to_numpy(), centroids, rotation)


def _moved(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean; those without vectors stay."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), dtype=np.int64)
        for batch in batches:
            for _, vectors, cluster, _ in _assigned(batch, centroids, rotation):
                np.add.at(sums, cluster, np.hstack([vectors, np.ones((len(vectors), 1), dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    # Decimals, so that no number of vectors can overflow a sum.
    cells = (stored.select("components", "leading", "rest").mapInArrow(add_up, "cell long, total long")
             .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).orderBy("cell").toPandas())
    totals = [int(x) for x in cells["total"]]
    moved = centroids.copy()
    for i in range(count):
        *sums, size = totals[i * (width + 1):(i + 1) * (width + 1)]
        if size:
            moved[i] = [x // size for x in sums]
    return moved


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    drawn = whole.select(key.alias("key"), "components").orderBy("key", "components").limit(clusters).collect()
    return np.array([row["components"] for row in drawn], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, width: int = 64) -> DataFrame:
    """Cluster all vectors of ``width`` finite components.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Components
    are rounded down to steps of ``1 / SCALE``; those beyond ``MOST`` steps count
    as ``MOST``.  Returns per vector: ``vec_id``, ``cluster``, ``distance``
    (squared, in steps), ``cluster_inertia`` and ``inertia`` (distances summed
    over its cluster and over all) and ``centroid`` (its cluster's components).

    Vectors that are null, of another length or not finite are left out.  Rows
    that repeat an id, or have none, are clustered one by one.  With fewer
    vectors than ``clusters``, each starts one.  Only centroids and sums per
    cluster reach the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    whole = whole_vectors(vectors, width)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return _described(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    rotation = principal_axes(whole, width)
    stored = _stored(whole, rotation, width)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, cluster, distance in _assigned(batch, centroids, rotation):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(start, len(cluster)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return _described(stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").checkpoint(), centroids)


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, sums[i], sum(sums.values()), centroid) for i, centroid in enumerate(centroids.tolist()) if i in sums]
    known = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def components_digest(components: Column) -> Column:
    """SHA-256 of components as decimal integers joined by commas."""
    return F.sha2(F.array_join(components.cast("array<string>"), ","), 256)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the ``embeddings`` table under ``root``, with a digest of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", components_digest(F.col("centroid"))).drop("centroid")
