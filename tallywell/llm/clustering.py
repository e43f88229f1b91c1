"""Lloyd's k-means in exact integer arithmetic, with an incrementally updated distance matrix.

Each vector is stored with its dot product with every centroid. When the centroids move, products
are updated using only the components that changed, and fewer change with each iteration. The
nearest centroid then follows from ``|x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2``.

Vectors are never shuffled. Each task computes partial sums per cluster, so large clusters cause no
skew, and only the centroids pass through the driver. The matrix is checkpointed every iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.vectors import (
    to_list_array,
    to_matrix,
    is_valid_embedding,
    quantize,
    squared_norms,
)
from tallywell.llm.workers import ship_package
from tallywell.workspace import materialize

_MATRIX_SCHEMA = (
    "vec_id long, vector array<int>, products array<long>, cluster int, distance long"
)


@dataclass(frozen=True)
class Clustering:
    """The centroids as rows, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame


def update_products(
    products: np.ndarray, vectors: np.ndarray, deltas: np.ndarray
) -> None:
    """Apply the centroid deltas to the dot products in place, skipping unchanged components."""
    for centroid in np.flatnonzero(deltas.any(axis=1)):
        changed_dims = np.flatnonzero(deltas[centroid])
        products[:, centroid] += (
            vectors[:, changed_dims] @ deltas[centroid, changed_dims]
        )


def _init_centroids(
    vectors: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row.vector for row in sample], np.int64).reshape(
        len(sample), dimensions
    )


def _reassign_clusters(
    matrix: DataFrame, previous: np.ndarray, current: np.ndarray
) -> DataFrame:
    """Update dot products and assignments from the ``previous`` to the ``current`` centroids."""
    broadcast_update = matrix.sparkSession.sparkContext.broadcast(
        (current - previous, squared_norms(current))
    )

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas, centroid_norms = broadcast_update.value
        for batch in batches:
            vectors = to_matrix(batch["vector"], deltas.shape[1])
            products = to_matrix(batch["products"], len(deltas))
            update_products(products, vectors, deltas)
            distances = squared_norms(vectors)[:, None] - 2 * products + centroid_norms
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "products": to_list_array(products),
                    "cluster": distances.argmin(axis=1).astype(np.int32),
                    "distance": distances.min(axis=1),
                }
            )

    return matrix.select("vec_id", "vector", "products").mapInArrow(
        reassign, _MATRIX_SCHEMA
    )


def _update_centroids(matrix: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as its cluster's floored mean. Empty clusters keep their centroid."""
    k, dimensions = centroids.shape

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            vectors_with_count = to_matrix(batch["vector"], dimensions + 1)
            vectors_with_count[:, -1] = 1
            np.add.at(totals, batch["cluster"].to_numpy(), vectors_with_count)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})

    partial_sums = matrix.select("cluster", "vector").mapInArrow(
        sum_by_cluster, "cell long, total long"
    )
    cells, values = partial_sums.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros((k, dimensions + 1), np.int64)
    totals.flat[cells.to_numpy()] = values.to_numpy()
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // sizes.clip(1), centroids)


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    scale: float,
    seed: int = 1,
) -> Clustering:
    """Cluster (``vec_id``, ``embedding``) rows, quantizing each component to floor(scale * x).

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or
    all vectors if there are fewer than ``k``. Each iteration assigns vectors and recomputes the
    centroids, and a final assignment follows the last one. Ties go to the lowest cluster index, so
    a duplicate centroid's cluster may stay empty.

    Embeddings are dropped if they are null, do not have ``dimensions`` components, or contain a
    null or non-finite value. All other rows are clustered, including duplicates. Rows with a null
    id are sampled last as initial centroids. Other columns are ignored, and empty input returns no
    centroids or members.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_package(embeddings.sparkSession)
    matrix = embeddings.filter(
        is_valid_embedding("embedding") & (F.size("embedding") == dimensions)
    ).select(
        F.col("vec_id").cast("long"),
        quantize("embedding", scale).alias("vector"),
        F.array().cast("array<long>").alias("products"),
    )
    centroids = _init_centroids(matrix, k, dimensions, seed)
    # Dot products with zero centroids are 0, so the first iteration is a normal incremental update.
    previous = np.zeros_like(centroids)
    for _ in range(rounds):
        matrix = materialize(_reassign_clusters(matrix, previous, centroids))
        previous = centroids
        centroids = _update_centroids(matrix, centroids)
        if np.array_equal(previous, centroids):
            break
    members = _reassign_clusters(matrix, previous, centroids).select(
        "vec_id", "cluster", "distance"
    )
    return Clustering(centroids, materialize(members))


def compute_inertias(clustering: Clustering) -> list[int]:
    """Return the sum of squared distances for each cluster, or 0 for an empty cluster."""
    sums = dict(clustering.members.groupBy("cluster").sum("distance").collect())
    return [sums.get(cluster, 0) for cluster in range(len(clustering.centroids))]
