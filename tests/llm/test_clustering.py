"""Test incremental k-means against a reference that recomputes every distance."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywell.llm import jobs
from tallywell.llm.clustering import cluster_vectors, compute_inertias, update_products
from tests.llm.odd_rows import INVALID_EMBEDDINGS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], k: int, num_iterations: int, scale: int
) -> tuple[list, Counter]:
    vectors = [
        (vec_id, [math.floor(scale * x) for x in embedding])
        for vec_id, embedding, _ in rows
    ]
    shuffled = sorted(
        vectors, key=lambda v: ("z" if v[0] is None else digest(f"1:{v[0]}"), v[1])
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(num_iterations):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in vectors]
        for cluster in set(assignments):
            members = [
                vector
                for (_, vector), assigned in zip(vectors, assignments)
                if assigned == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, Counter(
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    )


def test_update_products_reads_only_changed_dimensions():
    vectors = np.array([[2.0, math.nan, 5.0]])
    products = np.array([[10.0, 20.0]])
    update_products(products, vectors, np.array([[0, 0, 0], [3, 0, -1]]))
    assert products.tolist() == [[10, 21]]


@pytest.mark.parametrize(("k", "rounds"), [(1, 1), (5, 0), (7, 4), (500, 2)])
def test_matches_reference_with_ties_duplicates_and_invalid_rows(embeddings, k, rounds):
    rng = random.Random(k)
    rows = [
        (n, [rng.randint(-5, 5) / 4 for _ in range(4)], None) for n in range(-20, 100)
    ]
    rows += [*[rows[0]] * 60, (None, [9.0] * 4, 1), (3, [0.0] * 4, 1)]
    invalid_rows = [
        (200, embedding, 0)
        for embedding in (*INVALID_EMBEDDINGS, [], [1.0] * 3, [1.0] * 5)
    ]
    result = cluster_vectors(
        embeddings(rows + invalid_rows).repartition(3), k, 4, rounds, scale=2
    )
    centroids, members = reference_kmeans(rows, k, rounds, scale=2)
    assert result.centroids.tolist() == centroids
    assert Counter(map(tuple, result.members.collect())) == members


def test_mean_is_floored_and_empty_cluster_keeps_centroid(embeddings):
    rows = [(1, [-1.0], 0), (2, [-2.0], 0)]
    assert cluster_vectors(embeddings(rows), 1, 1, 1, scale=1).centroids.tolist() == [
        [-2]
    ]
    result = cluster_vectors(
        embeddings([(1, [3.0], 0), (2, [3.0], 0)]), 2, 1, 3, scale=1
    )
    assert result.centroids.tolist() == [[3], [3]] and compute_inertias(result) == [
        0,
        0,
    ]
    assert {row.cluster for row in result.members.collect()} == {0}


def test_raises_when_vector_norm_is_too_large_for_exact_arithmetic(embeddings):
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_vectors(embeddings([(1, [2e9], 0)]), 1, 1, 1, scale=1)


def test_handles_empty_input(spark, embeddings, tmp_path):
    embeddings([]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    centroids, members = reference_kmeans(
        [tuple(row.values()) for row in records], 16, 3, 64
    )
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(16)
    ]
    assert sorted(jobs.embedding_clusters(spark, sample_dir).collect()) == sorted(
        (
            vec_id,
            n,
            distance,
            inertias[n],
            sum(inertias),
            digest(",".join(map(str, centroids[n]))),
        )
        for vec_id, n, distance in members
    )
