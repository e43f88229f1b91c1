"""Test hard negative mining with one-bit quantization against brute-force scoring."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tallywell.llm import jobs, negatives
from tallywell.llm.bit_codes import Codes
from tallywell.llm.negatives import Block, MiningSpec, mine_hard_negatives
from tests.llm.odd_rows import INVALID_EMBEDDINGS
from tests.support.plans import get_physical_plan


def expected_triplets(
    rows: list[tuple], anchor_interval: int, spec: MiningSpec
) -> Counter:
    vectors = [
        [math.floor(spec.scale * x) for x in embedding] for _, embedding, _ in rows
    ]
    triplets = Counter()
    for anchor_idx, (anchor_id, _, anchor_label) in enumerate(rows):
        if anchor_id % anchor_interval:
            continue
        ranking = sorted(
            (
                -sum(x * y for x, y in zip(vectors[anchor_idx], vectors[idx])),
                vec_id,
                label == anchor_label,
            )
            for idx, (vec_id, _, label) in enumerate(rows)
            if idx != anchor_idx
        )
        positives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, is_positive in ranking
            if is_positive
        ]
        candidates = [
            (vec_id, -sort_key)
            for sort_key, vec_id, is_positive in ranking
            if not is_positive
        ]
        for positive_id, positive_score in positives[: spec.positives]:
            score_band = range(
                spec.min_percent * positive_score, spec.max_percent * positive_score + 1
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in candidates
                if 100 * score in score_band
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[: spec.negatives], 1
            ):
                triplets[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.data(),
    st.sampled_from([1, 2, 3, 63, 64, 65, 130]),
    st.sampled_from([1, 300, 10**7]),
)
def test_dot_product_is_within_error_bound(data, dimensions, max_abs):
    vectors = data.draw(
        arrays(np.int64, (6, dimensions), elements=st.integers(-max_abs, max_abs))
    )
    for query in (*vectors, -vectors[0]):
        estimate, error = Codes.of(vectors).intervals(query)
        assert (np.abs(vectors @ query - estimate) <= error).all()


def test_distant_clusters_are_pruned_before_scoring():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (20, 64))
    vectors = centroids.repeat(100, axis=0) + rng.integers(-9, 10, (2000, 64))
    indices = np.arange(len(vectors))
    candidates = Block(indices, vectors, Codes.of(vectors)).survivors(
        vectors[0], indices, [(0, 10**9)], 5
    )
    assert set(np.argsort(vectors @ vectors[0])[-5:]) <= set(candidates)
    assert len(candidates) <= 200


@pytest.mark.parametrize("dimensions", [2, 70])
def test_handles_ties_duplicates_and_invalid_rows_across_tiles(
    embeddings, as_if_large, dimensions
):
    rng = random.Random(dimensions)
    rows = [
        (
            n,
            [rng.randint(-6, 6) / 4 for _ in range(dimensions)],
            rng.choice([0, 0, 0, 1, 2]),
        )
        for n in range(-30, 300)
    ]
    rows += [(n, rows[0][1], n % 2) for n in range(300, 450)]
    rows += [
        rows[0],
        rows[1],
        (500, [], 0),
        (501, [1.0], 1),
        (510, [0.5] * dimensions, 99),
    ]
    invalid_rows = [
        (None, [1.0], 0),
        (0, [1.0], None),
        *((0, embedding, 0) for embedding in INVALID_EMBEDDINGS),
    ]
    spec = MiningSpec(positives=3, negatives=2, scale=2)
    with patch.object(negatives, "ANCHORS_PER_BLOCK", 20):
        result_df = mine_hard_negatives(
            embeddings(rows + invalid_rows), F.col("vec_id") % 10 == 0, spec
        )
    assert Counter(map(tuple, result_df.collect())) == expected_triplets(rows, 10, spec)
    assert not {"Broadcast", "Cartesian"} & {
        word[:9] for word in get_physical_plan(result_df).split()
    }


def test_score_band_bounds_are_inclusive(embeddings):
    boundary_rows = [(score, [float(score)], 1) for score in (29, 30, 90, 91)]
    df = embeddings(
        [
            (0, [1.0], 0),
            (1, [100.0], 0),
            (2, [-100.0], 0),
            (3, [-50.0], 1),
            *boundary_rows,
        ]
    )
    result_df = mine_hard_negatives(df, F.col("vec_id") == 0, MiningSpec(scale=1))
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [], 0)]])
def test_returns_no_rows_without_anchors_or_candidates(embeddings, rows):
    assert mine_hard_negatives(embeddings(rows), F.col("vec_id") == 0).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    expected = expected_triplets(
        [tuple(row.values()) for row in records], 100, MiningSpec()
    )
    assert len(expected) > 200
    assert (
        Counter(map(tuple, jobs.hard_negatives(spark, sample_dir).collect()))
        == expected
    )
