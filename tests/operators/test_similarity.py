"""Test similarity clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallywell.functions.text import trigram_set, word_set
from tallywell.operators import similarity, tiles
from tallywell.operators.similarity import cluster_similar_records

RECORD_SCHEMA = "id long, words array<int>, runs array<int>"


def all_pairs_groups(records: list[tuple], thresholds: list[Fraction]) -> list[tuple]:
    clusters = {record[0]: {record[0]} for record in records}
    for (left_id, *left_tokens), (right_id, *right_tokens) in combinations(records, 2):
        if all(
            a and b and Fraction(len({*a} & {*b}), len({*a} | {*b})) >= threshold
            for a, b, threshold in zip(left_tokens, right_tokens, thresholds)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (member, min(cluster), len(cluster)) for member, cluster in clusters.items()
    )


def mutate_tokens(rng: random.Random, tokens: list[int]) -> list[int]:
    retained = rng.sample(tokens, len(tokens) - rng.randint(0, (len(tokens) + 1) // 4))
    return list(
        {*retained, *rng.sample(range(40), rng.randint(0, 1 + len(tokens) // 6))}
    )


@pytest.mark.parametrize("shares", [("3/4", "1/2"), ("1/3", "2/3"), ("1/2",)])
def test_clusters_match_all_pairs_comparison(table, shares):
    rng = random.Random(str(shares))
    thresholds = [Fraction(share) for share in shares]
    size_options = (1, 2, 3, 4, 6, 12, 13, 20), (2, 8)
    originals = [
        [rng.sample(range(40), rng.choice(sizes)) for sizes in size_options]
        for _ in range(150)
    ]
    contents = [
        [mutate_tokens(rng, tokens) for tokens in rng.choice(originals)]
        for _ in range(500)
    ]
    contents += [contents[0]] * 200 + [[None, [1]], [None, [1]], [[1], []], [[1], []]]
    records = [
        (n, *content) for n, content in enumerate(rng.sample(contents, len(contents)))
    ]
    column_thresholds = dict(zip(("words", "runs"), thresholds))
    with patch.object(tiles, "ROWS_PER_TILE", 3):
        clusters = cluster_similar_records(
            table(RECORD_SCHEMA, records), "id", column_thresholds
        )
    assert sorted(clusters.collect()) == all_pairs_groups(records, thresholds)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    tokens = F.array_append(
        F.lit(list(range(9))).cast("array<long>"), F.col("id") + 100
    )
    records = spark.range(3000).withColumn("words", tokens)
    with patch.object(
        similarity, "join_across_groups", wraps=tiles.join_across_groups
    ) as join_spy:
        clusters = cluster_similar_records(records, "id", {"words": Fraction(3, 4)})
    assert clusters.select("kept_id", "copies").distinct().collect() == [(0, 3000)]
    assert [side.count() for side in join_spy.call_args.args] == [0, 0]


def test_tokenizes_into_word_and_per_word_trigram_sets(table):
    texts = table("text string", [("я да да 𝐚b",), ("",), (None,)])
    assert texts.select(word_set("text"), trigram_set("text")).collect() == [
        (["я", "да", "𝐚b"], [" я ", " да", "да ", " 𝐚b", "𝐚b "]),
        ([], []),
        (None, None),
    ]


def test_rejects_zero_threshold(table):
    with pytest.raises(ValueError, match="above 0"):
        cluster_similar_records(table(RECORD_SCHEMA, []), "id", {"words": Fraction(0)})
