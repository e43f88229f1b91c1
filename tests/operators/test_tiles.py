"""Test that skewed join keys are spread across tasks and a dominant group is never self-joined."""

import random
from collections import Counter
from unittest.mock import patch

from pyspark.sql import functions as F

from tallywell.operators import tiles
from tallywell.operators.tiles import join_across_groups
from tests.support.plans import get_max_partition_share

ROWS = "key string, group int, id int"


def test_emits_each_cross_group_pair_once(table, any_scale):
    rng = random.Random(0)
    left, right = (
        [(rng.choice(keys), rng.choice([0, 0, 0, 1, 2]), n) for n in range(90)]
        for keys in ("aaaaaabbbcdefg", "aaaaaabcccdexx")
    )
    left += [("one group", 5, n) for n in range(20)]
    right += [("one group", 5, n) for n in range(20)]
    with patch.object(tiles, "ROWS_PER_TILE", 7):
        pairs = join_across_groups(table(ROWS, left), table(ROWS, right)).collect()
    assert Counter((*left_row, *right_row) for left_row, right_row in pairs) == Counter(
        (*left_row[1:], *right_row[1:])
        for left_row in left
        for right_row in right
        if left_row[0] == right_row[0] and left_row[1] != right_row[1]
    )


def test_skewed_key_is_distributed_and_dominant_group_has_linear_cost(
    spark, as_if_large
):
    # Self-joining the dominant group would take 10**10 comparisons.
    df = spark.range(100_002).select(
        F.lit(1).alias("key"), F.least("id", F.lit(2)), "id"
    )
    df = df.toDF("key", "group", "id")
    assert get_max_partition_share(join_across_groups(df, df)) < 0.3
