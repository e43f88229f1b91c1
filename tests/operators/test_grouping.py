"""Test aggregations that bound the number of keys per task."""

import pytest
from pyspark.sql import functions as F

from tallywell.operators.distinct import count_distinct_ids, build_id_bitmaps
from tallywell.operators.grouping import reduce_by_key
from tests.support.plans import (
    get_max_partition_share,
    get_physical_plan,
    get_shuffle_partition_counts,
)
from tests.support.settings import small_tasks


@pytest.mark.parametrize("rows", [1000, 4000])
def test_bitmap_words_per_partition_stay_bounded_as_ids_grow(spark, rows):
    sparse_ids = spark.range(0, 64 * rows, 64)
    with small_tasks(spark, 200):
        assert (
            get_max_partition_share(build_id_bitmaps(sparse_ids, [], {"ids": "id"}))
            * rows
            < 300
        )


def test_hot_keys_are_preaggregated_before_shuffle(spark):
    key_expr = "CASE WHEN id < 1000 THEN id WHEN id < 2500 THEN 7 END AS key"
    df = spark.range(3000).selectExpr(key_expr, "1L AS n", "id AS low")
    with small_tasks(spark, 200):
        reduced_df = reduce_by_key(df, ["key"], {"n": F.sum, "low": F.min})
        assert get_shuffle_partition_counts([get_physical_plan(reduced_df)], "key") == [
            15,
            1,
        ]
        result = reduced_df.collect()
    unique_key_rows = {(n, 1, n) for n in range(1000) if n != 7}
    assert len(result) == 1001
    assert set(result) == unique_key_rows | {(7, 1501, 7), (None, 500, 2500)}


@pytest.mark.parametrize("keys", [3, 500])
def test_low_cardinality_keys_use_standard_aggregation(spark, keys):
    df = spark.range(3000).selectExpr(f"id % {keys} AS key", "1L AS n")
    with small_tasks(spark, 200):
        reduced_df = reduce_by_key(df, ["key"], {"n": F.sum})
        assert get_shuffle_partition_counts([get_physical_plan(reduced_df)], "key") == [
            1
        ]
        assert sorted(reduced_df.collect()) == [
            (key, 3000 // keys) for key in range(keys)
        ]


def test_distinct_count_is_zero_for_group_with_only_null_ids(table):
    df = table(
        "name string, a int, b int", [("x", None, None), ("y", None, 1), ("z", 1, None)]
    )
    counts = count_distinct_ids(df, ["name"], {"first": "a", "second": "b"})
    assert sorted(counts.collect()) == [("x", 0, 0), ("y", 0, 1), ("z", 1, 0)]
