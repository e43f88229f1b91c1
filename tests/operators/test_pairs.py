"""Test that pair generation is complete and balanced across partitions."""

import re

from pyspark.sql import functions as F

from tallywell.operators.pairs import pair_within_groups
from tests.support.plans import get_max_partition_share, get_physical_plan


def test_pairs_each_row_with_later_rows_in_its_group(table, any_scale):
    arms = table(
        "test string, arm string",
        [(None, "B"), (None, "A"), (None, "C"), ("solo", "A")],
    )
    pairs = pair_within_groups(arms, ["arm"], ["test"])
    assert pairs.columns == ["test", "arm_a", "arm_b"]
    assert sorted(pairs.collect()) == [
        (None, "A", "B"),
        (None, "A", "C"),
        (None, "B", "C"),
    ]


def test_pairs_of_large_input_are_evenly_partitioned(spark, as_if_large):
    pairs = pair_within_groups(spark.range(2000), ["id"])
    assert not re.search("Cartesian|NestedLoop|collect_list", get_physical_plan(pairs))
    offset_counts = pairs.groupBy(F.col("id_b") - F.col("id_a")).count()
    assert dict(offset_counts.collect()) == {
        offset: 2000 - offset for offset in range(1, 2000)
    }
    assert get_max_partition_share(pairs) < 0.16
