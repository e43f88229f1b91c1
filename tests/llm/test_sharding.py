"""Tests of shard assignment against the optimal contiguous split from dynamic programming."""

import random
from collections import Counter
from itertools import accumulate
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallywell.llm import jobs
from tallywell.llm.sharding import assign_shards, build_shard_manifest
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support.plans import get_max_partition_share


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(count + 1)
            )
            for count, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


@pytest.mark.parametrize(
    ("groups", "shards", "zoom_bits"),
    [(300, 8, 3), (300, 37, 10), (40, 1, 10), (3, 8, 10)],
)
def test_minimizes_max_shard_size(table, any_scale, groups, shards, zoom_bits):
    rng = random.Random(shards)
    input_rows = [
        (n, rng.randrange(groups), int(rng.paretovariate(1.5) * 10)) for n in range(600)
    ]
    df = table("doc_id bigint, group int, size int", input_rows)
    rows = assign_shards(df, F.col("group"), F.col("size"), shards, zoom_bits).collect()

    assert sorted(row[:3] for row in rows) == input_rows
    assert_contiguous_slots(rows)
    assignments = sorted({(row.group, row.shard) for row in rows})
    assert len(assignments) == len(dict(assignments)) and assignments == sorted(
        assignments, key=lambda x: x[1]
    )
    shard_sizes, group_sizes = Counter(), Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
        group_sizes[row.group] += row.size
    assert max(shard_sizes) < shards
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[group] for group in sorted(group_sizes)], shards
    )


def test_manifest_handles_edge_case_documents(odd_docs):
    rows = build_shard_manifest(odd_docs, 3).collect()
    raw = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert Counter(row[:3] for row in rows) == Counter(
        (n, len(t) + 1, crc32(t)) for n, t in raw
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in raw}
    )
    assert_contiguous_slots(rows)


def test_handles_null_groups_and_sizes_and_preserves_extra_columns(odd_docs):
    rows = assign_shards(odd_docs, F.col("doc_id") % 2, F.lit(None), 2).collect()
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert [(row.group, row["with.dot"]) for row in rows] == [("extra",) * 2] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_empty_manifest(documents):
    assert build_shard_manifest(documents([]), 8).collect() == []


def test_skewed_group_stays_in_one_shard_but_spans_partitions(spark, as_if_large):
    manifest = build_shard_manifest(
        spark.range(8000).selectExpr("id AS doc_id", "'x' AS text"), 8
    )
    assert manifest.groupBy("shard").agg(F.count_distinct("slot")).collect() == [
        (0, 8000)
    ]
    assert get_max_partition_share(manifest) < 0.55


def test_corpus_is_split_into_eight_balanced_shards(spark, sample_dir):
    shard_sizes = dict(
        jobs.document_shards(spark, sample_dir).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.05 * sum(shard_sizes.values()) / 8
