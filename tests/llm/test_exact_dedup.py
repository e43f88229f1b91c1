"""Test exact deduplication against a pure-Python reference, and the Bloom filters it uses."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallywell.llm import bloom, jobs, jobs_sql
from tallywell.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support.definitions import assert_matches_sql
from tests.support.failures import losses_after_checkpoints
from tests.support.plans import get_max_partition_share, get_physical_plan


def digest(text: str | None) -> str:
    return sha256((text or "").encode().lower()).hexdigest()


def group_duplicates(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    return groups


def largest(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("max_blocks", [1, bloom.MAX_BLOCKS])
def test_edge_case_report_is_independent_of_filter_size(odd_docs, max_blocks):
    expected = Counter(
        (doc_id, largest(ids), len(ids), doc_id == largest(ids), key)
        for key, ids in group_duplicates(EDGE_CASE_DOCUMENTS).items()
        for doc_id in ids
    )
    assert Counter(find_exact_duplicates(odd_docs, max_blocks).collect()) == expected


def test_keeps_one_complete_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert "Python" not in get_physical_plan(deduped_df)
    rows = deduped_df.collect()
    assert set(rows) <= set(odd_docs.collect())
    expected = Counter(
        (largest(ids), key)
        for key, ids in group_duplicates(EDGE_CASE_DOCUMENTS).items()
    )
    assert Counter((row.doc_id, digest(row.text)) for row in rows) == expected


def test_handles_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []
    assert drop_exact_duplicates(documents([])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir)


def test_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    df = spark.range(20_000, numPartitions=7).withColumn("value", F.col("id") % 19_700)
    key = F.xxhash64("value")
    unique_df, candidates_df = bloom.build_duplicate_key_filter(df, key).split(df, key)
    assert candidates_df.filter("value < 300").count() == 600
    assert candidates_df.count() == 20_000 - unique_df.count() < 1000
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_filter_too_large_to_broadcast_is_sliced_instead_of_saturating(spark):
    # There are 70 duplicate keys per block allowed in a broadcast.
    df = spark.range(100_000, numPartitions=3).withColumn("value", F.col("id") % 97_750)
    key = F.xxhash64("value")
    bloom_filter = bloom.build_duplicate_key_filter(df, key, max_blocks=32)
    slice_sizes = (
        bloom_filter.table.groupBy(F.col("_block") % bloom_filter.slices)
        .count()
        .collect()
    )
    assert len(slice_sizes) > 1 and max(size for _, size in slice_sizes) <= 32
    unique_df, candidates_df = bloom_filter.split(df, key)
    assert candidates_df.filter("value < 2250").count() == 4500
    assert candidates_df.count() == 100_000 - unique_df.count() < 4500 + 0.03 * 95_500
    assert "Exchange" not in get_physical_plan(unique_df)


def test_sliced_filter_has_no_false_negatives(spark):
    key = F.xxhash64("id")
    bloom_filter = bloom.build_key_filter(spark.range(200), key, max_blocks=8)
    _, candidates_df = bloom_filter.split(spark.range(5000), key)
    assert bloom_filter.slices == 8
    assert (
        candidates_df.filter("id < 200").count() == 200
        and candidates_df.count() < 200 + 0.03 * 4800
    )
    assert [df.collect() for df in bloom_filter.split(spark.range(0), key)] == [[], []]


def test_sliced_filter_preserves_edge_case_rows_after_executor_loss(spark, documents):
    rows = [*EDGE_CASE_DOCUMENTS, *((100 + n, f"copy {n % 20}") for n in range(40))]
    docs_df = documents(rows)
    with losses_after_checkpoints(spark):
        deduped_df = drop_exact_duplicates(docs_df, max_blocks=2)
    assert (
        "_present" in get_physical_plan(deduped_df)
        and deduped_df.dtypes == docs_df.dtypes
    )
    assert Counter(deduped_df.collect()) == Counter(
        drop_exact_duplicates(docs_df).collect()
    )
    expected = Counter(
        (largest(ids), key) for key, ids in group_duplicates(rows).items()
    )
    assert (
        Counter((row.doc_id, digest(row.text)) for row in deduped_df.collect())
        == expected
    )


def test_large_duplicate_group_does_not_skew_partitions(spark, as_if_large):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'x', string(id)) AS text"
    )
    report_df = find_exact_duplicates(docs_df)
    assert report_df.filter("group_size = 4500 AND keep_id = 8998").count() == 4500
    assert get_max_partition_share(report_df) < 0.25
