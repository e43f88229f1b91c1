"""Test next-document pairing by ID with edge-case IDs, repartitioning and executor loss."""

from collections import Counter
from unittest.mock import patch

import pytest

from tallywell.llm import neighbours
from tallywell.llm.neighbours import with_next_doc
from tests.support.failures import simulate_executor_loss
from tests.support.plans import get_max_partition_share, get_physical_plan

ROWS = [
    *((doc_id, "x") for doc_id in (2**63 - 1, -(2**63), 2**63 - 2, None, None)),
    *((n // 3, str(n % 7)) for n in range(-150, 150)),
    *[(2**63 - 1, "a"), (None, "a"), (7, "copy"), (7, "copy")],
]


@pytest.mark.parametrize("count", [0, 1, 2, len(ROWS)])
def test_order_is_deterministic_for_duplicate_null_and_extreme_ids(
    spark, documents, count
):
    docs_df = (
        documents(ROWS[:count]).selectExpr("*", "'old' AS next_text").repartition(5)
    )
    with patch.object(neighbours, "ROWS_PER_RANGE", 10):
        result_df = with_next_doc(docs_df, ["text", "doc_id"])
    result_df.collect()
    simulate_executor_loss(spark)
    rows = result_df.collect()

    ordered = sorted(
        ROWS[:count], key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )
    expected = Counter(
        (*doc, *next_doc) for doc, next_doc in zip(ordered, ordered[1:] + ordered[:1])
    )
    assert (
        Counter((r.doc_id, r.text, r.next_doc_id, r.next_text) for r in rows)
        == expected
    )
    assert all(row["range"] == row["is_guest"] == "extra" for row in rows)


def test_uses_single_shuffle_without_skew(spark):
    result_df = with_next_doc(spark.range(4000).toDF("doc_id"), ["doc_id"])
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert get_max_partition_share(result_df.filter("next_doc_id >= 0")) < 0.15
