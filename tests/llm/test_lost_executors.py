"""Test that job results are unchanged when partitions are recomputed after executor loss."""

import pytest

from tallywell.llm import jobs
from tallywell.llm.chat import ChatTemplate, format_conversations
from tallywell.llm.tables import read_corpus_table
from tallywell.llm.vocabularies import load_byte_pair_codec
from tests.support.failures import simulate_executor_loss, losses_after_checkpoints


@pytest.mark.parametrize(
    "job",
    [
        jobs.packed_documents,
        jobs.document_shards,
        jobs.exact_duplicate_groups,
        jobs.near_duplicate_components,
        jobs.streamed_sequences,
    ],
)
def test_recomputed_partitions_are_consistent_with_checkpoints(
    spark, test_data, as_if_large, job
):
    with losses_after_checkpoints(spark):
        result_df = job(spark, str(test_data / "sf0.001"))
    rows_before_loss = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == rows_before_loss
    assert len({row.doc_id for row in rows_before_loss}) == 200


def short_chat_parts(spark, data_dir: str):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        turns_df, ChatTemplate(load_byte_pair_codec()), part_bytes=999
    )


@pytest.mark.parametrize(
    "job", [jobs.embedding_clusters, jobs.hard_negatives, short_chat_parts]
)
def test_results_match_with_and_without_executor_loss(spark, test_data, job):
    with losses_after_checkpoints(spark):
        result_df = job(spark, str(test_data / "sf0.001"))
    assert sorted(result_df.collect()) == sorted(
        job(spark, str(test_data / "sf0.001")).collect()
    )
