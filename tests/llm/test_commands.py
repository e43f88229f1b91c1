"""Test that jobs with large outputs run from the CLI and save their results."""

import pytest

from tallywell.cli import main
from tallywell.llm import jobs
from tallywell.llm.tables import read_corpus_table
from tallywell.sources.results import read_result


@pytest.mark.parametrize(
    ("command", "source", "columns"),
    [
        ("document_fingerprints", "documents", ["doc_id", "fingerprint"]),
        ("chat_examples", "conversations", ["conv_id", "part", "ids", "loss_mask"]),
    ],
)
def test_saves_one_row_per_id(spark, sample_dir, tmp_path, command, source, columns):
    main([command, sample_dir, "--save", str(tmp_path), "--show", "0"], [jobs])
    saved_df = read_result(spark, str(tmp_path))
    assert saved_df.columns == columns
    ids_df = read_corpus_table(spark, sample_dir, source).select(columns[0]).distinct()
    assert sorted(saved_df.select(columns[0]).collect()) == sorted(ids_df.collect())
