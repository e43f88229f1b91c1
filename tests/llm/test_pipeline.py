"""End-to-end tests of the pipeline on a synthetic corpus with injected test cases."""

import numpy as np
import pytest

import corpus_pipeline
from tallywell.llm.tables import SCHEMAS
from tests.llm.odd_rows import LONG_TEXT, random_text
from tests.support.failures import losses_after_checkpoints

ORIGINAL_TEXT = random_text(4000, seed=30)
INJECTED_DOCUMENTS = {
    1000: f"{random_text(10, 31)} grumbuckle {random_text(10, 32)}",
    1001: random_text(80, seed=1001),
    1002: random_text(80, seed=1001).upper(),
    1003: ORIGINAL_TEXT,
    1004: f"{ORIGINAL_TEXT} again",
    1005: f"{random_text(20, seed=1005)} kim@example.org",
}


def write_corpus(table, output_dir, texts: dict[int, str], labels: list[tuple]) -> str:
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    table(SCHEMAS["documents"], rows).write.parquet(f"{output_dir}/documents.parquet")
    table(SCHEMAS["labels"], labels).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(table, tmp_path_factory) -> str:
    labels = [(n, 1, int(n % 4 == 0)) for n in range(200)]
    texts = {
        n: random_text(30, n + 100) + " grumbuckle" * toxic for n, _, toxic in labels
    }
    return write_corpus(
        table, tmp_path_factory.mktemp("corpus"), texts | INJECTED_DOCUMENTS, labels
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path, codec):
    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    def read_stage(name: str) -> dict:
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            stage_df.schema
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
        )
        return {row.doc_id: row for row in stage_df.collect()}

    non_toxic_ids = {n for n in range(200) if n % 4} | INJECTED_DOCUMENTS.keys() - {
        1000
    }
    assert read_stage("toxicity").keys() == non_toxic_ids
    assert read_stage("exact_dedup").keys() == non_toxic_ids - {1001}
    deduplicated = read_stage("simhash_near_dedup")
    masked = read_stage("pii")
    assert deduplicated.keys() == masked.keys() == non_toxic_ids - {1001, 1004}
    assert [n for n in masked if masked[n] != deduplicated[n]] == [1005]
    assert masked[1005].text.endswith(" [EMAIL]") and masked[1005].n_chars == len(
        masked[1005].text
    )
    token_ids = {row.doc_id: np.frombuffer(row.ids, "<u4") for row in packed.collect()}
    assert token_ids.keys() == masked.keys()
    assert codec.decode_ids(token_ids[1005][:-1]) == masked[1005].text


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic, corpus_pipeline.mask_personal_data]
)
def test_saved_model_is_reused_without_labels(spark, corpus_dir, tmp_path, stage):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    first_run = stage(spark, docs, corpus_dir, models_dir=str(tmp_path)).collect()
    second_run = stage(
        spark, docs, f"{tmp_path}/no_tables", models_dir=str(tmp_path)
    ).collect()
    assert second_run == first_run != docs.collect()
    assert len(list(tmp_path.glob("*/table_version=*"))) == 1


@pytest.mark.parametrize(
    ("name", "rows"),
    [("toxicity", 20), ("exact_dedup", 15), ("simhash_near_dedup", 13), ("pii", 20)],
)
def test_stage_preserves_schema_on_edge_cases(spark, corpus_dir, odd_docs, name, rows):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, corpus_dir)
    assert result.dtypes == odd_docs.dtypes
    assert len(result.collect()) == rows


def test_packs_all_edge_case_documents(spark, corpus_dir, odd_docs):
    packed = corpus_pipeline.pack_sequences(spark, odd_docs, corpus_dir)
    assert packed.filter("piece = 0").count() == odd_docs.count()


def test_masking_preserves_n_chars_for_null_text(spark, corpus_dir, table):
    docs = table(
        "doc_id bigint, text string, n_chars bigint", [(1, None, 5), (2, "ab", None)]
    )
    masked = corpus_pipeline.mask_personal_data(spark, docs, corpus_dir)
    assert masked.collect() == [(1, None, 5), (2, "ab", 2)]


def test_20_mb_document_is_fully_processed_despite_executor_loss(
    spark, table, tmp_path, codec
):
    body = f"{LONG_TEXT} " * 84
    corpus = write_corpus(
        table, tmp_path, {1: f"{body}call (202) 555-0144", 2: "", 3: ""}, []
    )
    with losses_after_checkpoints(spark):
        pieces = corpus_pipeline.run(spark, corpus).orderBy("doc_id", "piece").collect()
    assert [row.doc_id for row in pieces[-2:]] == [1, 3]
    token_ids = np.frombuffer(b"".join(row.ids for row in pieces[:-1]), "<u4")
    assert codec.decode_ids(token_ids[:-1]).removeprefix(body) == "call [TELEPHONE]"


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(table, tmp_path, {}, [])).collect()
        == []
    )
