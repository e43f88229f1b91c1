"""Shared document, embedding and tokenizer fixtures for the LLM tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywell.llm.bpe import BytePairCodec
from tallywell.llm.tables import SCHEMAS
from tallywell.llm.vocabularies import load_byte_pair_codec
from tests.llm.odd_rows import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def documents(table):
    """Return a DataFrame factory for (doc_id, text) rows that adds conflicting columns."""

    def create_df(rows) -> DataFrame:
        extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
        return table("doc_id bigint, text string", rows).select("*", *extra_cols)

    return create_df


@pytest.fixture(scope="session")
def embeddings(table):
    """Return a DataFrame factory for (vec_id, embedding, label) rows that adds conflicting columns."""

    def create_df(rows) -> DataFrame:
        extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
        return table(SCHEMAS["embeddings"], rows).select("*", *extra_cols)

    return create_df


@pytest.fixture(scope="session")
def odd_docs(documents) -> DataFrame:
    return documents(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return load_byte_pair_codec()


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer
