"""Tests of the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywell.llm.simhash import simhash
from tallywell.llm.workers import limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_long_texts_are_sent_in_small_batches(session):
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    limit_arrow_batch_size(session)
    text_1mb = F.rpad(F.col("id").cast("string"), 1_000_000, "x")
    sizes = (
        session.range(0, 30, 1, 1)
        .select(F.arrow_udf(count_batch_rows, "long")(text_1mb))
        .collect()
    )
    assert len(sizes) == 30 and max(num_rows for (num_rows,) in sizes) <= 9


def test_preserves_user_configured_batch_size(session):
    session.conf.set(ARROW_BATCH_BYTES_KEY, "100m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "100m"


def test_building_column_does_not_modify_session_config(session):
    simhash("text")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
