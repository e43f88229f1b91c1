"""Helpers for simulating executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as if their executors had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@contextmanager
def losses_after_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss after each checkpoint is written."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with patch.object(dataframe_cls, "checkpoint", checkpoint_with_executor_loss):
        yield
