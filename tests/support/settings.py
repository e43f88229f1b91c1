"""Helpers for temporarily overriding the shared Spark session's configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

# Compiling a plan takes far longer than running it on a few rows, so most tests disable codegen.
CODEGEN_DISABLED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
CODEGEN_ENABLED_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark config overrides and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large tables.

    Disables automatic broadcast joins, partition coalescing and the plain-window path for groups.
    Also sets a time zone with daylight saving time, which must not affect results.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides), patch(
        "tallywell.operators.ordering.ROWS_PER_WINDOW", 0
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Set the per-task row limit to ``rows`` and the default shuffle partition count to 1."""
    row_limit_patch = patch("tallywell.operators.grouping.ROWS_PER_TASK", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), row_limit_patch:
        yield
