"""Helpers for inspecting physical plans and partitioning."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. Capturing ``explain`` output would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def get_shuffle_partition_counts(plans: list[str], column: str) -> list[int]:
    """Return the partition count of each shuffle in ``plans`` whose keys include ``column``."""
    shuffles = re.findall(
        r"Exchange \w+partitioning\((.*), (\d+)\), [A-Z]", "\n".join(plans)
    )
    return [
        int(partitions)
        for keys, partitions in shuffles
        if re.search(rf"\b{column}#", keys)
    ]


@contextmanager
def watching_plans(spark: SparkSession, look: Callable[[str], None]) -> Iterator[None]:
    """Call ``look`` with the physical plan before each checkpoint, write or collect."""
    df_cls = type(spark.range(0))

    def add_plan_callback(method):
        def wrapper(*args):
            look(
                get_physical_plan(next(arg for arg in args if isinstance(arg, df_cls)))
            )
            return method(*args)

        return wrapper

    patch_targets = [
        (df_cls, "checkpoint"),
        (df_cls, "collect"),
        (DataFrameWriter, "__init__"),
    ]
    with ExitStack() as patches:
        for cls, name in patch_targets:
            patches.enter_context(
                patch.object(cls, name, add_plan_callback(getattr(cls, name)))
            )
        yield
