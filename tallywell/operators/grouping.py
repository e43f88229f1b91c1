"""Shuffles that scale the partition count with the row count to bound per-task memory.

Spark sizes a shuffle from session settings and compressed bytes. Narrow rows take many times that
size in a hash table or a sort, so a task that holds all its rows in memory needs a row limit.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators.joins import MAX_HOT_KEYS, get_shuffle_partitions
from tallywell.workspace import collect_single_row

# Sorting or aggregating this many narrow rows takes roughly 100-200 MB.
ROWS_PER_TASK = 250_000

# At this many rows per key or more, map-side aggregation saves more memory than smaller tasks do.
ROWS_PER_KEY = 4


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return the partition count needed for ``num_rows``, or None if Spark's default is enough."""
    num_partitions = math.ceil(num_rows / ROWS_PER_TASK)
    default_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return num_partitions if num_partitions > default_partitions else None


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, sized for a downstream step holding ``num_rows`` rows in total."""
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    return (
        df.repartition(*keys)
        if num_partitions is None
        else df.repartition(num_partitions, *keys)
    )


def _estimate_key_stats(df: DataFrame, key: Column) -> tuple[int, list[int], int]:
    """Estimate key cardinality, the hot keys (over half a task each) and the other keys' row count."""
    sketch_args = (F.lit(MAX_HOT_KEYS), F.lit(10 * MAX_HOT_KEYS))
    top_k = F.call_function("approx_top_k", F.col("key"), *sketch_args)
    aggs = (F.count("*"), F.approx_count_distinct("key"), top_k)
    num_rows, num_keys, top_keys = collect_single_row(
        df.select(key.alias("key")).agg(*aggs)
    )
    hot_key_counts = {
        value: count for value, count in top_keys or [] if count > ROWS_PER_TASK / 2
    }
    return num_keys, list(hot_key_counts), num_rows - sum(hot_key_counts.values())


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Callable[[str], Column]],
    num_rows: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key, for tables whose key cardinality may approach the row count.

    ``reducers`` maps each value column to an aggregate that can merge its own partial results, such
    as ``sum`` or ``min``. ``num_rows`` is the size of ``df``, if known; it only sets the partition
    count. For a large table, key statistics are sketched first, which costs an extra pass. If the
    keys have low cardinality or mostly repeat, a plain aggregation is used.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(
            *(reducer(name).alias(name) for name, reducer in reducers.items())
        )

    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() if num_rows is None else num_rows
    )
    if num_partitions is None or not keys:
        return aggregate(df)
    key_hash = F.xxhash64(*keys)
    num_keys, hot_keys, num_cold_rows = _estimate_key_stats(df, key_hash)
    if (
        estimate_num_partitions(df.sparkSession, num_keys) is None
        or num_cold_rows >= ROWS_PER_KEY * num_keys
    ):
        return aggregate(df)
    if hot_keys:
        # An explicit repartition skips map-side aggregation, so pre-aggregate the hot keys.
        cold_df = df.filter(~key_hash.isin(*hot_keys)).select(*keys, *reducers)
        df = cold_df.unionByName(aggregate(df.filter(key_hash.isin(*hot_keys))))
    return aggregate(df.repartition(num_partitions, *keys))
