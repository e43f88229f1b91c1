"""Skew-safe joins between a large fact table and a dimension with one row per key.

Spark's adaptive skew join applies only when both sides come directly from a shuffle. Here one side
is nearly always an aggregate, such as profiles or medians, so hot keys are salted instead.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallywell.functions.numeric import total
from tallywell.workspace import collect_single_row

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]

# Any key outside this many most frequent keys accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1024

# Salt buckets hash to arbitrary tasks, so keep them smaller than an average partition.
SALT_BUCKETS_PER_TASK = 4

# Fixed bytes per column in a broadcast row: includes hash table overhead, not variable-length data.
_SLOT_BYTES = 16

_FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a grand total, via a scalar subquery."""
    scalars = scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_FACT_PRESERVING_JOINS}, not {how!r}")
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def force_repartition(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over all shuffle partitions by a unique key, before a step that fans them out.

    The key is hashed because Spark would skip a repeated shuffle on the plain key and then coalesce
    the small partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(key))


def find_hot_keys(fact: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    This takes one pass over the key columns with a fixed-size sketch. The counts are approximate,
    which can affect how evenly a join is distributed but never its result.
    """
    num_partitions = get_shuffle_partitions(fact.sparkSession)
    num_candidates = min(2 * num_partitions, MAX_HOT_KEYS)
    sketch_size = F.lit(max(10 * num_candidates, 500))
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(*on), F.lit(num_candidates), sketch_size
    )
    num_rows, top_keys = collect_single_row(fact.agg(F.count("*"), top_k))
    skew_ratios = {
        key: count * num_partitions / num_rows for key, count in top_keys or []
    }
    return {
        key: math.ceil(ratio * SALT_BUCKETS_PER_TASK)
        for key, ratio in skew_ratios.items()
        if ratio > 0.5
    }


def salt_join_inputs(
    fact: DataFrame, dim: DataFrame, on: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides of a join, returning the two sides and the join keys.

    A fact row's salt is derived from its values and input partition, which spreads even duplicate
    rows but stays deterministic on task retry. A hot key's ``dim`` row is replicated for each salt.
    """
    if not hot:
        return fact, dim, list(on)
    key_hash = F.xxhash64(*on)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot)).cast("array<bigint>"), F.lit(list(hot.values()))
    )
    num_buckets = F.when(key_hash.isin(*hot), buckets_by_key[key_hash]).otherwise(1)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *fact.columns), num_buckets).cast(
        "int"
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        fact.withColumn("_piece", salt),
        dim.withColumn("_piece", all_salts),
        [*on, "_piece"],
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to a ``dim`` of any size, salting hot keys to spread them across tasks.

    Pass ``hot`` when ``fact`` is expensive to compute and a raw table has the same skew.
    """
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_FACT_PRESERVING_JOINS}, not {how!r}")
    fact, dim, join_keys = salt_join_inputs(
        fact, dim, on, find_hot_keys(fact, on) if hot is None else hot
    )
    return fact.join(dim, join_keys, how).drop("_piece")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate a field's variable-length size in bytes, or return None for fixed-width types."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(field.dataType, AtomicType):
        return None
    return 4 * F.octet_length(F.col(field.name).cast("string"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    size_exprs = [
        size for size in map(_variable_length_bytes, df.schema) if size is not None
    ]
    num_rows, *payload_bytes = collect_single_row(
        df.agg(F.count("*"), *map(total, size_exprs))
    )
    return num_rows * _SLOT_BYTES * len(df.columns) + sum(payload_bytes) <= threshold


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``fact`` with the attributes of ``dim`` using a null-safe join.

    ``dim`` is scanned first to measure its size, so it should be stored or materialised. A small
    ``dim`` is broadcast; otherwise the hot keys of ``skew_like`` (default ``fact``) are salted.
    With no join keys, ``dim`` must be a single row, which is added to every fact row.
    """
    if not on:
        return with_scalars(fact, dim)
    if fits_broadcast(dim):
        return null_safe_join(fact, F.broadcast(dim), on, how)
    hot = find_hot_keys(fact if skew_like is None else skew_like, on)
    return null_safe_join(*salt_join_inputs(fact, dim, on, hot), how).drop("_piece")


def filter_by_membership(
    df: DataFrame, members: DataFrame, on: Sequence[str], keep: bool = True
) -> DataFrame:
    """Keep rows whose key is in ``members`` (semi join), or drop them if ``keep=False`` (anti join)."""
    how = "left_semi" if keep else "left_anti"
    return salted_join(df, members.select(*on).distinct(), on, how).select(*df.columns)
