"""Tiled join for pairwise row comparison when join keys are skewed on both sides.

Each skewed key is split into tiles of bounded size, which are distributed across tasks. Rows in the
same ``group``, such as a chain or a known set of duplicates, need no comparison, so tiles that
would only pair a skewed key's dominant group with itself are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import as_double
from tallywell.operators.joins import join_dimension, get_shuffle_partitions
from tallywell.workspace import materialize

ROWS_PER_TILE = 2000

_SIDES = ("left", "right")


def _find_skewed_keys(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the keys that exceed the tile size, or None if there are none.

    ``_main`` is the key's dominant group and ``_blocks`` holds the block counts for each side. The
    first ``other`` blocks are for rows outside the dominant group; the rest are for that group.
    """
    left_keys, right_keys = (
        rows.select("key", "group", F.lit(side).alias("side"))
        for side, rows in zip(_SIDES, (left, right))
    )
    keys = left_keys.union(right_keys)
    side_counts = [F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    is_skewed = (F.greatest(*_SIDES) > ROWS_PER_TILE) & (F.least(*_SIDES) > 0)
    skewed_keys = materialize(
        keys.groupBy("key").agg(*side_counts).filter(is_skewed).select("key")
    )
    if skewed_keys.isEmpty():
        return None

    def count_blocks(side: str) -> Column:
        dominant_rows = F.col("main")[side]
        other_blocks = F.ceil((F.col(side) - dominant_rows) / ROWS_PER_TILE)
        total_blocks = other_blocks + F.ceil(dominant_rows / ROWS_PER_TILE)
        return F.struct(other_blocks.alias("other"), total_blocks.alias("all")).alias(
            side
        )

    group_counts = (
        join_dimension(keys, skewed_keys, ["key"], "left_semi")
        .groupBy("key", "group")
        .agg(*side_counts)
    )
    intra_group_pairs = (as_double("left") * F.col("right")).alias("pairs")
    key_stats = group_counts.groupBy("key").agg(
        F.max(F.struct(intra_group_pairs, "group", *_SIDES)).alias("main"),
        *(F.sum(side).alias(side) for side in _SIDES),
    )
    layout = F.col("main.group").alias("_main"), F.struct(
        *map(count_blocks, _SIDES)
    ).alias("_blocks")
    return materialize(key_stats.select("key", *layout))


def _replicate_to_tiles(
    rows: DataFrame, skewed_keys: DataFrame, side: str, opposite_side: str
) -> DataFrame:
    """Hash each row to a block on its side and replicate it per opposite block it must join."""
    own_blocks = F.col("_blocks")[side]
    opposite_blocks = F.col("_blocks")[opposite_side]
    is_dominant = F.col("group") == F.col("_main")
    block_offset = F.when(is_dominant, own_blocks["other"]).otherwise(0)
    num_blocks = (
        F.when(is_dominant, own_blocks["all"]).otherwise(own_blocks["other"])
        - block_offset
    )
    num_replicas = F.coalesce(
        F.when(is_dominant, opposite_blocks["other"]).otherwise(opposite_blocks["all"]),
        F.lit(1),
    )
    tile_columns = {
        f"_{side}": F.zeroifnull(block_offset + F.pmod(F.xxhash64("id"), num_blocks)),
        f"_{opposite_side}": F.explode(F.sequence(F.lit(0), num_replicas - 1)),
    }
    tiled = (
        join_dimension(rows, skewed_keys, ["key"])
        .filter(num_replicas > 0)
        .withColumns(tile_columns)
    )
    return tiled.drop("_main", "_blocks")


def join_across_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return row pairs with the same key and different groups, as structs ``left`` and ``right``.

    Both inputs need non-null ``key``, ``group`` and ``id`` columns, with ``id`` unique within a
    key, and are read several times. Pairs are generated lazily, so filter the result immediately.
    """
    join_keys, skewed_keys = ["key"], _find_skewed_keys(left, right)
    if skewed_keys is not None:
        join_keys += ["_left", "_right"]
        left, right = _replicate_to_tiles(
            left, skewed_keys, *_SIDES
        ), _replicate_to_tiles(right, skewed_keys, *_SIDES[::-1])
    # Small inputs expand into many pairs, so AQE must not coalesce these partitions by size.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        rows.repartition(num_partitions, *join_keys).alias(s)
        for s, rows in zip(_SIDES, (left, right))
    )
    pairs = left.join(right, join_keys).filter(
        F.col("left.group") != F.col("right.group")
    )
    return pairs.select(
        F.struct(*(f"left.{name}" for name in left.drop(*join_keys).columns)).alias(
            "left"
        ),
        F.struct(*(f"right.{name}" for name in right.drop(*join_keys).columns)).alias(
            "right"
        ),
    )
