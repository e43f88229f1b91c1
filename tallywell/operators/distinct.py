"""Exact distinct counts of integer ids using bitmaps.

Each id is stored as one bit of a 64-bit word. Sequential ids, such as event and visit ids,
compress by up to 64x, while sparse ids cost no more than a regular distinct count.
Words are merged with bitwise OR, so merging is idempotent and order-independent.

Input rows are counted to choose the number of partitions, unless ``rows`` provides the count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import total
from tallywell.operators.grouping import reduce_by_key
from tallywell.operators.reshape import stack

# For approximate counts: a HyperLogLog sketch of 2**15 registers takes at most 32 KiB and has
# a standard error of 0.6%.
SKETCH_BITS = 15

# Schema of the columns that follow the grouping columns in a bitmap table.
BITMAP_SCHEMA = "counted string, word bigint, bits bigint"


def merge_bitmaps(
    bitmaps: DataFrame, by: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Merge overlapping bitmaps into one row per group, count name and word."""
    return reduce_by_key(bitmaps, [*by, "counted", "word"], {"bits": F.bit_or}, rows)


def merge_partitioned_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge bitmaps already partitioned by word, like ``merge_bitmaps`` but without a shuffle."""
    return bitmaps.groupBy(*by, "counted", "word").agg(F.bit_or("bits").alias("bits"))


def build_id_bitmaps(
    df: DataFrame, by: Sequence[str], counts: Mapping[str, str], rows: int | None = None
) -> DataFrame:
    """Build id bitmaps per group; ``counts`` maps each count name to its id column."""
    id_cols = {name: F.col(column).cast("bigint") for name, column in counts.items()}
    # Null ids are only needed to preserve groups with no ids, so keep them for one column only.
    should_keep = F.isnotnull("_id") | (F.col("counted") == next(iter(counts)))
    ids = stack(df, by, id_cols, "counted", "_id").filter(should_keep)
    words = ids.withColumns(
        {
            "word": F.shiftright("_id", 6),
            "bits": F.expr("shiftleft(1L, CAST(_id & 63 AS INT))"),
        }
    )
    return merge_bitmaps(
        words, by, len(counts) * (df.count() if rows is None else rows)
    )


def count_bits(
    merged_bitmaps: DataFrame, by: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute the named distinct counts per group from merged bitmaps (one row per word)."""
    bit_count = F.bit_count("bits")
    return merged_bitmaps.groupBy(*by).agg(
        *(
            total(F.when(F.col("counted") == name, bit_count)).alias(name)
            for name in counts
        )
    )


def count_distinct_from_bitmaps(
    bitmaps: DataFrame, by: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute the named distinct counts per group from overlapping ``build_id_bitmaps`` outputs."""
    return count_bits(merge_bitmaps(bitmaps, by), by, counts)


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], counts: Mapping[str, str], rows: int | None = None
) -> DataFrame:
    """Count the distinct non-null values of each id column per group, in one shuffle."""
    return count_bits(build_id_bitmaps(df, by, counts, rows), by, list(counts))
