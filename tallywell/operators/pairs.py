"""Pair generation within groups, for pairwise reports such as comparisons of experiment arms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.operators.joins import null_safe_join, get_shuffle_partitions
from tallywell.operators.ordering import with_row_numbers


def pair_within_groups(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pair each row with every later row in its group, suffixing columns with ``_a`` and ``_b``.

    Rows are numbered, repartitioned and self-joined on the exploded numbers of the later rows. This
    distributes even a single group's pairs across all tasks, without collecting it in any one.
    """
    numbered = with_row_numbers(df, by, order)
    value_cols = [name for name in df.columns if name not in by]
    left, right = (
        numbered.withColumnsRenamed({name: f"{name}_{side}" for name in value_cols})
        for side in "ab"
    )
    later_row_numbers = F.explode(F.sequence(F.col("_number") + 1, F.col("_count") - 1))
    exploded_left = (
        left.filter(F.col("_number") + 1 < F.col("_count"))
        .repartition(get_shuffle_partitions(df.sparkSession), *by, "_number")
        .withColumn("_number", later_row_numbers)
    )
    return null_safe_join(exploded_left, right, [*by, "_number"], "inner").drop(
        "_number", "_count"
    )
