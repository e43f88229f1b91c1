"""Running sums and ranks over groups of any size.

A window function processes a whole group in one task. Here rows are range-partitioned by their sort
order instead; each range is summed independently, then offset by the totals of preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywell.functions.numeric import as_double
from tallywell.operators.grouping import estimate_num_partitions
from tallywell.operators.joins import join_dimension
from tallywell.operators.reshape import stack_measures
from tallywell.workspace import materialize, collect_single_row

# Use a plain window when every group is known to have at most this many rows.
ROWS_PER_WINDOW = 1_000_000

_RANK_EXPRESSIONS = {
    "average": "count_before + (count + 1) / 2",
    "leaderboard": "count_total - count_before - count + 1",
}


def _window_columns(
    window: WindowSpec, sums: Sequence[str], previous: Sequence[str]
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"{name}_before": F.zeroifnull(F.sum(name).over(preceding_frame))
            for name in sums
        },
        **{f"{name}_total": F.sum(name).over(full_frame) for name in sums},
        **{f"{name}_previous": F.lag(name).over(window) for name in previous},
    }


def _with_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Range-partition the rows and add ``_slice``, a struct of the group keys and partition id."""
    keys = [*by, *order]
    partitioned = (
        df.repartitionByRange(*keys)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *keys)
    )
    slice_key = F.struct(*by, F.spark_partition_id().alias("_range"))
    # Range boundaries are sampled, so materialise to give all consumers the same partitioning.
    return materialize(partitioned.withColumn("_slice", slice_key))


def with_running_stats(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str] = (),
    largest_group: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add running sums, group totals and lagged values. ``order`` must be unique within a group.

    For each column ``c`` in ``sums``, adds ``c_before``, the sum over the preceding rows, and
    ``c_total``, the sum over the group. For each column ``c`` in ``previous``, which must not also
    be in ``sums``, adds ``c_previous``, the value in the previous row.

    ``largest_group`` is an optional upper bound on the group size, and ``most_rows`` on the total
    row count. Without ``most_rows``, a table that turns out to be large is repartitioned twice.
    """
    if largest_group is not None and largest_group <= ROWS_PER_WINDOW:
        return df.withColumns(
            _window_columns(Window.partitionBy(*by).orderBy(*order), sums, previous)
        )

    num_partitions = estimate_num_partitions(df.sparkSession, most_rows or 0)
    sliced = _with_range_slices(df, by, order, num_partitions)
    if most_rows is None and (
        num_partitions := estimate_num_partitions(df.sparkSession, sliced.count())
    ):
        sliced = _with_range_slices(sliced.drop("_slice"), by, order, num_partitions)

    slice_stats = sliced.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max_by(name, F.struct(*order)).alias(name) for name in previous),
    )
    group_window = Window.partitionBy(*(F.col("_slice")[key] for key in by)).orderBy(
        "_slice._range"
    )
    carry_cols = _window_columns(group_window, sums, previous)
    carry_df = slice_stats.withColumns(carry_cols).select(
        "_slice", F.struct(*carry_cols).alias("_carry")
    )
    if num_partitions is not None:
        sliced, carry_df = (
            side.repartition(num_partitions, "_slice") for side in (sliced, carry_df)
        )

    slice_window = Window.partitionBy("_slice").orderBy(*order)
    columns = _window_columns(slice_window, sums, previous)
    carry = F.col("_carry")
    for name in sums:
        columns[f"{name}_before"] += carry[f"{name}_before"]
        columns[f"{name}_total"] = carry[f"{name}_total"]
    for name in (f"{name}_previous" for name in previous):
        is_first_in_slice = F.row_number().over(slice_window) == 1
        columns[name] = F.when(is_first_in_slice, carry[name]).otherwise(columns[name])
    return sliced.join(carry_df, "_slice").withColumns(columns).drop("_slice", "_carry")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialise ``df`` and add ``_number`` (zero-based, per group) and ``_count`` (group size)."""
    rows = materialize(df.withColumn("_one", F.lit(1)))
    (max_group_size,) = collect_single_row(
        rows.groupBy(*by).agg(F.count("*").alias("_rows")).agg(F.max("_rows"))
    )
    numbered = with_running_stats(
        rows, by, order, ["_one"], largest_group=max_group_size or 0
    ).drop("_one")
    return numbered.withColumnsRenamed(
        {"_one_before": "_number", "_one_total": "_count"}
    )


def with_ranks(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    method: str = "average",
) -> DataFrame:
    """Add ``<column>_rank`` within the group for each column; null where the value is missing.

    With ``average`` the lowest value has rank 1 and ties share the mean of their ranks.
    With ``leaderboard`` the rank is 1 plus the number of higher values.
    Only distinct values are sorted; their ranks are then joined back to the rows.
    """
    rank_keys = [*by, "measure"]
    values = stack_measures(df, by, columns).filter(F.col("value").isNotNull())
    counts = with_running_stats(
        values.groupBy(*rank_keys, "value").count(), rank_keys, ["value"], ["count"]
    )
    ranks = materialize(
        counts.select(
            *rank_keys, "value", F.expr(_RANK_EXPRESSIONS[method]).alias("rank")
        )
    )
    ranked = df
    for column in columns:
        column_ranks = ranks.filter(F.col("measure") == column).select(
            *by, F.col("value").alias("_value"), F.col("rank").alias(f"{column}_rank")
        )
        join_key = {"_value": as_double(column)}
        ranked = join_dimension(
            ranked.withColumns(join_key),
            column_ranks,
            [*by, "_value"],
            skew_like=df.withColumns(join_key),
        )
    return ranked.drop("_value")
