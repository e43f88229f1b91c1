"""Small pre-aggregated tables for charts and maps, usable with any plotting tool."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.geo import grid_cell, is_valid_location
from tallywell.functions.numeric import (
    as_double,
    bin_edge,
    equal_width_bin,
    finite_or_null,
    mean,
)
from tallywell.operators.joins import join_dimension, null_safe_join, with_scalars
from tallywell.operators.reshape import stack_measures
from tallywell.workspace import materialize


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in each equal-width ``bin`` per group and ``measure``, including empty bins."""
    group_keys = [*by, "measure"]
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    values = stack_measures(df, by, columns).filter(F.col("value").isNotNull())
    ranges = materialize(
        values.groupBy(*group_keys).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    counts = (
        join_dimension(values, ranges, group_keys)
        .groupBy(
            *group_keys, equal_width_bin(F.col("value"), low, high, bins).alias("bin")
        )
        .count()
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return null_safe_join(all_bins, counts, [*group_keys, "bin"]).select(
        *group_keys,
        "bin",
        bin_edge(bin_index, low, high, bins).alias("bin_low"),
        bin_edge(bin_index + 1, low, high, bins).alias("bin_high"),
        F.zeroifnull("count").alias("count"),
    )


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Bin scatter plot points into a square grid and return the ``count`` of each non-empty cell."""
    points = df.select(
        finite_or_null(as_double(x)).alias("x"), finite_or_null(as_double(y)).alias("y")
    ).dropna()
    ranges = points.agg(
        *(F.min(axis).alias(f"{axis}_min") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_max") for axis in "xy"),
    )
    bin_args = {
        axis: (F.col(f"{axis}_min"), F.col(f"{axis}_max"), bins) for axis in "xy"
    }
    bin_indices = [
        equal_width_bin(F.col(axis), *bin_args[axis]).alias(f"{axis}_bin")
        for axis in "xy"
    ]
    edges = [
        bin_edge(F.col(f"{axis}_bin"), *bin_args[axis]).alias(f"{axis}_low")
        for axis in "xy"
    ]
    cells = with_scalars(points, ranges).groupBy(*bin_indices).count()
    return with_scalars(cells, ranges).select("x_bin", "y_bin", *edges, "count")


def geo_grid(
    df: DataFrame,
    means: Mapping[str, str],
    cells_per_degree: int = 100,
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Aggregate locations into grid cells with a ``count``, centroid and column averages.

    ``means`` maps each output column name to the input column to average.
    """
    return (
        df.filter(is_valid_location(lat, lon))
        .groupBy(
            grid_cell(lat, cells_per_degree).alias("cell_lat"),
            grid_cell(lon, cells_per_degree).alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("count"),
            F.avg(lat).alias("centroid_lat"),
            F.avg(lon).alias("centroid_lon"),
            *(mean(column).alias(name) for name, column in means.items()),
        )
    )
