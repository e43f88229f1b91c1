"""Price analysis by feature, season, locality and distance from the city centre."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import CALENDAR_PARTS
from tallywell.functions.numeric import (
    as_double,
    finite_or_null,
    floor_to,
    is_finite,
    mean,
    pearson,
    safe_divide,
    has_multiple_values,
)
from tallywell.operators.joins import join_dimension, null_safe_join
from tallywell.operators.quantiles import MEDIAN, QUARTILES, order_statistics, summarize
from tallywell.operators.reshape import stack
from tallywell.operators.series import previous_step_value
from tallywell.workspace import materialize


def is_positive(column: str) -> Column:
    """Return whether a value, such as a price or area, is finite and greater than zero."""
    return (F.col(column) > 0) & is_finite(column)


def _price_summary_columns() -> list[Column]:
    return [
        F.col("n").alias("listings"),
        F.col("mean").alias("mean_price"),
        F.col("median").alias("median_price"),
    ]


def time_to_sell(
    listings: DataFrame, days_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize days on the market per group; a null ``days_col`` counts as ``unsold``.

    Sales below the group's first quartile are ``fast`` and those above its third are ``slow``.
    """
    fast_count = F.col("q1.below")
    slow_count = F.col("q3.above")
    return order_statistics(listings, days_col, by, QUARTILES).select(
        *by,
        F.col("mean").alias("mean_days"),
        *(as_double(f"{name}.value").alias(f"{name}_days") for name in QUARTILES),
        fast_count.alias("fast"),
        (F.col("n") - fast_count - slow_count).alias("typical"),
        slow_count.alias("slow"),
        (F.col("rows") - F.col("n")).alias("unsold"),
    )


def price_by_feature_bin(
    listings: DataFrame,
    price_col: str,
    bin_widths: Mapping[str, int],
    approx: bool = False,
) -> DataFrame:
    """Compute the mean and median price per ``feature`` and bin, using the given ``bin_widths``."""
    bin_starts = {
        feature: floor_to(feature, width) for feature, width in bin_widths.items()
    }
    bin_keys = ["feature", "bin_start"]
    summary = summarize(
        stack(listings, [price_col], bin_starts, *bin_keys),
        price_col,
        bin_keys,
        MEDIAN,
        approx,
    )
    return summary.select(*bin_keys, *_price_summary_columns())


def seasonality(
    listings: DataFrame,
    timestamp_col: str,
    price_col: str,
    parts: Sequence[str] = ("weekday", "month", "year"),
    approx: bool = False,
) -> DataFrame:
    """Compute the mean and median price for each value of each calendar part.

    ``price_index`` is the ratio of that mean to the overall mean.
    """
    part_values = {part: CALENDAR_PARTS[part](timestamp_col) for part in parts}
    keys = ["calendar_part", "part_value"]
    summary = summarize(
        stack(listings, [price_col], part_values, *keys),
        price_col,
        keys,
        MEDIAN,
        approx,
    )
    window = Window.partitionBy("calendar_part")
    overall_mean = safe_divide(
        F.sum(F.col("mean") * F.col("n")).over(window), F.sum("n").over(window)
    )
    return summary.select(
        *keys,
        *_price_summary_columns(),
        safe_divide("mean", overall_mean).alias("price_index"),
    )


def price_per_area(
    listings: DataFrame, locality_col: str, k: int | None = None
) -> DataFrame:
    """Compute each locality's listing count, median ``centre_km`` and mean price per square metre.

    If ``k`` is given, return only the top ``k`` localities by listing count.
    """
    valid_listings = listings.filter(is_positive("price") & is_positive("total_area"))
    distances = summarize(valid_listings, "centre_km", [locality_col], MEDIAN).select(
        locality_col,
        F.col("rows").alias("listings"),
        F.col("median").alias("centre_km"),
    )
    prices = valid_listings.groupBy(locality_col).agg(
        mean(safe_divide("price", "total_area")).alias("price_per_m2")
    )
    localities = null_safe_join(distances, prices, [locality_col])
    return (
        localities
        if k is None
        else localities.orderBy(F.desc("listings"), locality_col).limit(k)
    )


def select_city_and_nearest(
    localities: DataFrame, locality_col: str, is_city: Column, k: int
) -> DataFrame:
    """Select the city and the ``k`` other localities nearest to its centre.

    ``localities`` must have one row per locality.
    """
    candidates = (
        localities.filter(is_city | F.col("centre_km").isNotNull())
        .orderBy(is_city.desc(), "centre_km", locality_col)
        .limit(k + 1)
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(is_city).orderBy("centre_km", locality_col)
    )
    ranked = candidates.withColumn("_nearness", distance_rank)
    return ranked.filter(is_city | (F.col("_nearness") <= k)).drop("_nearness")


def price_by_distance(
    df: DataFrame,
    distance_col: str,
    price_col: str,
    by: Sequence[str] = (),
    width: int = 1,
) -> DataFrame:
    """Compute the mean price per ``width``-km distance ring and compare it with the next ring inward."""
    rings = (
        df.filter(finite_or_null(distance_col) >= 0)
        .groupBy(*by, F.floor(F.col(distance_col) / width).alias("ring"))
        .agg(
            F.count("*").alias("n"),
            mean(distance_col).alias("mean_km"),
            mean(price_col).alias("mean_price"),
        )
    )
    inner_ring_price = previous_step_value("mean_price", "ring", by)
    return rings.select(
        *by,
        (F.col("ring") * width).alias("ring_km"),
        "n",
        "mean_km",
        "mean_price",
        (F.col("mean_price") - inner_ring_price).alias("price_change"),
        safe_divide("mean_price", inner_ring_price).alias("price_ratio"),
    )


def price_gradient(
    df: DataFrame, distance_col: str, price_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of price on distance; the fit is null if distance is constant."""
    points = df.select(
        *by,
        finite_or_null(as_double(distance_col)).alias("x"),
        finite_or_null(as_double(price_col)).alias("y"),
    )
    raw_slope = F.when(
        has_multiple_values("y"), safe_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    ).otherwise(0.0)
    slope = F.when(has_multiple_values("x"), raw_slope)
    r_squared = F.when(has_multiple_values("y"), pearson("x", "y") ** 2).otherwise(1.0)
    return (
        points.dropna(subset=["x", "y"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.when(has_multiple_values("x"), r_squared).alias("r_squared"),
        )
    )


def market_value(
    listings: DataFrame, peer_keys: Sequence[str], approx: bool = False
) -> DataFrame:
    """Estimate each listing's value from the median price per square metre of its peer group.

    Peers have the same values in ``peer_keys``. A ``price_to_value`` above 1 indicates a premium.
    Listings without a valid price or area are dropped.
    """
    valid_listings = listings.filter(is_positive("price") & is_positive("total_area"))
    peer_stats = summarize(
        valid_listings, safe_divide("price", "total_area"), peer_keys, MEDIAN, approx
    ).select(
        *peer_keys,
        F.col("n").alias("peers"),
        F.col("median").alias("peer_price_per_m2"),
    )
    estimated_value = F.col("total_area") * F.col("peer_price_per_m2")
    return join_dimension(
        valid_listings, materialize(peer_stats), peer_keys
    ).withColumns(
        {
            "market_value": estimated_value,
            "price_to_value": safe_divide("price", estimated_value),
        }
    )
