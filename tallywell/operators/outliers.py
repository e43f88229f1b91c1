"""Outlier detection for values and buyers."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import as_double, finite_or_null
from tallywell.operators.joins import join_dimension, filter_by_membership
from tallywell.operators.quantiles import order_statistics, summarize
from tallywell.workspace import materialize

_FENCE_QUARTILES = {"q1": 0.25, "q3": 0.75}


def flag_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    approx: bool = False,
) -> DataFrame:
    """Add the group's Tukey fences and an ``is_outlier`` flag for values strictly outside them.

    The fences lie ``k`` interquartile ranges beyond the quartiles. For money columns they are exact
    decimals, so rounding never flags a price on a fence. ``approx`` uses approximate quartiles.
    """
    if approx:
        quartiles = summarize(df, column, by, _FENCE_QUARTILES, approx)
        q1, q3 = F.col("q1"), F.col("q3")
    else:
        quartiles = order_statistics(df, column, by, _FENCE_QUARTILES)
        q1, q3 = F.col("q1.value"), F.col("q3.value")
    fence_offset = (q3 - q1) * F.lit(Decimal(str(k)))
    fences = quartiles.select(
        *by,
        (q1 - fence_offset).alias("lower_fence"),
        (q3 + fence_offset).alias("upper_fence")
    )
    return join_dimension(df, materialize(fences), by).withColumns(
        {
            "lower_fence": as_double("lower_fence"),
            "upper_fence": as_double("upper_fence"),
            "is_outlier": ~finite_or_null(column).between(
                F.col("lower_fence"), F.col("upper_fence")
            ),
        }
    )


def flag_anomalous_buyers(orders: DataFrame, q: float = 0.99) -> DataFrame:
    """Return each buyer's ``orders`` count and an ``is_anomalous`` flag.

    A buyer is anomalous if their order count or largest order exceeds its threshold. The thresholds
    are the ``q`` quantiles of per-buyer order counts and of ``revenue`` across all orders.
    """
    buyers = materialize(
        orders.groupBy("user_id").agg(
            F.count("*").alias("orders"), F.max("revenue").alias("largest")
        )
    )
    order_counts = buyers.select(
        F.lit("orders").alias("measure"), F.col("orders").alias("value")
    )
    revenues = orders.select(
        F.lit("revenue").alias("measure"), F.col("revenue").alias("value")
    )
    quantiles = order_statistics(
        order_counts.unionByName(revenues), "value", ["measure"], {"limit": q}
    )
    # An observed value exceeds the interpolated quantile iff it exceeds the lower order statistic.
    thresholds = dict(quantiles.select("measure", "limit.lower").collect())
    too_many_orders = F.col("orders") > thresholds.get("orders")
    order_too_large = F.col("largest") > thresholds.get("revenue")
    return buyers.select(
        "user_id", "orders", (too_many_orders | order_too_large).alias("is_anomalous")
    )


def drop_anomalous_users(orders: DataFrame, q: float = 0.99) -> DataFrame:
    """Drop all orders of buyers flagged by ``flag_anomalous_buyers``; expects one row per order."""
    orders = materialize(orders)
    anomalous_buyers = flag_anomalous_buyers(orders, q).filter("is_anomalous")
    return filter_by_membership(orders, anomalous_buyers, ["user_id"], keep=False)
