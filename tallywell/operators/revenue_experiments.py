"""Evaluate A/B tests on order and revenue metrics.

``participants`` comes from ``get_clean_participants`` and ``orders`` from ``participant_orders``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of
from tallywell.functions.numeric import (
    as_double,
    lift,
    sum_money,
    safe_divide,
    sample_variance,
    total,
)
from tallywell.operators.acquisition import deduplicate_orders
from tallywell.operators.horizons import join_within_horizon
from tallywell.operators.joins import find_hot_keys, salted_join, with_scalars
from tallywell.operators.outliers import flag_anomalous_buyers
from tallywell.operators.reshape import ensure_groups, stack_measures
from tallywell.operators.series import densify, with_running_totals
from tallywell.operators.significance import ALPHA, mann_whitney
from tallywell.workspace import materialize

DATASETS = ("raw", "clean")
METRICS = ("order_value", "orders_per_visitor")


def participant_orders(purchases: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per order that a participant placed on or after their enrolment date."""
    hot_keys = find_hot_keys(purchases, ["user_id"])
    return join_within_horizon(
        deduplicate_orders(purchases), participants, hot=hot_keys
    )


def _with_order_counts(participants: DataFrame, buyers: DataFrame) -> DataFrame:
    return participants.join(buyers, "user_id", "left").fillna(0, ["orders"])


def orders_per_visitor(orders: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute each arm's mean and standard deviation of orders per participant.

    Non-buyers count as 0 orders.
    """
    buyers = orders.groupBy("user_id").agg(F.count("*").alias("orders"))
    return (
        _with_order_counts(participants, buyers)
        .groupBy("test_name", "arm")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
            F.sum("orders").alias("orders"),
            F.avg("orders").alias("orders_per_visitor"),
            F.sqrt(sample_variance("orders")).alias("orders_stddev"),
        )
    )


def cumulative_metrics(
    orders: DataFrame, participants: DataFrame, arms: Sequence[str]
) -> DataFrame:
    """Compute cumulative visitors, buyers, orders, revenue and average order value per arm and day.

    Every arm has a row for each date from the test's first order to its last.
    """
    first_order_date = F.min("dt").over(Window.partitionBy("user_id"))
    daily_user_orders = (
        orders.groupBy("user_id", "arm", date_of("ts").alias("dt"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn("buyers", (F.col("dt") == first_order_date).cast("int"))
    )
    enrolments = participants.select(
        "arm", F.col("enrolled_on").alias("dt"), F.lit(1).alias("visitors")
    )
    count_cols = ("visitors", "buyers", "orders")
    sum_exprs = [
        *(total(name).alias(name) for name in count_cols),
        sum_money("revenue").alias("revenue"),
    ]
    increments = daily_user_orders.unionByName(enrolments, allowMissingColumns=True)
    daily = materialize(
        increments.filter(F.col("arm").isin(*arms)).groupBy("arm", "dt").agg(*sum_exprs)
    )

    arm_dates = daily.select(F.explode(F.lit(list(arms))).alias("arm"), "dt")
    grid = (
        daily.unionByName(arm_dates, allowMissingColumns=True)
        .groupBy("arm", "dt")
        .agg(*sum_exprs)
    )
    total_cols = {name: name for name in (*count_cols, "revenue")}
    cumulative = with_running_totals(
        densify(grid, "dt", ["arm"]), total_cols, "dt", ["arm"]
    )
    date_range = daily.filter(F.col("orders") > 0).agg(
        F.min("dt").alias("from"), F.max("dt").alias("to")
    )
    return (
        with_scalars(cumulative, date_range)
        .filter(F.col("dt").between(F.col("from"), F.col("to")))
        .select(
            *cumulative.columns, safe_divide("revenue", "orders").alias("avg_order")
        )
    )


def relative_lift(
    cumulative: DataFrame,
    arm_a: str,
    arm_b: str,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return both arms' values and the lift of ``arm_b`` over ``arm_a`` per ``metric`` and date.

    ``cumulative`` is the output of ``cumulative_metrics``.
    """
    metrics = metrics or {
        "revenue": F.col("revenue"),
        "avg_order": F.col("avg_order"),
        "orders_per_visitor": safe_divide("orders", "visitors"),
    }
    pivoted = (
        stack_measures(cumulative, ["arm", "dt"], metrics, "metric")
        .groupBy("metric", "dt")
        .agg(
            F.max(F.when(F.col("arm") == arm_a, F.col("value"))).alias("value_a"),
            F.max(F.when(F.col("arm") == arm_b, F.col("value"))).alias("value_b"),
        )
    )
    return pivoted.withColumn("lift", lift("value_b", "value_a"))


def compare_raw_and_clean(
    orders: DataFrame,
    participants: DataFrame,
    arm_a: str,
    arm_b: str,
    q: float = 0.99,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Mann-Whitney U tests and compute the lift for order value and orders per visitor.

    Each ``metric`` is tested on the ``raw`` dataset and on a ``clean`` one, which excludes buyers
    flagged by ``flag_anomalous_buyers`` at the ``q`` quantile. ``orders`` is scanned several times.
    """
    buyers = flag_anomalous_buyers(orders, q)
    dataset = F.explode(
        F.when(F.col("is_anomalous"), F.lit(["raw"])).otherwise(F.lit(list(DATASETS)))
    )

    def select_observations(df: DataFrame, metric: str, value_col: str) -> DataFrame:
        metric_columns = [
            F.lit(metric).alias("metric"),
            F.col(value_col).alias("value"),
        ]
        return df.select(dataset.alias("dataset"), "arm", *metric_columns)

    per_order = salted_join(orders, buyers.filter("is_anomalous"), ["user_id"], "left")
    per_visitor = _with_order_counts(participants, buyers)
    samples = ensure_groups(
        select_observations(per_order, "order_value", "revenue").unionByName(
            select_observations(per_visitor, "orders_per_visitor", "orders")
        ),
        (
            {"dataset": name, "metric": metric}
            for name in DATASETS
            for metric in METRICS
        ),
    )
    test_results = mann_whitney(
        samples, "value", "arm", arm_a, arm_b, ["dataset", "metric"], alpha
    )
    mean_lift = lift("mean_b", "mean_a").alias("lift")
    return test_results.select(
        "dataset", "metric", "n_a", "n_b", mean_lift, "u", "p_value", "reject"
    )


def add_ab_decision(
    test_results: DataFrame, primary_metric: str = "orders_per_visitor"
) -> DataFrame:
    """Add a ``decision`` to ``compare_raw_and_clean`` output, using the primary metric on clean data.

    The decision is ``a_wins``, ``b_wins`` or ``inconclusive``. It assumes the test duration was
    fixed in advance: stopping on the first significant day greatly inflates the false positive rate.
    """
    is_decisive = (
        (F.col("dataset") == "clean")
        & (F.col("metric") == primary_metric)
        & F.col("reject")
    )
    b_is_greater = F.col("u") < as_double("n_a") * F.col("n_b") / 2
    winner = F.when(is_decisive, F.when(b_is_greater, "b_wins").otherwise("a_wins"))
    decision = F.coalesce(
        F.max(winner).over(Window.partitionBy()), F.lit("inconclusive")
    )
    return test_results.withColumn("decision", decision).drop("reject")
