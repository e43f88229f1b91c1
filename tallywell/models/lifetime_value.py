"""Per-user order and revenue forecasts, so that recent cohorts can also be evaluated.

A buyer's expected purchase days come from ``repeat_purchases``. Non-buyers convert at the
historical rate for their age and are then treated as new buyers. Purchase days are converted to
orders and revenue using each user's averages, shrunk towards the averages of all buyers.

The repeat-purchase model does not capture the gradual decay of engagement, so forecasts are
calibrated against actual orders in the last weeks of the training period.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.columns import constant_array
from tallywell.functions.dates import date_of, days_between
from tallywell.functions.numeric import as_double, sum_money, safe_divide, total
from tallywell.models.repeat_purchases import (
    HISTORY_COLUMNS,
    RepeatPurchaseModel,
    fit_repeat_model,
)
from tallywell.operators.acquisition import attribute_orders
from tallywell.operators.summaries import share_of_total
from tallywell.workspace import collect_single_row

# Prior weight, in purchase days or orders, for shrinking a user's averages towards the global ones.
PRIOR_WEIGHT = 5

# Number of orders at which calibration applies half of the observed correction.
_CREDIBLE_ORDERS = 100


def aggregate_daily_purchases(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by user and ``dt``, from each user's first visit onwards."""
    orders = attribute_orders(
        purchases, profiles.select("user_id", "first_ts"), "inner"
    )
    return (
        orders.filter(F.col("ts") >= F.col("first_ts"))
        .groupBy("user_id", date_of("ts").alias("dt"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def build_user_histories(
    profiles: DataFrame, days: DataFrame, as_of: date
) -> DataFrame:
    """Return profiles of users acquired before ``as_of``, with their point-in-time purchase history.

    ``waited`` is the user's age in days at first purchase or, for non-buyers, on the last observed
    day. The ``repeat_purchases`` history columns are null for non-buyers.
    """
    cutoff = F.lit(as_of)
    purchase_stats = (
        days.filter(F.col("dt") < cutoff)
        .groupBy("user_id")
        .agg(
            F.min("dt").alias("_first"),
            (F.count("*") - 1).alias("repeats"),
            F.datediff(F.max("dt"), F.min("dt")).alias("recency"),
            (F.datediff(cutoff, F.min("dt")) - 1).alias("tenure"),
            F.sum("orders").alias("past_orders"),
            sum_money("revenue").alias("past_revenue"),
        )
    )
    users = profiles.filter(date_of("first_ts") < cutoff).join(
        purchase_stats, "user_id", "left"
    )
    days_waited = days_between("first_ts", F.coalesce("_first", F.date_sub(cutoff, 1)))
    histories = users.withColumns({"as_of": cutoff, "waited": days_waited}).drop(
        "_first"
    )
    return histories.fillna(0, ["past_orders", "past_revenue"])


@dataclass(frozen=True)
class ValueModel:
    """Fitted lifetime value parameters and their exclusive training cutoff date.

    ``conversion`` holds, for each age in days, the probability of a first purchase given none so far.
    ``level`` is a calibration factor applied to all predictions.
    """

    trained_before: date
    repeat: RepeatPurchaseModel
    conversion: list[float]
    orders_per_day: float
    order_value: float
    level: float = 1.0

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for storage."""
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))

    @classmethod
    def from_table(cls, model_df: DataFrame, as_of: date) -> "ValueModel":
        """Load a stored model, rejecting one whose training period includes ``as_of`` or later."""
        row = collect_single_row(model_df)
        if row.trained_before > as_of:
            raise ValueError(
                f"a model as of {row.trained_before} knows what follows {as_of}"
            )
        return cls(
            **{**row.asDict(), "repeat": RepeatPurchaseModel(**row.repeat.asDict())}
        )

    def _days_of_non_buyers(self, spark: SparkSession, days: int) -> Column:
        """Return a non-buyer's expected purchase days, first and repeat, given their current age."""
        new_buyers = spark.range(days).withColumns(
            dict.fromkeys(HISTORY_COLUMNS, F.lit(0))
        )
        repeats_by_day = new_buyers.select(
            "id", self.repeat.expected_days(days - 1 - F.col("id"))
        ).collect()
        num_ages = len(self.conversion)
        hazards = np.pad(self.conversion, (0, days))
        survival = np.ones(num_ages)
        expected = 0.0
        for day, repeats in sorted(repeats_by_day):
            conversion_prob = survival * hazards[1 + day : 1 + day + num_ages]
            expected = expected + conversion_prob * (1 + repeats)
            survival = survival - conversion_prob
        return F.zeroifnull(F.get(constant_array(expected), F.col("waited")))

    def forecast(self, histories: DataFrame, days: int) -> DataFrame:
        """Add ``predicted_orders`` and ``predicted_revenue`` for the next ``days``, and ``forecast_ltv``.

        Predictions are never null or negative; order value net of refunds is floored at 0.
        """

        def smoothed_mean(
            user_sum: Column, user_count: Column, prior_mean: float
        ) -> Column:
            return (user_sum + PRIOR_WEIGHT * prior_mean) / (user_count + PRIOR_WEIGHT)

        orders = F.col("past_orders")
        revenue = as_double("past_revenue")
        buyer_days = F.when(orders > 0, self.repeat.expected_days(F.lit(days)))
        purchase_days = buyer_days.otherwise(
            self._days_of_non_buyers(histories.sparkSession, days)
        )
        orders_per_day = smoothed_mean(
            orders, F.zeroifnull(F.col("repeats") + 1), self.orders_per_day
        )
        order_value = F.greatest(
            smoothed_mean(revenue, orders, self.order_value), F.lit(0.0)
        )
        return (
            histories.withColumn(
                "predicted_orders", self.level * purchase_days * orders_per_day
            )
            .withColumn("predicted_revenue", F.col("predicted_orders") * order_value)
            .withColumn("forecast_ltv", revenue + F.col("predicted_revenue"))
        )

    def calibrated(
        self, profiles: DataFrame, days: DataFrame, horizon: int
    ) -> "ValueModel":
        """Return a copy with ``level`` calibrated to orders in the last ``horizon`` training days."""
        start = self.trained_before - timedelta(horizon)
        forecasts = self.forecast(build_user_histories(profiles, days, start), horizon)
        calibration_df = days.filter(
            F.datediff("dt", F.lit(start)).between(0, horizon - 1)
        )
        orders = calibration_df.groupBy("user_id").agg(F.sum("orders").alias("orders"))
        sums = total(F.col("predicted_orders").cast("decimal(38,9)")), total("orders")
        predicted, actual = collect_single_row(
            forecasts.join(orders, "user_id", "left").agg(*sums)
        )
        correction = (actual + _CREDIBLE_ORDERS) / (float(predicted) + _CREDIBLE_ORDERS)
        return replace(self, level=self.level * correction)


def _conversion_by_age(histories: DataFrame) -> list[float]:
    """Build a first-purchase life table. Collects one row per day of age, regardless of user count."""
    counts_by_age = (
        histories.groupBy("waited").agg(F.count("*"), F.count("repeats")).collect()
    )
    age, users, buyers = np.array(counts_by_age, np.int64).reshape(-1, 3).T
    at_risk = np.bincount(age, users, minlength=1)[::-1].cumsum()[::-1]
    return (np.bincount(age, buyers, minlength=1) / at_risk.clip(1)).tolist()


def fit_value_model(histories: DataFrame, as_of: date) -> ValueModel:
    """Fit the model to the ``build_user_histories`` output for ``as_of``, scanning it several times."""
    sums = (total("past_orders"), total(F.col("repeats") + 1), total("past_revenue"))
    orders, purchase_days, revenue = collect_single_row(histories.agg(*sums))
    return ValueModel(
        trained_before=as_of,
        repeat=fit_repeat_model(histories.filter(F.col("past_orders") > 0)),
        conversion=_conversion_by_age(histories),
        orders_per_day=orders / max(purchase_days, 1),
        order_value=float(revenue) / max(orders, 1),
    )


def backtest(
    forecasts: DataFrame, days: DataFrame, horizon: int, cohort_col: str
) -> DataFrame:
    """Return predicted and actual totals and the squared error per ``as_of`` and ``measure``.

    ``cohort_mean_error`` is the error of predicting each user's actual cohort mean, a lower bound
    for any cohort-level forecast. An ``error_ratio`` below 1 therefore beats all such forecasts.
    """
    measures = ("orders", "revenue")
    users = forecasts.select(
        "as_of", "user_id", cohort_col, *(f"predicted_{m}" for m in measures)
    )
    in_horizon = F.datediff("dt", "as_of").between(0, horizon - 1)
    outcomes = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"predicted_{name}").alias("predicted"),
            as_double(total(F.when(in_horizon, F.col(name)))).alias("actual"),
        )
        for name in measures
    )
    cohort_stats = (
        users.join(days, "user_id", "left")
        .groupBy(*users.columns)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("as_of", cohort_col, F.inline("outcomes"))
        .groupBy("as_of", "measure", cohort_col)
        .agg(
            F.count("*").alias("users"),
            F.sum("predicted").alias("predicted"),
            F.sum("actual").alias("actual"),
            F.sum((F.col("predicted") - F.col("actual")) ** 2).alias("squared_error"),
            (F.var_pop("actual") * F.count("*")).alias("cohort_mean_error"),
        )
    )
    sums = (
        F.sum(name).alias(name)
        for name in cohort_stats.drop("as_of", "measure", cohort_col).columns
    )
    errors = cohort_stats.groupBy("as_of", "measure").agg(*sums)
    return errors.withColumn(
        "error_ratio", safe_divide("squared_error", "cohort_mean_error")
    )


def forecast_payback(
    forecasts: DataFrame, spend: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return CAC and realised and forecast LTV and ROI per acquisition ``channel`` and group.

    Each channel's ``daily_spend`` is allocated evenly among the users it acquired that day.
    """
    acquisitions = forecasts.groupBy(
        date_of("first_ts").alias("dt"), "channel", *by
    ).agg(
        F.count("*").alias("users"),
        F.sum("past_revenue").alias("earned"),
        F.sum("forecast_ltv").alias("expected"),
    )
    cost = as_double("spend") * share_of_total("users", ["dt", "channel"])
    group_totals = (
        acquisitions.join(spend, ["dt", "channel"], "left")
        .withColumn("cost", cost)
        .groupBy("channel", *by)
        .agg(
            *(
                total(name).alias(name)
                for name in ("users", "earned", "expected", "cost")
            )
        )
    )
    return group_totals.select(
        "channel",
        *by,
        "users",
        safe_divide("earned", "users").alias("ltv"),
        safe_divide("expected", "users").alias("forecast_ltv"),
        safe_divide("cost", "users").alias("cac"),
        safe_divide("earned", "cost").alias("roi"),
        safe_divide("expected", "cost").alias("forecast_roi"),
    )
