"""Cohort analysis: retention, conversion and unit economics by age since the first visit.

Every curve has one row per group and age, and is a ratio of sums over the same mature users at
all ages. Purchases made before the first visit are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, period_start, periods_between
from tallywell.functions.numeric import (
    round_for_comparison,
    money,
    sum_money,
    safe_divide,
    meets_threshold,
    total,
)
from tallywell.operators.acquisition import attribute_orders
from tallywell.operators.joins import null_safe_join
from tallywell.operators.reshape import stack_labels
from tallywell.operators.series import with_running_totals


@dataclass(frozen=True)
class CohortSpec:
    """Observation window of ``horizon`` days, weeks or months, with the first visit at age 0.

    Only mature users are included: those whose full horizon elapsed before ``as_of``.
    """

    as_of: date
    horizon: int
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.grain not in ("day", "week", "month"):
            raise ValueError("a horizon is at least one day, week or month")

    @property
    def cutoff(self) -> date:
        """The earliest first-visit date for which users are not yet mature."""
        periods = self.horizon - 1
        if self.grain == "day":
            return self.as_of - timedelta(days=periods)
        if self.grain == "week":
            return self.as_of - timedelta(days=self.as_of.weekday(), weeks=periods)
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 - periods, 12)
        return date(year, month + 1, 1)

    def early(self, visits: DataFrame) -> DataFrame:
        """Keep visits before the cutoff; later ones are not needed to profile mature users."""
        return visits.filter(F.col("ts") < self.cutoff)

    def mature(self, profiles: DataFrame) -> DataFrame:
        """Keep the profiles of mature users."""
        return profiles.filter(F.col("first_ts") < self.cutoff)

    def observed(self, events: DataFrame) -> DataFrame:
        """Keep events before ``as_of``; later ones are outside every mature user's horizon."""
        return events.filter(F.col("ts") < self.as_of)

    def aged(self, events: DataFrame) -> DataFrame:
        """Add ``age`` and keep events within the horizon. Requires a ``first_ts`` column."""
        events_with_age = events.withColumn(
            "age", periods_between("first_ts", "ts", self.grain)
        )
        return events_with_age.filter(F.col("age").between(0, self.horizon - 1))


def _count_users(users: DataFrame, by: Sequence[str]) -> DataFrame:
    return users.groupBy(*by).agg(F.count("*").alias("users"))


def _densify_ages(
    groups: DataFrame, per_age: DataFrame, spec: CohortSpec, by: Sequence[str]
) -> DataFrame:
    ages = F.explode(F.sequence(F.lit(0), F.lit(spec.horizon - 1)))
    return null_safe_join(groups.withColumn("age", ages), per_age, [*by, "age"])


def _orders_with_age(
    users: DataFrame, purchases: DataFrame, spec: CohortSpec
) -> DataFrame:
    orders = attribute_orders(spec.observed(purchases), users, "inner")
    return spec.aged(orders.filter(F.col("ts") >= F.col("first_ts")))


def _with_revenue(
    groups: DataFrame,
    users: DataFrame,
    purchases: DataFrame,
    spec: CohortSpec,
    by: Sequence[str],
) -> DataFrame:
    """Expand each group to one row per age and add the ``revenue`` at that age."""
    orders = _orders_with_age(users, purchases, spec)
    revenue = orders.groupBy(*by, "age").agg(F.sum("revenue").alias("revenue"))
    return _densify_ages(groups, revenue, spec, by).withColumn(
        "revenue", money("revenue")
    )


def retention(
    profiles: DataFrame, visits: DataFrame, spec: CohortSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number and share of users who visit at each exact age."""
    users = spec.mature(profiles)
    # Deduplicate to one row per user and period so that heavy users do not skew the join.
    activity = spec.observed(visits).select(
        "user_id", period_start("ts", spec.grain).alias("ts")
    )
    activity_with_age = spec.aged(activity.distinct().join(users, "user_id"))
    per_age = activity_with_age.groupBy(*by, "age").agg(F.count("*").alias("retained"))
    retained = F.zeroifnull("retained")
    return _densify_ages(_count_users(users, by), per_age, spec, by).select(
        *by,
        "age",
        "users",
        retained.alias("retained"),
        safe_divide(retained, "users").alias("retention"),
    )


def with_cohort(profiles: DataFrame, spec: CohortSpec) -> DataFrame:
    """Add ``cohort``, the start of the period of the user's first visit."""
    return profiles.withColumn("cohort", period_start("first_ts", spec.grain))


def cohort_table(profiles: DataFrame, visits: DataFrame, spec: CohortSpec) -> DataFrame:
    """Return each cohort's size and its active user count at each age."""
    curves = retention(with_cohort(profiles, spec), visits, spec, ["cohort"])
    renames = {"users": "cohort_size", "retained": "active_users"}
    return curves.drop("retention").withColumnsRenamed(renames)


def conversion_curve(
    profiles: DataFrame, purchases: DataFrame, spec: CohortSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number and share of users who have made their first purchase by each age."""
    users = spec.mature(profiles)
    per_age = (
        _orders_with_age(users, purchases, spec)
        .groupBy("user_id", *by)
        .agg(F.min("age").alias("age"))
        .groupBy(*by, "age")
        .count()
    )
    curves = _densify_ages(_count_users(users, by), per_age, spec, by).fillna(
        0, ["count"]
    )
    return with_running_totals(curves, {"converted": "count"}, "age", by).select(
        *by,
        "age",
        "users",
        "converted",
        safe_divide("converted", "users").alias("conversion"),
    )


def ltv(
    profiles: DataFrame, purchases: DataFrame, spec: CohortSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute revenue and LTV (cumulative revenue per user, including non-payers) at each age."""
    users = spec.mature(profiles)
    curves = _with_revenue(_count_users(users, by), users, purchases, spec, by)
    return with_running_totals(curves, {"earned": "revenue"}, "age", by).select(
        *by, "age", "users", "revenue", safe_divide("earned", "users").alias("ltv")
    )


def unit_economics(
    profiles: DataFrame,
    purchases: DataFrame,
    spend: DataFrame,
    spec: CohortSpec,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``users``, total acquisition ``cost`` and ``revenue`` at each age.

    A channel's ``daily_spend`` is split equally among the users it acquired that day. Spend with no
    acquired users is excluded; ``cac`` reports it. All three measures are additive across groups,
    so ``roi``, ``payback`` and ``rank_loss_drivers`` can roll up this small table by any column.
    """
    users = spec.mature(profiles)
    spend_keys = ["dt", "channel"]
    acquisitions = users.withColumn("dt", date_of("first_ts")).groupBy(
        *dict.fromkeys([*spend_keys, *by])
    )
    spend_share = F.col("count") / F.sum("count").over(Window.partitionBy(*spend_keys))
    groups = (
        acquisitions.count()
        .withColumn("part", spend_share)
        .join(spend, spend_keys, "left")
        .groupBy(*by)
        .agg(
            total("count").alias("users"),
            total(F.col("spend") * F.col("part")).alias("cost"),
        )
    )
    return _with_revenue(groups, users, purchases, spec, by)


def _round_cost_residual(cost: Column) -> Column:
    """Round a summed cost to exactly 0 when charges and credits cancel up to floating-point error."""
    return F.when(round_for_comparison(cost) == 0, 0.0).otherwise(cost)


def roi(economics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute LTV, CAC and ROI (LTV / CAC) by age from ``unit_economics``. Break-even ROI is 1."""
    curves = economics.groupBy(*by, "age").agg(
        F.sum("users").alias("users"),
        _round_cost_residual(F.sum("cost")).alias("cost"),
        sum_money("revenue").alias("revenue"),
    )
    return with_running_totals(curves, {"earned": "revenue"}, "age", by).select(
        *by,
        "age",
        "users",
        safe_divide("earned", "users").alias("ltv"),
        safe_divide("cost", "users").alias("cac"),
        safe_divide("earned", "cost").alias("roi"),
    )


def unit_economics_by_segment(economics: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Unpivot the ``dims`` of ``unit_economics`` into ``dimension`` and ``segment`` columns."""
    passthrough_cols = ["age", "users", "cost", "revenue"]
    return stack_labels(economics, passthrough_cols, dims, "dimension", "segment")


def payback(
    roi_curves: DataFrame, by: Sequence[str] = (), also: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ROI at the horizon and its first break-even age, if any.

    ``also`` lists additional columns of ``roi_curves`` to report at the horizon.
    """
    return roi_curves.groupBy(*by).agg(
        F.max("users").alias("users"),
        *(F.max_by(name, "age").alias(name) for name in also),
        F.max_by("roi", "age").alias("final_roi"),
        F.min(F.when(meets_threshold("roi", 1), F.col("age"))).alias("payback_age"),
    )


def rank_loss_drivers(economics: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rank each dimension's segments by profit at the horizon, lowest first.

    ``ltv_index`` and ``cac_index`` compare a segment's revenue and cost per user with the overall
    averages, which shows whether a loss comes from low revenue or high acquisition cost.
    """
    is_age_zero = F.col("age") == 0
    segments = (
        unit_economics_by_segment(economics, dims)
        .groupBy("dimension", "segment")
        .agg(
            F.sum(F.when(is_age_zero, F.col("users"))).alias("users"),
            _round_cost_residual(F.sum(F.when(is_age_zero, F.col("cost")))).alias(
                "cost"
            ),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("profit", F.col("revenue") - F.col("cost"))
    )
    dimension_window = Window.partitionBy("dimension")
    total_users = F.sum("users").over(dimension_window)
    overall_ltv = safe_divide(F.sum("revenue").over(dimension_window), total_users)
    overall_cac = safe_divide(
        _round_cost_residual(F.sum("cost").over(dimension_window)), total_users
    )
    return segments.select(
        "dimension",
        "segment",
        "users",
        "profit",
        safe_divide(safe_divide("revenue", "users"), overall_ltv).alias("ltv_index"),
        safe_divide(safe_divide("cost", "users"), overall_cac).alias("cac_index"),
        F.rank()
        .over(dimension_window.orderBy(F.round("profit", 2)))
        .alias("loss_rank"),
    )
