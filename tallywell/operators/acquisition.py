"""User acquisition metrics: first-touch attribution, ad spend and acquisition cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, days_between, period_start
from tallywell.functions.numeric import sum_money, safe_divide, total
from tallywell.operators.cleaning import drop_duplicate_rows
from tallywell.operators.joins import find_hot_keys, salted_join
from tallywell.operators.reshape import stack_periods
from tallywell.operators.summaries import share_of_total

FIRST_TOUCH_ATTRIBUTES = ("channel", "device", "country")


def touch_struct(attributes: Sequence[str] = FIRST_TOUCH_ATTRIBUTES) -> Column:
    """Build a visit struct that sorts by timestamp, then ID, so its minimum is the first visit."""
    return F.struct("ts", "visit_id", *attributes)


def get_first_visits(
    visits: DataFrame, attributes: Sequence[str] = FIRST_TOUCH_ATTRIBUTES
) -> DataFrame:
    """Return one row per user with the timestamp (``first_ts``) and attributes of their first visit."""
    first_visits = (
        visits.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(touch_struct(attributes)).alias("first"))
    )
    return first_visits.select(
        "user_id",
        F.col("first.ts").alias("first_ts"),
        *(f"first.{name}" for name in attributes),
    )


def build_user_profiles(
    visits: DataFrame,
    purchases: DataFrame,
    attributes: Sequence[str] = FIRST_TOUCH_ATTRIBUTES,
) -> DataFrame:
    """Return ``get_first_visits`` with an ``is_payer`` flag for users with at least one purchase."""
    payers = purchases.select("user_id").distinct().withColumn("is_payer", F.lit(True))
    profiles = get_first_visits(visits, attributes).join(payers, "user_id", "left")
    return profiles.withColumn("is_payer", F.col("is_payer").isNotNull())


def deduplicate_orders(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per ``order_id``."""
    return drop_duplicate_rows(purchases, "order_id", ["user_id", "ts", "revenue"])


def attribute_orders(
    purchases: DataFrame, profiles: DataFrame, how: str = "left"
) -> DataFrame:
    """Join deduplicated orders to user profiles and add ``age_days`` since the user's first visit."""
    hot_keys = find_hot_keys(purchases, ["user_id"])
    orders = salted_join(
        deduplicate_orders(purchases), profiles, ["user_id"], how, hot_keys
    )
    age_days = days_between("first_ts", "ts").alias("age_days")
    return orders.select("order_id", *orders.drop("order_id").columns, age_days)


def _count_payers(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = profiles.groupBy(*by).agg(
        F.count("*").alias("users"), F.count_if("is_payer").alias("payers")
    )
    return counts.withColumn("payer_share", safe_divide("payers", "users"))


def device_breakdown(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count users and payers per device, with each device's share of the users in its group."""
    user_share = share_of_total("users", by).alias("user_share")
    counts = _count_payers(profiles, [*by, "device"])
    return counts.select(*by, "device", "users", user_share, "payers", "payer_share")


def rank_channels_by_payers(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count users and payers per channel and rank channels by payer count within each group."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("payers"))
    counts = _count_payers(profiles, [*by, "channel"])
    return counts.withColumn("payer_rank", F.rank().over(rank_window))


def daily_spend(costs: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Deduplicate billing lines and sum ``spend`` per group and ``dt``, including credits."""
    line_items = drop_duplicate_rows(costs, "line_id", [*by, "dt", "cost"])
    return line_items.groupBy(*by, "dt").agg(sum_money("cost").alias("spend"))


def summarize_ad_spend(spend: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll up ``daily_spend`` by channel and period, with each channel's share of the period total."""
    period_keys = ["grain", "period_start"]
    totals = (
        stack_periods(spend, ["channel", "spend"], "dt", grains)
        .groupBy(*period_keys, "channel")
        .agg(sum_money("spend").alias("spend"))
    )
    return totals.withColumn("share", share_of_total("spend", period_keys))


def cac(profiles: DataFrame, spend: DataFrame, grain: str = "month") -> DataFrame:
    """Compute customer acquisition cost per period and channel from ``daily_spend`` output.

    Spend on days when a channel acquired no users is reported as unallocated and excluded from ``cac``.
    """
    daily_new_users = profiles.groupBy(
        date_of("first_ts").alias("dt"), "channel"
    ).count()
    has_new_users = F.col("count").isNotNull()
    period_totals = (
        daily_new_users.join(spend, ["dt", "channel"], "full")
        .groupBy(period_start("dt", grain).alias("period_start"), "channel")
        .agg(
            total("count").alias("new_users"),
            sum_money(F.when(has_new_users, F.col("spend"))).alias("allocated_spend"),
            sum_money(F.when(~has_new_users, F.col("spend"))).alias(
                "unallocated_spend"
            ),
        )
    )
    return period_totals.withColumn("cac", safe_divide("allocated_spend", "new_users"))
