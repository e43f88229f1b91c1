"""Events within a per-user time horizon that starts at an anchor date, such as the enrolment date.

``anchors`` has one row per ``user_id``. A horizon of ``days`` days includes the anchor date;
None makes it open-ended.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, days_between
from tallywell.operators.joins import HotKeys, salted_join
from tallywell.workspace import collect_single_row


def _is_within_horizon(age_days: Column, days: int | None) -> Column:
    return age_days >= 0 if days is None else age_days.between(0, days - 1)


def filter_to_horizon_bounds(
    events: DataFrame,
    anchors: DataFrame,
    days: int | None,
    anchor_col: str = "enrolled_on",
) -> DataFrame:
    """Filter events to the range from the start of the earliest horizon to the end of the latest.

    The bounds are collected eagerly and pushed down to the scan as literals, so a short experiment
    does not read years of events. Here ``anchors`` may have any number of rows per user.
    """
    min_day, max_day = collect_single_row(
        anchors.agg(F.unix_date(F.min(anchor_col)), F.unix_date(F.max(anchor_col)))
    )
    if min_day is None:
        return events.filter(F.lit(False))
    filtered = events.filter(F.col("ts") >= F.date_from_unix_date(F.lit(min_day)))
    if days is None:
        return filtered
    return filtered.filter(F.col("ts") < F.date_from_unix_date(F.lit(max_day + days)))


def join_within_horizon(
    events: DataFrame,
    anchors: DataFrame,
    days: int | None = None,
    anchor_col: str = "enrolled_on",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join events to ``anchors``, add ``age_days`` and keep those within the user's horizon."""
    joined = salted_join(events, anchors, ["user_id"], hot=hot)
    with_age = joined.withColumn("age_days", days_between(anchor_col, "ts"))
    return with_age.filter(_is_within_horizon(F.col("age_days"), days))


def flag_actions_within_horizon(
    anchors: DataFrame,
    events: DataFrame,
    actions: Mapping[str, Column],
    days: int | None = None,
    anchor_col: str = "enrolled_on",
) -> DataFrame:
    """Add a flag per action for whether the user has a matching event within their horizon.

    Events are bucketed into tumbling windows as long as the horizon. A horizon covers the end of
    one bucket and the start of the next, so only an action's first and last date per bucket are
    needed. Pre-aggregating to those dates prevents very active users from skewing the join.
    """
    event_date = date_of("ts")
    bucket_keys = [] if days is None else [F.floor(F.unix_date(event_date) / days)]
    action_dates = events.groupBy("user_id", *bucket_keys).agg(
        *(
            F.min(F.when(cond, event_date)).alias(f"_first_{name}")
            for name, cond in actions.items()
        ),
        *(
            F.max(F.when(cond, event_date)).alias(f"_last_{name}")
            for name, cond in actions.items()
        ),
    )

    def has_action(name: str) -> Column:
        last_in_horizon = _is_within_horizon(
            F.datediff(f"_last_{name}", anchor_col), days
        )
        if days is None:
            return last_in_horizon
        return last_in_horizon | _is_within_horizon(
            F.datediff(f"_first_{name}", anchor_col), days
        )

    return (
        anchors.join(action_dates, "user_id", "left")
        .groupBy(*anchors.columns)
        .agg(*((F.count_if(has_action(name)) > 0).alias(name) for name in actions))
    )
