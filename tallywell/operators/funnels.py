"""Sales funnels over an event log with ``user_id``, ``ts`` and ``event_type``.

A funnel has one row per group and ``step``, numbered from 1. ``users`` counts the users who reached
the step and ``entered`` those who reached the previous one; all ``participants`` enter step 1.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.dates import seconds_between
from tallywell.functions.numeric import as_double, safe_divide
from tallywell.operators.distinct import (
    count_distinct_from_bitmaps,
    count_bits,
    build_id_bitmaps,
)
from tallywell.operators.horizons import flag_actions_within_horizon
from tallywell.operators.joins import find_hot_keys, salt_join_inputs, with_scalars
from tallywell.operators.reshape import to_aliased_columns, ensure_groups
from tallywell.workspace import materialize


def event_frequency(
    events: DataFrame, by: Sequence[str] = ("event_type",)
) -> DataFrame:
    """Count distinct events and users per group, with the group's share of all users in the log."""
    bitmaps = materialize(
        build_id_bitmaps(events, by, {"events": "event_id", "users": "user_id"})
    )
    counts = count_bits(bitmaps, by, ["events", "users"])
    total_users = count_distinct_from_bitmaps(bitmaps, [], ["users"]).toDF("all_users")
    user_share = safe_divide("users", "all_users").alias("user_share")
    return with_scalars(counts, total_users).select(*counts.columns, user_share)


def is_funnel_event(steps: Sequence[str]) -> Column:
    """Return whether an event has a non-null ``user_id`` and matches one of the funnel steps."""
    return F.col("user_id").isNotNull() & F.col("event_type").isin(*steps)


def _step_flags(steps: Sequence[str]) -> dict[str, Column]:
    return {
        f"did_{index}": F.col("event_type") == step for index, step in enumerate(steps)
    }


def _aggregate_funnel(
    users: DataFrame,
    steps: Sequence[str],
    by: Sequence[str],
    reached: Sequence[Column],
    **step_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate user rows into a funnel; ``reached[k]`` is true if the first k steps are complete.

    Each extra keyword argument adds an output column, given as one aggregate expression per step.
    """
    aggregated = users.groupBy(*by).agg(
        F.array(*map(F.count_if, reached)).alias("counts"),
        *(F.array(*aggs).alias(name) for name, aggs in step_aggs.items()),
    )
    counts, index = F.col("counts"), F.col("index")
    step_rows = aggregated.select(
        "*", F.posexplode(F.lit(list(steps))).alias("index", "event_type")
    )
    entered = counts[index]
    converted = counts[index + 1]
    return step_rows.select(
        *by,
        (index + 1).alias("step"),
        "event_type",
        counts[0].alias("participants"),
        entered.alias("entered"),
        converted.alias("users"),
        F.when(index > 0, safe_divide(converted, entered)).alias("from_previous"),
        safe_divide(converted, counts[1]).alias("from_first"),
        *(F.col(name)[index].alias(name) for name in step_aggs),
    )


def _funnel_from_flags(
    users: DataFrame, steps: Sequence[str], by: Sequence[str]
) -> DataFrame:
    flags = [F.col(f"did_{index}") for index in range(len(steps))]
    return _aggregate_funnel(
        users, steps, by, [flags[0].isNotNull(), *accumulate(flags, and_)]
    )


def funnel(
    events: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the users per group who completed each step and all earlier steps, in any order."""
    # Non-funnel events only keep their group in the output, so collapse them into one null user.
    user_key = F.when(is_funnel_event(steps), F.col("user_id"))
    flags = {name: F.bool_or(flag) for name, flag in _step_flags(steps).items()}
    users = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy(*by, user_key)
        .agg(*to_aliased_columns(flags))
    )
    return _funnel_from_flags(users, steps, by).drop("participants", "entered")


def ordered_funnel(
    events: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a funnel where each step is reached by its first event strictly after the prior step.

    ``mean_seconds`` is the mean time from the prior step. Each step is one join and one ``min``, so
    a user's events are never collected or sorted in a single task. The log is scanned only once.
    """
    user_key = F.struct("user_id", *by) if by else F.col("user_id")
    funnel_events = events.filter(is_funnel_event(steps)).select(
        user_key.alias("walker"), "event_type", "ts"
    )
    funnel_events = materialize(funnel_events)
    hot_keys = find_hot_keys(funnel_events, ["walker"])
    ts_cols = [f"reached_{index}" for index in range(len(steps))]

    def get_step_events(step: str) -> DataFrame:
        return funnel_events.filter(F.col("event_type") == step).drop("event_type")

    progress = (
        get_step_events(steps[0]).groupBy("walker").agg(F.min("ts").alias(ts_cols[0]))
    )
    for step, (prev_col, step_col) in zip(steps[1:], pairwise(ts_cols)):
        candidates, users, join_keys = salt_join_inputs(
            get_step_events(step), progress, ["walker"], hot_keys
        )
        reached_at = F.min(F.when(F.col("ts") > F.col(prev_col), F.col("ts"))).alias(
            step_col
        )
        joined = users.join(candidates, join_keys, "left")
        progress = joined.groupBy(*progress.columns).agg(reached_at)

    mean_durations = [
        F.avg(as_double(seconds_between(*pair))) for pair in pairwise(ts_cols)
    ]
    return _aggregate_funnel(
        progress.select(*(F.col("walker")[key].alias(key) for key in by), *ts_cols),
        steps,
        by,
        reached=[F.lit(True), *(F.col(ts_col).isNotNull() for ts_col in ts_cols)],
        mean_seconds=[as_double(F.lit(None)), *mean_durations],
    ).drop("participants", "entered")


def funnel_by_arm(
    events: DataFrame,
    participants: DataFrame,
    steps: Sequence[str],
    days: int | None = None,
    expected_arms: Sequence[Mapping[str, str]] = (),
) -> DataFrame:
    """Build an unordered funnel per ``test_name`` and ``arm``, over all of the arm's participants.

    Events count from the enrolment date, for ``days`` days if given. Arms in ``expected_arms`` are
    reported even if they have no participants.
    """
    arm_keys = ["test_name", "arm"]
    funnel_events = events.filter(is_funnel_event(steps))
    users = flag_actions_within_horizon(
        participants, funnel_events, _step_flags(steps), days
    )
    return _funnel_from_flags(
        ensure_groups(users, expected_arms) if expected_arms else users, steps, arm_keys
    )


def funnel_bottleneck(
    arm_funnel: DataFrame, by: Sequence[str] = ("test_name", "arm")
) -> DataFrame:
    """Return each group's lowest-converting step and its drop-off; ties go to the earliest step."""
    step_stats = F.struct(
        safe_divide("users", "entered").alias("conversion"),
        "step",
        "event_type",
        "entered",
        (F.col("entered") - F.col("users")).alias("lost"),
    )
    bottlenecks = (
        arm_funnel.filter(F.col("entered") > 0)
        .groupBy(*by)
        .agg(F.min(step_stats).alias("worst"))
    )
    columns = ("step", "event_type", "entered", "lost", "conversion")
    return bottlenecks.select(*by, *(f"worst.{name}" for name in columns))
