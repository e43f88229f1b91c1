"""Session and path analysis over deduplicated events: ``event_id``, ``user_id``, ``ts``, ``event_type``.

Each user's events are ordered by ``ts``, then ``event_id``.
"""

from collections.abc import Sequence
from itertools import accumulate as running
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import epoch_seconds, seconds_between, time_slot
from tallywell.operators.distinct import count_distinct_ids
from tallywell.operators.joins import null_safe_join
from tallywell.operators.ordering import with_running_stats
from tallywell.operators.quantiles import MEDIAN, summarize
from tallywell.operators.summaries import share_of_total
from tallywell.workspace import materialize


def sessionize(events: DataFrame, steps: Sequence[str], idle_minutes: int) -> DataFrame:
    """Return one row per session. A session ends after more than ``idle_minutes`` of inactivity.

    ``funnel_depth`` is the number of leading ``steps`` completed in the session, in any order.
    Events are pre-aggregated into time slots of ``idle_minutes``, which is safe because a slot
    cannot contain a longer gap. This limits even the most active user to one row per slot.
    """
    idle_seconds = 60 * idle_minutes
    event = F.struct("ts", "event_id", "event_type")
    step_flags = {
        f"did_{index}": F.col("event_type").eqNullSafe(step)
        for index, step in enumerate(steps)
    }
    slots = events.groupBy("user_id", time_slot("ts", idle_seconds).alias("slot")).agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count("*").alias("events"),
        *(F.bool_or(flag).alias(name) for name, flag in step_flags.items()),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = seconds_between(F.lag("last.ts").over(user_window), "first.ts")
    flagged_slots = slots.withColumn(
        "opens", F.coalesce(gap_seconds > idle_seconds, F.lit(True))
    )
    steps_reached = running(map(F.bool_or, step_flags), and_)
    return (
        flagged_slots.withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first.ts").alias("started_at"),
            F.max("last.ts").alias("ended_at"),
            F.sum("events").alias("events"),
            F.min("first")["event_type"].alias("entry_event"),
            F.max("last")["event_type"].alias("exit_event"),
            sum((flag.cast("int") for flag in steps_reached), F.lit(0)).alias(
                "funnel_depth"
            ),
        )
    )


def transitions(
    events: DataFrame, idle_minutes: int, max_rows: int | None = None
) -> DataFrame:
    """Aggregate transitions between event types, with distinct users and median time to the next event.

    A null ``next_event`` marks a drop-off: no event followed within ``idle_minutes``. ``max_rows``
    is an optional upper bound on the event count; it saves a shuffle and never affects the result.
    """
    reversed_events = events.select(
        "user_id",
        "event_type",
        (-epoch_seconds("ts")).alias("age"),
        F.bitwise_not("event_id").alias("tie"),
    )
    with_next_event = with_running_stats(
        reversed_events,
        ["user_id"],
        ["age", "tie"],
        [],
        ["age", "event_type"],
        most_rows=max_rows,
    )
    gap_seconds = F.col("age") - F.col("age_previous")
    within_timeout = gap_seconds <= 60 * idle_minutes
    event_pairs = materialize(
        with_next_event.select(
            "user_id",
            "event_type",
            F.when(within_timeout, F.col("event_type_previous")).alias("next_event"),
            F.when(within_timeout, gap_seconds.cast("double")).alias("seconds"),
        )
    )
    keys = ["event_type", "next_event"]
    gap_stats = summarize(event_pairs, "seconds", keys, MEDIAN)
    return null_safe_join(
        gap_stats, count_distinct_ids(event_pairs, keys, {"users": "user_id"}), keys
    ).select(
        *keys,
        F.col("rows").alias("transitions"),
        "users",
        share_of_total("rows", ["event_type"]).alias("share"),
        F.col("median").alias("median_seconds"),
    )
