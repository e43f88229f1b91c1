"""Funnels per experiment arm, updated incrementally from a stream of app events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators.enrolment import get_clean_participants
from tallywell.operators.funnels import funnel_by_arm, is_funnel_event
from tallywell.sources.catalog import stream_table
from tallywell.sources.results import read_result, save_result
from tallywell.streaming.runs import drain
from tallywell.streaming.state import DeltaState

_LATEST_STEP_STATE = DeltaState(
    schema="user_id bigint, event_type string, ts timestamp_ntz",
    combine=lambda events: events.groupBy("user_id", "event_type").agg(
        F.max("ts").alias("ts")
    ),
)
_FUNNEL_COLUMNS = ("test_name", "arm", "step", "event_type", "participants", "users")


def refresh_funnels(
    spark: SparkSession,
    input_dir: str,
    enrolments: DataFrame,
    steps: Sequence[str],
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Process new log files in ``input_dir``, in any order, and recompute the stored funnels.

    A user has completed a step since enrolment if and only if their latest event for it falls in
    that period. The state therefore holds only the latest timestamp per user and step, which stays
    valid if enrolments change. Other event types are dropped, so a funnel with different ``steps``
    needs its own ``output_dir``. Each batch writes state only for its own users; the funnels are
    computed once, at the end of the run.
    """
    state_path = f"{output_dir}/last_steps"
    stream = (
        stream_table(spark, input_dir, "app_log", files_per_batch)
        .filter(is_funnel_event(steps))
        .select("user_id", "event_type", "ts")
    )
    drain(
        stream, lambda events: _LATEST_STEP_STATE.merge(events, state_path), output_dir
    )
    latest_steps = _LATEST_STEP_STATE.fragments(spark, state_path)
    funnels = funnel_by_arm(latest_steps, get_clean_participants(enrolments), steps)
    save_result(funnels.select(*_FUNNEL_COLUMNS), f"{output_dir}/funnels")


def read_funnels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the participant count per test and arm, and how many have reached each step."""
    return read_result(spark, f"{output_dir}/funnels")
