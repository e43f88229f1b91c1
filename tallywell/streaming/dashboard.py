"""News dashboard tables, updated incrementally from streams or batches of card events.

For the daily counts, an event is on time if it was received between zero and ``lateness_hours``
hours after its event time. This is evaluated per row, so results do not depend on how the stream
is split into files and runs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, hour_start, period_start
from tallywell.sources.catalog import SCHEMAS, stream_table
from tallywell.sources.results import WriteMode, read_result, save_result
from tallywell.streaming.distinct_counts import DistinctCountTable
from tallywell.streaming.runs import drain

LATENESS_HOURS = 72

_DAILY_COUNTS = DistinctCountTable(
    keys="event_date date, topic string, age_segment string, event_type string",
    period="event_date",
    counts={"interactions": "event_id"},
)

_HOURLY_READERS = DistinctCountTable(
    keys="event_date date, hour_start timestamp_ntz, topic string",
    period="event_date",
    counts={"readers": "reader_id"},
)

_WEEKLY_TOPICS = DistinctCountTable(
    keys="week_start date, topic string",
    period="week_start",
    counts={"interactions": "event_id", "readers": "reader_id", "cards": "card_id"},
)


def _rejection_reason(lateness_hours: int) -> Column:
    """Return the reason an event is rejected, or null if it is on time."""
    delay = F.col("received_at") - F.col("ts")
    is_early = delay < timedelta(0)
    is_late = delay > timedelta(hours=lateness_hours)
    return F.when(is_early, "clock_ahead").when(is_late, "too_late")


def refresh_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    lateness_hours: int = LATENESS_HOURS,
    files_per_batch: int | None = None,
) -> None:
    """Count on-time events from new files in ``input_dir`` and store rejected events separately."""
    daily_dir = f"{output_dir}/daily"

    def merge_batch(events: DataFrame) -> None:
        validated = events.withColumn("reason", _rejection_reason(lateness_hours))
        on_time = validated.filter(F.col("reason").isNull())
        _DAILY_COUNTS.merge(on_time.withColumn("event_date", date_of("ts")), daily_dir)
        rejected = validated.filter(F.col("reason").isNotNull()).distinct()
        save_result(rejected, f"{daily_dir}/set_aside", mode=WriteMode.APPEND)

    drain(
        stream_table(spark, input_dir, "card_events", files_per_batch),
        merge_batch,
        daily_dir,
    )


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return on-time interaction counts per date, topic, age segment and event type.

    The latest day is included.
    """
    return _DAILY_COUNTS.read(spark, f"{output_dir}/daily")


def read_rejected_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deduplicated events that were not on time, with the rejection ``reason``."""
    schema = f"{SCHEMAS['card_events']}, reason string"
    return read_result(spark, f"{output_dir}/daily/set_aside", schema).distinct()


def refresh_hourly_readers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    """Update the exact hourly reader counts per topic from new events in ``input_dir``.

    Events are counted by event time (``ts``), regardless of lateness or file order. Only the date
    partitions affected by a batch are rewritten.
    """
    hourly_dir = f"{output_dir}/hourly"

    def merge_batch(events: DataFrame) -> None:
        time_columns = {"event_date": date_of("ts"), "hour_start": hour_start("ts")}
        _HOURLY_READERS.merge(events.withColumns(time_columns), hourly_dir)

    drain(
        stream_table(spark, input_dir, "card_events", files_per_batch),
        merge_batch,
        hourly_dir,
    )


def read_hourly_readers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return distinct reader counts per topic and hour, including the latest hour."""
    return _HOURLY_READERS.read(spark, f"{output_dir}/hourly").drop("event_date")


def merge_weekly_delivery(card_events: DataFrame, output_dir: str) -> None:
    """Merge one batch into the weekly table. Late events update the weeks they occurred in."""
    events_with_week = card_events.withColumn("week_start", period_start("ts", "week"))
    _WEEKLY_TOPICS.merge(events_with_week, f"{output_dir}/weekly")


def read_weekly_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return distinct interaction, reader and card counts per week and topic across all batches."""
    return _WEEKLY_TOPICS.read(spark, f"{output_dir}/weekly")
