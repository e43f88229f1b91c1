"""Daily active users per device, updated incrementally from a stream of visits."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.dates import date_of, period_start
from tallywell.sources.catalog import stream_table
from tallywell.streaming.distinct_counts import DistinctCountTable
from tallywell.streaming.runs import drain

_DAILY_ACTIVE_USERS = DistinctCountTable(
    keys="week_start date, visit_date date, device string",
    period="week_start",
    counts={"active_users": "user_id", "visits": "visit_id"},
)


def refresh_active_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None
) -> None:
    """Update the counts from new visit files in ``input_dir``. Files may arrive in any order."""

    def merge_batch(visits: DataFrame) -> None:
        date_columns = {
            "week_start": period_start("ts", "week"),
            "visit_date": date_of("ts"),
        }
        _DAILY_ACTIVE_USERS.merge(visits.withColumns(date_columns), output_dir)

    drain(
        stream_table(spark, input_dir, "visits", files_per_batch),
        merge_batch,
        output_dir,
    )


def read_active_users(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current exact user and visit counts per ``visit_date`` and ``device``."""
    return _DAILY_ACTIVE_USERS.read(spark, output_dir).drop("week_start")
