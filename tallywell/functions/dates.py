"""Calendar arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column

GRAINS = ("day", "week", "month", "quarter", "year")


def date_of(moment: ColumnOrName) -> Column:
    """Return the calendar date of a date or timestamp."""
    return as_column(moment).cast("date")


def period_start(moment: ColumnOrName, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return date_of(moment) if grain == "day" else F.trunc(date_of(moment), grain)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = date_of(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return F.datediff(date_of(end), date_of(start))


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Count the day, week or month boundaries between two dates or timestamps."""
    start_date = period_start(start, grain)
    end_date = period_start(end, grain)
    if grain == "day":
        return F.datediff(end_date, start_date)
    if grain == "week":
        return (F.datediff(end_date, start_date) / 7).cast("int")
    if grain == "month":
        return (
            (F.year(end_date) - F.year(start_date)) * 12
            + F.month(end_date)
            - F.month(start_date)
        )
    raise ValueError(f"ages are counted in days, weeks or months, not by {grain!r}")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference between two timestamps, in seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def iso_weekday(moment: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(moment)) + 1


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the exact number of seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, for buckets of width ``seconds``."""
    return F.floor(epoch_seconds(timestamp) / seconds).cast("bigint")


CALENDAR_PARTS = {
    "date": date_of,
    "year": lambda moment: F.year(date_of(moment)),
    "quarter": lambda moment: F.quarter(date_of(moment)),
    "month": lambda moment: F.month(date_of(moment)),
    "week_start": lambda moment: period_start(moment, "week"),
    "weekday": iso_weekday,
}
