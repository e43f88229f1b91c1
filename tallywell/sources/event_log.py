"""Parse raw event logs into typed DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.properties import parse_json_object, cast_property
from tallywell.sources.catalog import SCHEMAS


def with_properties(events: DataFrame, property_types: Mapping[str, str]) -> DataFrame:
    """Replace the ``props`` JSON string with a typed column for each selected top-level key."""
    parsed = events.withColumn("props", parse_json_object("props", property_types))
    columns = {
        key: cast_property(F.col("props")[key], dtype)
        for key, dtype in property_types.items()
    }
    return parsed.withColumns(columns).drop("props")


def scan_event_log(
    spark: SparkSession,
    paths: str | Sequence[str],
    property_types: Mapping[str, str] | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Read app logs (JSON Lines by default), extracting the keys in ``property_types`` as columns.

    A record that does not match the schema, or is missing ``event_id``, ``ts`` or ``received_at``,
    produces a row that is null except for ``unreadable_line``, which holds the record's content.
    """
    raw_events = (
        spark.read.format(file_format)
        .schema(f"{SCHEMAS['app_log']}, unreadable_line string")
        .options(encoding="UTF-8", columnNameOfCorruptRecord="unreadable_line")
        .load(paths if isinstance(paths, str) else list(paths))
    )
    data_columns = [name for name in raw_events.columns if name != "unreadable_line"]
    has_required_fields = (
        F.isnotnull("event_id") & F.isnotnull("ts") & F.isnotnull("received_at")
    )
    is_valid = has_required_fields & F.isnull("unreadable_line")
    record_text = F.coalesce("unreadable_line", F.to_json(F.struct(*data_columns)))
    events = raw_events.select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in data_columns),
        F.when(~is_valid, record_text).alias("unreadable_line"),
    )
    return with_properties(events, property_types) if property_types else events
