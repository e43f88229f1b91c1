"""Row-level derived columns: normalized text, date parts and distances."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.dates import CALENDAR_PARTS
from tallywell.functions.geo import Point, distance_to_point_km, is_valid_location
from tallywell.functions.text import normalized

# Maps each column name to its word replacements.
Aliases = Mapping[str, Mapping[str, str]]


def normalize_text(
    df: DataFrame, columns: Sequence[str], aliases: Aliases | None = None
) -> DataFrame:
    """Add ``<column>_norm``, the normalized text, for each column."""
    aliases = aliases or {}
    return df.withColumns(
        {f"{name}_norm": normalized(name, aliases.get(name)) for name in columns}
    )


def add_date_parts(
    df: DataFrame, date_col: str, parts: Mapping[str, str] | None = None
) -> DataFrame:
    """Add date parts of a date or timestamp column; ``parts`` maps output columns to part names.

    Defaults to all parts: date, year, quarter, month, week_start and (ISO) weekday.
    """
    parts = parts or {part: part for part in CALENDAR_PARTS}
    return df.withColumns(
        {name: CALENDAR_PARTS[part](date_col) for name, part in parts.items()}
    )


def add_distance_to_centre(
    df: DataFrame, centre: Point, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add ``centre_km``, the great-circle distance; null for missing or invalid coordinates."""
    distance = F.when(
        is_valid_location(lat, lon), distance_to_point_km(lat, lon, centre)
    )
    return df.withColumn("centre_km", distance)
