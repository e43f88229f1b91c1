"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so that ``extra_cols`` cannot collide with input columns."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *extra_cols
    )
