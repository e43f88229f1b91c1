"""Helpers for resolving column arguments and building array literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array column, avoiding the per-element JVM calls that ``lit`` makes."""
    serialized = ",".join(map(str, values))
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        f"array<{element_type}>"
    )
