"""Reshape DataFrames so that many columns or groups can be analysed in a single pass."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column
from tallywell.functions.dates import period_start
from tallywell.functions.numeric import as_double, finite_or_null

# A sequence of column names, or a mapping from alias to column expression.
NamedColumns = Sequence[str] | Mapping[str, ColumnOrName]


def to_column_map(columns: NamedColumns) -> dict[str, Column]:
    """Normalize ``columns`` to a mapping from name to column expression."""
    if isinstance(columns, Mapping):
        return {name: as_column(column) for name, column in columns.items()}
    return {name: F.col(name) for name in columns}


def to_aliased_columns(columns: NamedColumns) -> list[Column]:
    """Alias each expression with its name, for use in ``select``, ``groupBy`` or ``agg``."""
    return [column.alias(name) for name, column in to_column_map(columns).items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from column expressions and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct, with a column per field."""
    return F.inline(F.array(*structs))


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: NamedColumns,
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into ``name_col`` and ``value_col``, keeping ``id_cols``."""
    return df.unpivot(list(id_cols), to_aliased_columns(columns), name_col, value_col)


def stack_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: NamedColumns,
    name_col: str = "measure",
) -> DataFrame:
    """Unpivot numeric and boolean columns; ``value`` is a finite double or null."""
    double_columns = {
        name: finite_or_null(as_double(column))
        for name, column in to_column_map(columns).items()
    }
    return stack(df, id_cols, double_columns, name_col, "value")


def stack_labels(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: NamedColumns,
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot categorical columns of any type, casting their values to strings."""
    string_columns = {
        name: column.cast("string") for name, column in to_column_map(columns).items()
    }
    return stack(df, id_cols, string_columns, name_col, value_col)


def stack_periods(
    df: DataFrame, id_cols: Sequence[str], timestamp_col: str, grains: Sequence[str]
) -> DataFrame:
    """Return one row per input row and ``grain``, with the timestamp's ``period_start``."""
    period_starts = {grain: period_start(timestamp_col, grain) for grain in grains}
    return stack(df, id_cols, period_starts, "grain", "period_start")


def explode_column_pairs(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per input row and unordered pair of the given columns.

    ``column_a`` and ``column_b`` hold the names; ``a`` and ``b`` are indices into ``column_names``.
    """
    pairs_sql = ", ".join(
        f"({a} AS a, {b} AS b)" for a, b in combinations(range(len(column_names)), 2)
    )
    names_array = F.lit(list(column_names))
    exploded = df.select("*", F.inline(F.expr(f"array({pairs_sql})")))
    return exploded.withColumns(
        {"column_a": names_array[F.col("a")], "column_b": names_array[F.col("b")]}
    )


def ensure_groups(df: DataFrame, groups: Iterable[Mapping[str, object]]) -> DataFrame:
    """Append a row per group, null in all other columns, so empty groups appear in aggregations."""
    placeholders = df.sparkSession.createDataFrame(pa.Table.from_pylist(list(groups)))
    return df.unionByName(placeholders, allowMissingColumns=True)
