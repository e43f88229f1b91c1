"""Data cleaning: filtering, type coercion, missing-value imputation and deduplication."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallywell.functions.numeric import finite_or_null, safe_divide, total
from tallywell.functions.parsing import parse_as
from tallywell.operators.derivations import Aliases, normalize_text
from tallywell.operators.grouping import reduce_by_key
from tallywell.operators.joins import join_dimension
from tallywell.operators.quantiles import MEDIAN, summarize
from tallywell.operators.reshape import stack, stack_measures
from tallywell.operators.spelling import cluster_spellings
from tallywell.workspace import materialize


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def slice_table(
    df: DataFrame, columns: Sequence[str], condition: Column | str
) -> DataFrame:
    """Filter rows and select columns. Both the filter and the projection are pushed down."""
    return df.filter(condition).select(*columns)


def set_aside(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected, recording the first failed rule as ``reason``."""
    failure_reasons = (
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    )
    rejected_df = df.withColumn("reason", F.coalesce(*failure_reasons)).filter(
        F.col("reason").isNotNull()
    )
    return df.filter(reduce(and_, rules.values())), rejected_df


def filter_recent_periods(df: DataFrame, period_col: str, last_n: int) -> DataFrame:
    """Keep the last ``last_n`` integer periods (e.g. years), ending at the latest in the table."""
    first_period = df.agg(F.max(period_col) - (last_n - 1)).scalar()
    return df.filter(F.col(period_col) >= first_period)


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse manually entered string columns into the given types; invalid values become null.

    Values are trimmed first. ``bad_values`` counts each row's non-blank values that failed to parse.
    """
    parsed_cols = {
        f"_typed_{name}": parse_as(F.trim(name), dtype) for name, dtype in types.items()
    }
    parse_failures = [
        (F.trim(name) != "") & F.col(f"_typed_{name}").isNull() for name in types
    ]
    return df.withColumns(parsed_cols).select(
        *(
            F.col(f"_typed_{name}").alias(name) if name in types else name
            for name in df.columns
        ),
        _count_true(parse_failures).alias("bad_values"),
    )


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count null or NaN values per column (all by default) in one scan, without shuffling rows."""
    columns = columns or df.columns

    def is_missing(name: str) -> Column:
        return (
            F.isnull(name) | F.isnan(name) if _is_floating(df, name) else F.isnull(name)
        )

    counts = df.agg(
        F.count("*").alias("_rows"),
        *(F.count_if(is_missing(name)).alias(name) for name in columns),
    )
    return stack(counts, ["_rows"], columns, "column_name", "null_rows").select(
        "column_name",
        F.col("_rows").alias("total_rows"),
        "null_rows",
        safe_divide("null_rows", "_rows").alias("null_share"),
    )


def fill_missing(
    df: DataFrame,
    medians: Sequence[str] = (),
    by: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
    approx: bool = False,
) -> DataFrame:
    """Impute missing values with the group median (``medians`` columns) or with ``constants``.

    A value stays null if its group has no median. ``filled_values`` counts imputed values per row.
    """
    fill_values = {name: F.lit(value) for name, value in (constants or {}).items()}
    base_df = df
    if medians:
        values = stack_measures(df, by, medians).filter(F.col("value").isNotNull())
        summary = summarize(values, "value", [*by, "measure"], MEDIAN, approx)
        group_medians = summary.groupBy(*by).agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                    f"_median_{name}"
                )
                for name in medians
            )
        )
        base_df = join_dimension(df, materialize(group_medians), by)
        fill_values.update({name: F.col(f"_median_{name}") for name in medians})

    source_cols = {
        name: finite_or_null(name) if _is_floating(df, name) else F.col(name)
        for name in fill_values
    }
    filled_cols = {
        name: F.coalesce(source_cols[name], fill).alias(name)
        for name, fill in fill_values.items()
    }
    was_filled = [
        source_cols[name].isNull() & fill.isNotNull()
        for name, fill in fill_values.items()
    ]
    return base_df.select(
        *(filled_cols.get(name, name) for name in df.columns),
        _count_true(was_filled).alias("filled_values"),
    )


def drop_duplicate_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``key`` with the given columns, assuming duplicates are identical rows.

    Selecting the columns first prunes all others from the scan and the shuffle.
    """
    return df.select(key, *columns).distinct()


def dedup_exact(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``copies`` is the group size."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    packed_df = df.select(
        *keys,
        F.struct(*order_by, *other_cols).alias("_first"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    deduped_df = reduce_by_key(packed_df, keys, {"_first": F.min, "copies": total})
    return deduped_df.select(
        *(
            name if name in keys else F.col("_first")[name].alias(name)
            for name in df.columns
        ),
        "copies",
    )


def dedup_fuzzy(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    aliases: Aliases | None = None,
    typos_in: str | None = None,
) -> DataFrame:
    """Deduplicate on normalized text ``keys``, keeping the row with the lowest ``row_id``.

    Adds the ``<key>_norm`` columns and ``copies``. Rows with a null or empty key are too incomplete
    to match and are always kept. The ``typos_in`` key also tolerates typos: among rows that match
    on all other keys, values at edit distance 1 are clustered under their most frequent spelling.
    """
    normalized_df = normalize_text(df, keys, aliases)
    norm_cols = [f"{key}_norm" for key in keys]
    is_blank = reduce(or_, (F.isnull(name) | (F.col(name) == "") for name in norm_cols))
    if typos_in is not None:
        fuzzy_col = f"{typos_in}_norm"
        blocking_cols = [name for name in norm_cols if name != fuzzy_col]
        clusters = cluster_spellings(
            normalized_df.filter(~is_blank), fuzzy_col, blocking_cols
        )
        typos = clusters.filter("label <> cluster_name").withColumnRenamed(
            "label", fuzzy_col
        )
        joined_df = join_dimension(
            normalized_df,
            materialize(typos.select(*norm_cols, "cluster_name")),
            norm_cols,
        )
        normalized_df = joined_df.withColumn(
            fuzzy_col, F.coalesce("cluster_name", fuzzy_col)
        ).drop("cluster_name")
    normalized_df = normalized_df.withColumn("_alone", F.when(is_blank, F.col(row_id)))
    return dedup_exact(normalized_df, [*norm_cols, "_alone"], [row_id]).drop("_alone")
