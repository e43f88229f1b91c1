"""Descriptive reports. Window functions here run only on aggregated rows, one per category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.numeric import mean, money, sum_money, safe_divide
from tallywell.functions.text import has_words, normalized
from tallywell.operators.quantiles import QUARTILES, summarize
from tallywell.operators.reshape import (
    NamedColumns,
    to_aliased_columns,
    stack,
    stack_labels,
    stack_measures,
)

# Captures the street in "city, street, house": the text from the first comma to the next comma or the end.
STREET_PATTERN = r"\A[^,]*,([^,]*)"

# Relative tolerance within which two means are treated as tied.
_TIE_TOLERANCE = 1e-12


def share_of_total(measure: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return a window expression for each row's share of its group total. Intended for aggregated tables."""
    return safe_divide(measure, F.sum(measure).over(Window.partitionBy(*by)))


def describe_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), approx: bool = False
) -> DataFrame:
    """Compute each column's count, mean, dispersion and quartiles, as one row per group and ``measure``."""
    summary = summarize(
        stack_measures(df, by, columns), "value", [*by, "measure"], approx=approx
    )
    stddev = F.sqrt("variance").alias("stddev")
    return summary.select(
        *by,
        "measure",
        "n",
        "mean",
        "variance",
        stddev,
        "minimum",
        *QUARTILES,
        "maximum",
    )


def category_counts(
    df: DataFrame, category: str, count_col: str = "count"
) -> DataFrame:
    """Return each category's row count as ``count_col``, along with its ``share`` of all rows."""
    counts = df.groupBy(category).agg(F.count("*").alias(count_col))
    return counts.withColumn(
        "share", safe_divide(count_col, df.agg(F.count("*")).scalar())
    )


def flag_ratio(df: DataFrame, flag: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows where ``flag`` is true and false, and compute the true share, ignoring nulls."""
    counts = df.groupBy(*by).agg(
        F.count_if(flag).alias("flagged"), F.count_if(~F.col(flag)).alias("unflagged")
    )
    non_null_count = F.col("flagged") + F.col("unflagged")
    return counts.withColumn("flagged_share", safe_divide("flagged", non_null_count))


def rating_by_category(df: DataFrame, rating: str, category: str) -> DataFrame:
    """Compute each category's mean rating, quartiles and difference from the overall mean."""
    return summarize(df, rating, [category]).select(
        category,
        *(
            F.col(statistic).alias(f"{statistic}_rating")
            for statistic in ("mean", *QUARTILES)
        ),
        (F.col("mean") - df.agg(mean(rating)).scalar()).alias("rating_gap"),
    )


def sales_matrix(
    df: DataFrame, dims: Sequence[str], regions: Mapping[str, str]
) -> DataFrame:
    """Aggregate sales by ``dimension`` and ``value``, with one column per region and a ``total``.

    ``regions`` maps each region to its sales column. ``releases`` is the row count.
    """
    unpivoted = stack_labels(df, list(regions.values()), dims, "dimension", "value")
    totals = unpivoted.groupBy("dimension", "value").agg(
        F.count("*").alias("releases"),
        *(sum_money(sales_col).alias(region) for region, sales_col in regions.items()),
    )
    return totals.withColumn("total", money(sum(F.col(region) for region in regions)))


def top_sellers_by_region(
    df: DataFrame, dims: Sequence[str], regions: Mapping[str, str], k: int = 5
) -> DataFrame:
    """Return the ``k`` best-selling values per dimension and region, with their market shares."""
    matrix = sales_matrix(df, dims, regions)
    sales = stack(matrix, ["dimension", "value"], list(regions), "region", "sales")
    partition_cols = ["region", "dimension"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("sales"), F.asc_nulls_last("value")
    )
    return sales.select(
        *partition_cols,
        F.row_number().over(rank_window).alias("place"),
        "value",
        "sales",
        share_of_total("sales", partition_cols).alias("share"),
    ).filter(F.col("place") <= k)


def top_k(
    df: DataFrame,
    keys: NamedColumns,
    measures: Mapping[str, Column] | None = None,
    k: int = 15,
) -> DataFrame:
    """Return the top ``k`` keys by the first aggregate in ``measures``, which defaults to the row count.

    ``place`` is the 1-based rank; ties are broken by ascending key.
    """
    measures = measures or {"count": F.count("*")}
    sort_order = [
        F.desc(next(iter(measures))),
        *(F.asc_nulls_last(key) for key in keys),
    ]
    top_rows = (
        df.groupBy(*to_aliased_columns(keys))
        .agg(*to_aliased_columns(measures))
        .orderBy(*sort_order)
        .limit(k)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def top_streets(
    df: DataFrame,
    address: str,
    aliases: Mapping[str, str] | None = None,
    pattern: str = STREET_PATTERN,
    k: int = 15,
) -> DataFrame:
    """Return the ``k`` most frequent streets, extracted by the first capture group of ``pattern``."""
    extracted = df.select(F.regexp_extract(address, pattern, 1).alias("written"))
    streets = extracted.filter(has_words("written"))
    return top_k(streets, {"street": normalized("written", aliases)}, k=k)


def flag_extremes(report: DataFrame, measure: str) -> DataFrame:
    """Flag the rows of a small report that have the highest and the lowest ``measure``."""
    global_window = Window.partitionBy()

    def is_close_to(extreme: Column) -> Column:
        return F.abs(F.col(measure) - extreme) <= F.abs(extreme) * _TIE_TOLERANCE

    return report.withColumns(
        {
            "is_highest": is_close_to(F.max(measure).over(global_window)),
            "is_lowest": is_close_to(F.min(measure).over(global_window)),
        }
    )
