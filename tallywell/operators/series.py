"""Time series with one row per group and period, so per-group windows are bounded by the date range."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.numeric import as_double, lift, sum_money, safe_divide
from tallywell.operators.joins import null_safe_join, with_scalars
from tallywell.operators.quantiles import QUARTILES, order_statistics


def previous_step_value(
    value_col: str, step_col: str, by: Sequence[str] = ()
) -> Column:
    """Return a window expression for the value at the previous integer step, or null after a gap."""
    window = Window.partitionBy(*by).orderBy(step_col)
    return F.when(
        F.lag(step_col).over(window) + 1 == F.col(step_col),
        F.lag(value_col).over(window),
    )


def densify(
    df: DataFrame,
    date_col: str,
    by: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Fill in missing dates so every group has a row per day from ``start`` to ``end`` inclusive.

    ``df`` must have at most one row per group and date. All other columns are treated as measures
    and zero-filled. The bounds default to the minimum and maximum dates in ``df``. Each row is
    exploded to fill the gap up to the next one, which avoids shuffling the dense result.
    """
    measures = [field for field in df.schema if field.name not in (date_col, *by)]
    bounds = df.agg(
        (F.min(date_col) if start is None else F.lit(start)).alias("_start"),
        (F.max(date_col) if end is None else F.lit(end)).alias("_end"),
    )
    window = Window.partitionBy(*by).orderBy(date_col)
    gap_start = F.when(F.row_number().over(window) > 1, F.col(date_col))
    date_ranges = with_scalars(df, bounds).withColumns(
        {
            "_start": F.greatest(gap_start, F.col("_start")),
            "_end": F.least(
                F.date_sub(F.lead(date_col).over(window), 1), F.col("_end")
            ),
        }
    )
    max_offset = F.datediff("_end", "_start")
    exploded = date_ranges.withColumn(
        "_offset", F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset)))
    )
    filled_date = F.date_add("_start", "_offset")
    return exploded.select(
        *by,
        filled_date.alias(date_col),
        *(
            F.zeroifnull(F.when(filled_date == F.col(date_col), F.col(field.name)))
            .cast(field.dataType)
            .alias(field.name)
            for field in measures
        ),
    )


def with_running_totals(
    df: DataFrame,
    total_cols: Mapping[str, str],
    period_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add or replace cumulative sum columns; ``total_cols`` maps output names to measure columns."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.sum(measure_col)
            .over(running_window)
            .cast(_sum_type(df, measure_col))
            for name, measure_col in total_cols.items()
        }
    )


def _sum_type(df: DataFrame, measure_col: str) -> str:
    """Return the data type for a measure's running total.

    Decimals are already totals and keep their type; Spark would otherwise widen them on every sum.
    """
    data_type = df.schema[measure_col].dataType.simpleString()
    if data_type.startswith("decimal"):
        return data_type
    return "double" if data_type in ("float", "double") else "bigint"


def sales_trend(
    df: DataFrame, sales_col: ColumnOrName, period_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's sales, dense rank and period-over-period growth per integer period."""
    totals = (
        df.filter(F.col(period_col).isNotNull())
        .groupBy(*by, period_col)
        .agg(F.count("*").alias("releases"), sum_money(sales_col).alias("sales"))
    )
    rank_window = Window.partitionBy(period_col).orderBy(F.desc("sales"))
    return totals.withColumns(
        {
            "sales_rank": F.dense_rank().over(rank_window),
            "growth": lift("sales", previous_step_value("sales", period_col, by)),
        }
    )


def popularity_trend(
    df: DataFrame, sales_col: str, period_col: str, by: Sequence[str]
) -> DataFrame:
    """Rank groups within each period by total sales and by median sales per release.

    A high rank by total with a low rank by median means a few bestsellers drive the group's sales.
    """
    releases = df.filter(F.col(period_col).isNotNull())
    keys = [*by, period_col]
    totals = releases.groupBy(*keys).agg(sum_money(sales_col).alias("sales"))
    period_window = Window.partitionBy(period_col)
    return null_safe_join(
        totals, order_statistics(releases, sales_col, keys, QUARTILES), keys
    ).select(
        *keys,
        F.col("rows").alias("releases"),
        "sales",
        safe_divide("sales", F.sum("sales").over(period_window)).alias("period_share"),
        *(as_double(f"{name}.value").alias(f"{name}_sales") for name in QUARTILES),
        safe_divide("maximum", "sales").alias("top_release_share"),
        F.rank().over(period_window.orderBy(F.desc("sales"))).alias("sales_rank"),
        F.rank()
        .over(period_window.orderBy(F.desc("median.value")))
        .alias("median_rank"),
    )


def life_cycles(trend: DataFrame, period_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's first, peak and last period and lifespan from ``sales_trend`` output.

    ``is_current`` marks groups still selling in the latest period, whose lifespan is not yet final.
    """
    first_period = F.min(period_col)
    last_period = F.max(period_col)
    lifespans = trend.groupBy(*by).agg(
        first_period.alias("first"),
        F.min_by(period_col, F.struct(-F.col("sales"), period_col)).alias("peak"),
        last_period.alias("last"),
        (last_period.cast("bigint") - first_period + 1).alias("lifespan"),
        sum_money("sales").alias("sales"),
    )
    return lifespans.withColumn(
        "is_current", F.col("last") == trend.agg(last_period).scalar()
    )
