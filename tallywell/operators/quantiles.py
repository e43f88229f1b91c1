"""Exact quantiles for groups of any size, interpolated linearly at position (n - 1)q.

Spark's exact ``percentile`` holds a whole group in one task's memory, and sorting would shuffle
every value. Instead, a first pass builds a fine-grained histogram to find the buckets that contain
the target positions. A second pass sorts only the values in those buckets, about 1% of the data. It
is skipped when each target bucket has a single distinct value, as with ratings or counts.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.numeric import (
    as_double,
    finite_or_null,
    is_finite,
    sample_variance,
    total,
)
from tallywell.operators.joins import join_dimension
from tallywell.operators.ordering import with_running_stats
from tallywell.operators.reshape import to_aliased_columns
from tallywell.workspace import materialize, collect_single_row

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The rank error of an approximate quantile is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Log-scale buckets preserve sort order and are 0.8% wide, so a group has fewer than 200,000.
_BUCKET_SQL = "floor(signum(value) * log1p(abs(CAST(value AS DOUBLE)) * 1024) * 128)"

# A run is a contiguous range of a group's sorted values: ``size`` values from ``low`` to ``high``,
# preceded by ``below`` smaller values, in a group of ``n`` values.
_RUN_COLUMNS = ("low", "high", "size", "below", "n")


def _quantile_position_sql(q: float) -> str:
    """Build SQL for the quantile's position, using decimals to keep integer positions exact."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, unlike {q}")
    return f"((n - 1) * {Decimal(str(q)):f}BD)"


def _contains_position_sql(rounding: str, q: float) -> str:
    """Build a SQL predicate: a run contains the ``floor`` or ``ceil`` of the quantile's position."""
    return f"({rounding}({_quantile_position_sql(q)}) - below BETWEEN 0 AND size - 1)"


def _summarize_buckets(
    values: DataFrame, by: Sequence[str], qs: Iterable[float]
) -> DataFrame:
    """Aggregate each bucket into a run with its mean and variance.

    ``is_open`` marks buckets that need the second pass because they contain a target position and
    more than one distinct value.
    """
    bucket_stats = values.groupBy(*by, "bucket").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg(as_double("value")).alias("own_mean"),
        F.var_pop("value").alias("own_variance"),
    )
    running_window = Window.partitionBy(*by).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = bucket_stats.withColumns(
        {
            "below": F.sum("size").over(running_window) - F.col("size"),
            "n": F.sum("size").over(group_window),
            "value_sum": F.expr("sum(own_mean * size)").over(group_window),
        }
    )
    predicates = [
        _contains_position_sql(rounding, q)
        for q in qs
        for rounding in ("floor", "ceil")
    ]
    contains_target_sql = " OR ".join(predicates) or "false"
    return runs.withColumn("is_open", F.expr(f"low < high AND ({contains_target_sql})"))


def _single_value_runs(
    values: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return runs of one distinct value each that together cover every target position."""
    resolved_runs = buckets.filter("low = high").select(*by, *_RUN_COLUMNS)
    open_buckets = buckets.filter("is_open")
    (max_bucket_size,) = collect_single_row(open_buckets.agg(F.max("size")))
    if max_bucket_size is None:
        return resolved_runs
    bucket_keys = [*by, "bucket"]
    value_counts = (
        join_dimension(
            values,
            open_buckets.select(*bucket_keys, "below", "n"),
            bucket_keys,
            "inner",
        )
        .groupBy(*bucket_keys, "below", "n", "value")
        .agg(F.count("*").alias("size"))
    )
    running_counts = with_running_stats(
        value_counts,
        bucket_keys,
        ["value"],
        sums=["size"],
        largest_group=max_bucket_size,
    )
    run_columns = {
        "low": F.col("value"),
        "high": F.col("value"),
        "below": F.expr("below + size_before"),
    }
    return resolved_runs.unionByName(
        running_counts.withColumns(run_columns).select(*by, *_RUN_COLUMNS)
    )


def _quantile_struct(q: float) -> Column:
    def lookup_sql(rounding: str, expression: str) -> str:
        return f"max({expression}) FILTER (WHERE rows IS NULL AND {_contains_position_sql(rounding, q)})"

    lower = lookup_sql("floor", "low")
    upper = lookup_sql("ceil", "low")
    fraction = lookup_sql("floor", f"{_quantile_position_sql(q)} % 1")
    interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
    return F.expr(f"""named_struct(
            'value', if({lower} = {upper}, {lower}, {interpolated}),
            'lower', {lower},
            'below', coalesce({lookup_sql("ceil", "below")}, 0),
            'above', coalesce({lookup_sql("floor", "n - below - size")}, 0))""")


def order_statistics(
    df: DataFrame,
    value_col: ColumnOrName,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Like ``summarize``, but return each quantile as a struct that preserves the input precision.

    ``value`` is the quantile, an exact decimal for integer or decimal input. ``lower`` is the
    largest input value less than or equal to it. ``below`` and ``above`` count the values strictly
    less than and strictly greater than it.
    """
    keys = [f"_key_{name}" for name in by]
    values = df.select(*by, finite_or_null(value_col)).toDF(*keys, "value")
    values = values.withColumn("bucket", F.expr(_BUCKET_SQL))
    buckets = materialize(_summarize_buckets(values, keys, quantiles.values()))
    # Moments come from the buckets; quantiles come from the single-value runs (null ``rows``).
    runs = buckets.unionByName(
        _single_value_runs(values, buckets, keys), allowMissingColumns=True
    )
    sum_of_squares = F.expr(
        "sum(size * (own_variance + pow(own_mean - try_divide(value_sum, n), 2)))"
    )
    n = F.max("n")
    variance = F.when(F.min("low") < F.max("high"), sum_of_squares / (n - 1)).when(
        n > 1, 0.0
    )
    return runs.groupBy(*to_aliased_columns(dict(zip(by, keys)))).agg(
        total("rows").alias("rows"),
        F.zeroifnull(n).alias("n"),
        F.try_divide(F.max("value_sum"), n).alias("mean"),
        variance.alias("variance"),
        as_double(F.min("low")).alias("minimum"),
        as_double(F.max("high")).alias("maximum"),
        *(_quantile_struct(q).alias(name) for name, q in quantiles.items()),
    )


def summarize(
    df: DataFrame,
    value_col: ColumnOrName,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    approx: bool = False,
) -> DataFrame:
    """Compute summary statistics per group, with a column for each of the named ``quantiles``.

    ``rows`` counts all rows and ``n`` the finite values, followed by their ``mean``, sample
    ``variance``, ``minimum`` and ``maximum``. ``approx`` estimates the quantiles in a single pass.
    """
    if not approx:
        exact_stats = order_statistics(df, value_col, by, quantiles)
        return exact_stats.withColumns(
            {name: as_double(F.col(name)["value"]) for name in quantiles}
        )
    estimates = F.percentile_approx("value", list(quantiles.values()), SKETCH_ACCURACY)
    return (
        df.select(*by, finite_or_null(as_double(value_col)).alias("value"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            sample_variance("value").alias("variance"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            *(
                F.get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def estimate_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count ``n`` and an approximate percentile for each group and ``pct``.

    Groups with no finite values are omitted.
    """
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    group_stats = (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    percentile_map = F.map_from_arrays(F.lit(list(percents)), "estimates")
    exploded = group_stats.select(
        *by, "n", F.explode(percentile_map).alias("pct", value_col)
    )
    return exploded.select(*by, "pct", "n", value_col)
