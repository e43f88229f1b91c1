"""Correlation and association measures between columns."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.distributions import chi2_p_value
from tallywell.functions.numeric import (
    as_double,
    clamp,
    round_for_comparison,
    equal_width_bin,
    finite_or_null,
    is_finite,
    pearson,
    safe_divide,
    total,
    has_multiple_values,
)
from tallywell.functions.phik import phik
from tallywell.operators.joins import with_scalars
from tallywell.operators.ordering import with_ranks
from tallywell.operators.reshape import (
    explode_column_pairs,
    ensure_groups,
    stack_measures,
)
from tallywell.workspace import collect_single_row

_PAIR_KEYS = ["column_a", "column_b"]


def _cross_products(columns: Sequence[str]) -> Column:
    """Aggregate the centred ``columns`` into their cross-product matrix, as a row-major array."""
    sums = (
        f"sum(`{min(pair)}` * `{max(pair)}`)" for pair in product(columns, repeat=2)
    )
    return F.expr(f"array({', '.join(sums)})")


def _correlation(products: Column, num_cols: int) -> Column:
    """Compute the correlation of the columns at indices ``a`` and ``b`` from ``_cross_products``."""
    a, b = F.col("a"), F.col("b")
    denominator = F.sqrt(products[a * num_cols + a]) * F.sqrt(
        products[b * num_cols + b]
    )
    return clamp(safe_divide(products[a * num_cols + b], denominator), -1.0, 1.0)


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    methods: Sequence[str] = ("pearson", "spearman"),
) -> DataFrame:
    """Compute pairwise correlations by each method, over the ``n`` rows with all columns finite.

    Spearman uses exact ranks, averaged for ties. The correlation is null for a constant column.
    """
    suffixes = {
        method: {"pearson": "", "spearman": "_rank"}[method] for method in methods
    }
    complete_df = df.select(*columns).filter(reduce(and_, map(is_finite, columns)))
    # Centre a constant column on its own value, not a rounded mean, so its variance is exactly 0.
    mean_exprs = (
        F.when(has_multiple_values(x), F.avg(x)).otherwise(F.min(x))
        for x in map(as_double, columns)
    )
    n, *means = collect_single_row(complete_df.agg(F.count("*"), *mean_exprs))
    centred_cols = {
        name: as_double(name) - F.lit(mean) for name, mean in zip(columns, means)
    }
    if "spearman" in methods:
        complete_df = with_ranks(complete_df, columns)
        centred_cols.update(
            {f"{name}_rank": F.col(f"{name}_rank") - (n + 1) / 2 for name in columns}
        )
    products = complete_df.withColumns(centred_cols).agg(
        *(
            _cross_products([name + suffix for name in columns]).alias(method)
            for method, suffix in suffixes.items()
        )
    )
    return explode_column_pairs(products, columns).select(
        *_PAIR_KEYS,
        F.lit(n).cast("bigint").alias("n"),
        *(
            _correlation(F.col(method), len(columns)).alias(method)
            for method in methods
        ),
    )


def rank_factors(
    df: DataFrame, target: ColumnOrName, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank features within each group by their absolute Pearson correlation with the target.

    Each ``feature`` uses the ``n`` rows where neither it nor the target is missing.
    """
    valid_df = df.filter(is_finite(target)).withColumn("_target", as_double(target))
    values = stack_measures(valid_df, [*by, "_target"], features, "feature")
    if not by:
        values = ensure_groups(values, ({"feature": name} for name in features))
    paired_target = F.when(F.col("value").isNotNull(), F.col("_target"))
    correlations = values.groupBy(*by, "feature").agg(
        F.count("value").alias("n"),
        pearson("value", paired_target).alias("correlation"),
    )
    rank_window = Window.partitionBy(*by).orderBy(
        round_for_comparison(F.abs("correlation")).desc()
    )
    rank = F.when(F.col("correlation").isNotNull(), F.rank().over(rank_window))
    return correlations.withColumn("factor_rank", rank)


def _bin_columns(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Replace each column with its equal-width bin index over the column's min-max range."""
    if not columns:
        return df
    is_decimal = {
        name: isinstance(df.schema[name].dataType, DecimalType) for name in columns
    }
    values = {
        name: F.col(name) if is_decimal[name] else finite_or_null(as_double(name))
        for name in columns
    }
    ranges = df.agg(
        *(F.min(value).alias(f"_low_{name}") for name, value in values.items()),
        *(F.max(value).alias(f"_high_{name}") for name, value in values.items()),
    )
    bin_indices = {
        name: equal_width_bin(
            value, F.col(f"_low_{name}"), F.col(f"_high_{name}"), bins, is_decimal[name]
        )
        for name, value in values.items()
    }
    return with_scalars(df, ranges).withColumns(bin_indices)


def _contingency_stats(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], bins: int
) -> DataFrame:
    """Compute ``n``, ``rows``, ``columns`` and ``chi2`` of each column pair's contingency table."""
    names = sorted([*categorical, *numeric])
    pairs = list(combinations(names, 2))
    # Pre-aggregate identical rows so that far fewer rows are exploded into column pairs.
    value_counts = (
        _bin_columns(df, numeric, bins)
        .groupBy(*names)
        .agg(F.count("*").alias("_observed"))
    )
    labels = F.array(*(F.col(name).cast("string") for name in names))
    cells = (
        explode_column_pairs(
            value_counts.select("_observed", labels.alias("labels")), names
        )
        .withColumns({"value_a": F.expr("labels[a]"), "value_b": F.expr("labels[b]")})
        .dropna(subset=["value_a", "value_b"])
        .groupBy(*_PAIR_KEYS, "value_a", "value_b")
        .agg(F.sum("_observed").alias("observed"))
    )
    table_window = Window.partitionBy(*_PAIR_KEYS)
    row_window, column_window = (
        Window.partitionBy(*_PAIR_KEYS, value_col)
        for value_col in ("value_a", "value_b")
    )
    marginals = cells.withColumn(
        "size", F.sum("observed").over(table_window)
    ).withColumns(
        {
            "row_size": F.sum("observed").over(row_window),
            "column_size": F.sum("observed").over(column_window),
            "starts_row": F.col("value_b") == F.min("value_b").over(row_window),
            "starts_column": F.col("value_a") == F.min("value_a").over(column_window),
        }
    )
    grand_total = F.max("size").cast("decimal(18,0)")
    marginal_product = F.col("row_size").cast("decimal(18,0)") * F.col("column_size")
    expected = safe_divide(marginal_product, "size")
    nonempty_cells_chi2 = F.sum(
        safe_divide((F.col("observed") - expected) ** 2, expected)
    )
    # Empty cells contribute their expected counts, which sum to n minus those of non-empty cells.
    empty_cells_chi2 = safe_divide(
        grand_total * grand_total - F.sum(marginal_product), grand_total
    )
    return (
        ensure_groups(marginals, (dict(zip(_PAIR_KEYS, pair)) for pair in pairs))
        .groupBy(*_PAIR_KEYS)
        .agg(
            total("observed").alias("n"),
            F.count_if("starts_row").alias("rows"),
            F.count_if("starts_column").alias("columns"),
            (nonempty_cells_chi2 + empty_cells_chi2).alias("chi2"),
        )
    )


def contingency_chi2(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Run Pearson's chi-squared test of independence for every pair of columns.

    Numeric columns are cut into equal-width bins. Each pair uses the ``n`` rows where both values
    are non-null; results are null if either column is constant in those rows.
    """
    dof = (F.col("rows") - 1) * (F.col("columns") - 1)
    is_testable = F.least("rows", "columns") > 1
    tests = _contingency_stats(df, categorical, numeric, bins).select(
        *_PAIR_KEYS,
        "n",
        F.when(is_testable, F.col("chi2")).alias("chi2"),
        F.when(is_testable, dof).alias("dof"),
    )
    return tests.withColumn("p_value", chi2_p_value("chi2", "dof"))


def phik_matrix(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute the phi_K correlation (0 to 1) for each pair of categorical or binned numeric columns."""
    coefficient = phik(F.col("chi2"), F.col("n"), "rows", "columns").alias("phik")
    return _contingency_stats(df, categorical, numeric, bins).select(
        *_PAIR_KEYS, "n", coefficient
    )
