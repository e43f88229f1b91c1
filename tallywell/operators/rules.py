"""Rule mining: find segments, over any number of attributes, with an above-average outcome rate.

A rule fixes the values of some attributes and leaves the others null. Adding a condition never
increases a rule's support, so rules are extended a few attributes at a time and pruned once they
fall below the minimum support (Beyer and Ramakrishnan, "Bottom-Up Computation of Sparse and Iceberg
Cubes", 1999). Rows with identical keys are aggregated at every step to avoid data skew.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import safe_divide, total
from tallywell.operators.joins import join_dimension
from tallywell.operators.quantiles import QUARTILES, order_statistics
from tallywell.operators.reshape import stack
from tallywell.workspace import materialize, collect_single_row

ATTRIBUTES_PER_PASS = 3

_COUNT_COLUMNS = ("rows", "hits", "held_rows", "held_hits")


def quartile_bands(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build an expression per column that bins values into quartile bands 1 to 4.

    A value's band is 1 plus the number of quartiles strictly below it. Exact quartiles are computed
    eagerly from ``df``, so the expressions can also be applied to other DataFrames.
    """
    values = stack(df, [], columns, "column", "value")
    quartile_rows = (
        order_statistics(values, "value", ["column"], QUARTILES)
        .filter("n > 0")
        .collect()
    )
    cutoffs = {
        row.column: [row[name].value for name in QUARTILES] for row in quartile_rows
    }

    def build_band(column: str) -> Column:
        above_flags = (
            (F.col(column) > cutoff).cast("int") for cutoff in cutoffs.get(column, ())
        )
        return F.when(F.isnotnull(column), sum(above_flags, F.lit(1)))

    return {column: build_band(column) for column in columns}


def _sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _explode_condition_subsets(
    rules: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Explode each rule into one row per subset of its conditions.

    ``_dropped`` is a bitmask of the removed conditions, so 0 identifies the original rule.
    """
    condition_count, masked_columns = F.lit(0), {}
    for name in attributes:
        masked_columns[name] = F.when(
            F.getbit("_dropped", condition_count) == 0, F.col(name)
        )
        condition_count += F.isnotnull(name).cast("int")
    bitmasks = F.sequence(
        F.lit(0), F.call_function("shiftleft", F.lit(1), condition_count) - 1
    )
    return rules.withColumn("_dropped", F.explode(bitmasks)).withColumns(masked_columns)


def _find_frequent_rules(
    counts: DataFrame, attributes: Sequence[str], min_rows: int
) -> DataFrame:
    """Roll up ``counts`` per attribute combination into all rules matching at least ``min_rows``."""
    processed_cols = []
    for batch in batched(attributes, ATTRIBUTES_PER_PASS):
        if processed_cols:
            counts = materialize(counts)
            frequent_keys = (
                _sum_counts(counts, processed_cols)
                .filter(F.col("rows") >= min_rows)
                .select(*processed_cols)
            )
            counts = join_dimension(
                counts, materialize(frequent_keys), processed_cols, "left_semi"
            )
        counts = _sum_counts(_explode_condition_subsets(counts, batch), attributes)
        processed_cols += batch
    return counts.filter(F.col("rows") >= min_rows)


def _rate_exceeds(
    hits: Column, rows: Column, other_hits: Column, other_rows: Column
) -> Column:
    """Return whether one rate exceeds another, using exact arithmetic; false if either has no rows."""
    wide_type = "decimal(19,0)"
    return hits.cast(wide_type) * other_rows.cast(wide_type) > other_hits.cast(
        wide_type
    ) * rows.cast(wide_type)


def search_rules(
    df: DataFrame,
    outcome_col: str,
    attributes: Sequence[str],
    is_holdout: Column,
    min_rows: int = 30,
    min_share: float = 0.005,
) -> DataFrame:
    """Find every frequent rule whose outcome ``rate`` falls if any of its conditions are dropped.

    Rules are mined from the training rows (where ``is_holdout`` is false) and must meet both
    ``min_rows`` and ``min_share`` there. ``rows`` and ``hits`` are training counts; ``held_rows``
    and ``held_hits`` are holdout counts. A rule is ``confirmed`` if its holdout rate exceeds the
    overall holdout rate. Null values never satisfy a condition.
    """
    predicates = (
        ~is_holdout,
        ~is_holdout & F.col(outcome_col),
        is_holdout,
        is_holdout & F.col(outcome_col),
    )
    count_exprs = (
        F.count_if(predicate).alias(name)
        for name, predicate in zip(_COUNT_COLUMNS, predicates, strict=True)
    )
    counts = materialize(df.groupBy(*attributes).agg(*count_exprs))
    overall = collect_single_row(_sum_counts(counts, []))
    min_support = max(min_rows, math.ceil(Fraction(str(min_share)) * overall.rows), 1)
    rules = materialize(_find_frequent_rules(counts, attributes, min_support))

    def is_above_overall(hits_col: str, rows_col: str) -> Column:
        return _rate_exceeds(
            F.col(hits_col),
            F.col(rows_col),
            F.lit(overall[hits_col]),
            F.lit(overall[rows_col]),
        )

    candidates = rules.filter(is_above_overall("hits", "rows"))
    subrules = _explode_condition_subsets(
        candidates.select(F.struct("*").alias("_rule"), *attributes), attributes
    )
    exceeds_subrule = _rate_exceeds(
        *map(F.col, ("_rule.hits", "_rule.rows", "hits", "rows"))
    )
    return (
        join_dimension(subrules.filter("_dropped > 0"), rules, attributes)
        .groupBy("_rule")
        .agg(F.every(exceeds_subrule).alias("needs_every_condition"))
        .filter("needs_every_condition")
        .select("_rule.*")
        .select(
            *attributes,
            *_COUNT_COLUMNS[:2],
            safe_divide("hits", "rows").alias("rate"),
            *_COUNT_COLUMNS[2:],
            is_above_overall("held_hits", "held_rows").alias("confirmed"),
        )
    )
