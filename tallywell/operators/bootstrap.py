"""Confidence intervals for experiment lifts using the Poisson bootstrap (Chamandy et al., 2012).

Resampling gives each participant a weight that is approximately Poisson(1). Here the weight is
derived from a hash of the participant and replicate, so each task aggregates all replicates of its
rows in one pass, and the result is independent of row order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName
from tallywell.functions.numeric import as_double, lift, safe_divide, total
from tallywell.operators.joins import force_repartition

REPLICATES = 2000

# The probability of a larger weight is below 1e-13.
_MAX_WEIGHT = 15

# Maps each metric name to the (numerator, denominator) columns of a ratio of sums.
# A denominator of None means the participant count.
RatioMetrics = Mapping[str, tuple[str, str | None]]


def poisson_weight(unit_col: ColumnOrName, replicate: ColumnOrName) -> Column:
    """Return a unit's resampling weight: the inverse Poisson CDF of the unit and replicate hash."""
    hash_value = F.xxhash64(unit_col, replicate)
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_WEIGHT))
    return sum((hash_value >= int((prob - 0.5) * 2**64)).cast("int") for prob in cdf)


def replicate_lifts(
    units: DataFrame,
    unit_col: str,
    metrics: RatioMetrics,
    by: Sequence[str],
    replicates: int,
) -> DataFrame:
    """Compute n_a, n_b, value_a, value_b and ``lift`` per group, ``replicate`` and ``metric``.

    ``units`` has one row per ``unit_col`` value, with ``in_b`` indicating the variant. Null measures
    are treated as 0. Replicate 0 is the original sample.
    """
    measures = sorted({name for pair in metrics.values() for name in pair if name})
    # Decimals scaled to whole numbers sum exactly as doubles, which is much faster than summing decimals.
    scales = {
        name: 10 ** getattr(units.schema[name].dataType, "scale", 0)
        for name in measures
    }
    scaled_measures = {
        name: as_double(F.col(name) * scale) for name, scale in scales.items()
    }
    weight = F.when(F.col("replicate") == 0, 1).otherwise(F.col("_drawn"))
    weighted_sums = (
        force_repartition(units.withColumns(scaled_measures), unit_col)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .withColumn("_drawn", poisson_weight(unit_col, "replicate"))
        .groupBy(*by, "replicate", "in_b")
        .agg(
            F.sum(weight).alias("_n"),
            *(F.sum(weight * F.col(c)).alias(c) for c in measures),
        )
    )

    def sum_variant(name: str | None, variant: str) -> Column:
        variant_total = total(
            F.when(F.col("in_b") == (variant == "b"), F.col(name or "_n"))
        )
        return variant_total / scales[name] if name else variant_total

    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            *(sum_variant(None, variant).alias(f"n_{variant}") for variant in "ab"),
            *(
                safe_divide(
                    sum_variant(numerator, variant), sum_variant(denominator, variant)
                ).alias(f"value_{variant}")
                for variant in "ab"
            ),
        )
        for metric, (numerator, denominator) in metrics.items()
    )
    replicates_df = weighted_sums.groupBy(*by, "replicate").agg(
        F.array(*metric_structs).alias("values")
    )
    metrics_df = replicates_df.select(*by, "replicate", F.inline_outer("values"))
    return metrics_df.withColumn("lift", lift("value_b", "value_a"))


def lift_intervals(
    units: DataFrame,
    unit_col: str,
    metrics: RatioMetrics,
    by: Sequence[str] = (),
    replicates: int = REPLICATES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the observed ``replicate_lifts`` rows with percentile bounds ``ci_low`` and ``ci_high``.

    Replicates with an undefined lift are skipped, and the interval is null if and only if the observed
    lift is null. Integers and decimals are summed exactly up to 15 digits, so reruns are deterministic.
    """
    is_observed = F.col("replicate") == 0
    observed_cols = ("n_a", "n_b", "value_a", "value_b", "lift")
    lifts = (
        replicate_lifts(units, unit_col, metrics, by, replicates)
        .groupBy(*by, "metric")
        .agg(
            *(
                F.max(F.when(is_observed, F.col(name))).alias(name)
                for name in observed_cols
            ),
            F.sort_array(F.collect_list(F.when(~is_observed, F.col("lift")))).alias(
                "drawn"
            ),
        )
    )

    def percentile(q: float) -> Column:
        index = F.round(q * (F.size("drawn") - 1)).cast("int")
        return F.when(F.isnotnull("lift"), F.coalesce(F.get("drawn", index), "lift"))

    tail_prob = (1 - confidence) / 2
    bounds = {"ci_low": percentile(tail_prob), "ci_high": percentile(1 - tail_prob)}
    return lifts.withColumns(bounds).drop("drawn")
