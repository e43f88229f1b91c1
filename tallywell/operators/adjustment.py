"""Variance reduction for experiments using pre-experiment covariates (CUPED).

Past behaviour, such as earlier purchases, explains much of an outcome's variance. CUPED subtracts
the part predicted by pre-enrolment covariates (Deng et al., 2013). The treatment cannot affect those
covariates, so the expected difference between variants is unchanged while its variance decreases.

Participants are aggregated in one pass into per-variant means and covariances. The least-squares fit
then partials out one covariate at a time from those moments, so many tests can be adjusted at once.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of
from tallywell.functions.distributions import normal_p_value
from tallywell.functions.numeric import (
    as_double,
    finite_or_null,
    safe_divide,
    total,
    has_multiple_values,
)
from tallywell.operators.reshape import to_aliased_columns, explode_structs, make_struct

_SIDES = "ab"

# Residual variance below this fraction of the original variance is treated as rounding error.
_ZERO_TOLERANCE = 1e-9


def add_period_activity(
    participants: DataFrame,
    events: DataFrame,
    aggregations: Mapping[str, Column],
    periods: Mapping[str, range],
) -> DataFrame:
    """Add a ``<name>_<period>`` column for each additive event aggregation and each period.

    A period is a range of day offsets from ``enrolled_on``, negative before enrolment. The value is 0
    if there are no events. Events are pre-aggregated per user and day to avoid skew in the join.
    """
    daily_totals = events.groupBy("user_id", date_of("ts").alias("_day")).agg(
        F.struct(*to_aliased_columns(aggregations)).alias("_sums")
    )
    day_offset = F.datediff("_day", "enrolled_on")
    period_aggs = {
        f"{name}_{period}": total(
            F.when(day_offset.between(days[0], days[-1]), F.col("_sums")[name])
        )
        for name in aggregations
        for period, days in periods.items()
    }
    joined = participants.join(daily_totals, "user_id", "left")
    return joined.groupBy(*participants.columns).agg(*to_aliased_columns(period_aggs))


def _pairs(start: int, stop: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(start, stop), 2))


def _compute_moments(df: DataFrame, by: Sequence[str], n_vars: int) -> DataFrame:
    """Compute each variant's count (n), means (m0, ...) and co-moments (s0_0, ...) of v0, v1, ..."""
    moments = {"n": F.count("*"), **{f"m{i}": F.avg(f"v{i}") for i in range(n_vars)}}
    for i, j in _pairs(0, n_vars):
        comoment = F.covar_pop(f"v{i}", f"v{j}") * F.count("*")
        moments[f"s{i}_{j}"] = F.when(
            has_multiple_values(f"v{i}") & has_multiple_values(f"v{j}"), comoment
        ).otherwise(0)
    variant_moments = df.groupBy(*by, "in_b").agg(*to_aliased_columns(moments))
    return variant_moments.groupBy(*by).agg(
        *(
            F.expr(
                f"max({name}) FILTER (WHERE in_b = {variant == 'b'}) AS {name}_{variant}"
            )
            for name in moments
            for variant in _SIDES
        ),
        *(F.sum(f"s{i}_{i}").alias(f"spread{i}") for i in range(n_vars)),
    )


def _partial_out(moments: DataFrame, k: int, n_vars: int) -> DataFrame:
    """Regress variable ``k`` out of the later variables' moments using pooled within-variant slopes."""
    residual_ss = f"(s{k}_{k}_a + s{k}_{k}_b)"
    has_variance = f"{residual_ss} > {_ZERO_TOLERANCE} * spread{k}"
    slopes = {
        f"t{i}": F.expr(
            f"if({has_variance}, (s{k}_{i}_a + s{k}_{i}_b) / {residual_ss}, 0)"
        )
        for i in range(k + 1, n_vars)
    }
    explained = {}
    for variant in _SIDES:
        explained |= {
            f"m{i}_{variant}": f"t{i} * m{k}_{variant}" for i in range(k + 1, n_vars)
        }
        for i, j in _pairs(k + 1, n_vars):
            explained[f"s{i}_{j}_{variant}"] = (
                f"t{i} * s{k}_{j}_{variant} + t{j} * s{k}_{i}_{variant} - t{i} * t{j} * s{k}_{k}_{variant}"
            )
    residuals = {name: F.expr(f"{name} - ({term})") for name, term in explained.items()}
    return moments.withColumns(slopes).withColumns(residuals)


def adjusted_differences(
    units: DataFrame,
    outcomes: Mapping[str, str],
    covariates: Sequence[str],
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the raw and adjusted difference in means (B - A) per group and outcome ``metric``.

    ``units`` has one row per participant, with ``in_b`` indicating the variant. The result has n_a,
    n_b, raw_difference, the adjusted ``difference`` with ci_low, ci_high and p_value, and
    ``variance_reduction``, which equals the fraction of the sample size saved by the adjustment.

    Rows with a missing variant or outcome are dropped, and missing covariates are filled with 0.
    Covariates that are constant or collinear with earlier ones are ignored. The interval is null if
    a variant has fewer than two participants, and the p-value is null if no variance remains.
    """
    outcome_idx = len(covariates)
    covariate_cols = {
        f"v{i}": F.zeroifnull(finite_or_null(as_double(name)))
        for i, name in enumerate(covariates)
    }
    exploded_outcomes = explode_structs(
        make_struct(
            metric=metric, **{f"v{outcome_idx}": finite_or_null(as_double(column))}
        )
        for metric, column in outcomes.items()
    )
    observations = units.select(
        *by, "in_b", *to_aliased_columns(covariate_cols), exploded_outcomes
    ).dropna(subset=["in_b", f"v{outcome_idx}"])
    mean_diff = F.col(f"m{outcome_idx}_b") - F.col(f"m{outcome_idx}_a")
    variance = sum(
        safe_divide(
            f"s{outcome_idx}_{outcome_idx}_{variant}", F.col(f"n_{variant}") - 1
        )
        / F.col(f"n_{variant}")
        for variant in _SIDES
    )
    moments = _compute_moments(observations, [*by, "metric"], outcome_idx + 1)
    moments = moments.withColumns(
        {"raw_difference": mean_diff, "raw_variance": variance}
    )
    for covariate_idx in range(outcome_idx):
        moments = _partial_out(moments, covariate_idx, outcome_idx + 1)

    adjusted_variance = F.when(
        variance <= _ZERO_TOLERANCE * F.col("raw_variance"), 0.0
    ).otherwise(variance)
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(
        adjusted_variance
    )
    return moments.select(
        *by,
        "metric",
        *(F.zeroifnull(f"n_{variant}").alias(f"n_{variant}") for variant in _SIDES),
        "raw_difference",
        mean_diff.alias("difference"),
        (mean_diff - margin_of_error).alias("ci_low"),
        (mean_diff + margin_of_error).alias("ci_high"),
        normal_p_value(safe_divide(mean_diff, F.sqrt(adjusted_variance))).alias(
            "p_value"
        ),
        (1 - safe_divide(adjusted_variance, "raw_variance")).alias(
            "variance_reduction"
        ),
    )
