"""Sequential A/B testing with the mixture sequential probability ratio test (mSPRT).

Repeating a fixed-horizon test every day inflates the false positive rate. The mSPRT averages the
likelihood ratio of the difference in means over a normal prior (Johari et al., "Always Valid
Inference", 2022). Under the null hypothesis the ratio is a martingale, so the probability that it
ever reaches 1/alpha is at most alpha, however often it is checked.

``outcomes`` has one row per participant: ``in_b``, the ``outcome`` and the date ``dt`` on which it
is final. Outcomes are aggregated by day first, so each window sees only one row per calendar day.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of
from tallywell.functions.distributions import MIN_P_VALUE, normal_p_value
from tallywell.functions.numeric import as_double, finite_or_null, safe_divide, total
from tallywell.operators.cleaning import drop_duplicate_rows
from tallywell.operators.joins import force_repartition
from tallywell.operators.significance import ALPHA, is_significant


@dataclass(frozen=True)
class StoppingRule:
    """Parameters that determine when a sequential test may stop.

    ``prior_variance`` is roughly the square of the expected difference; it affects time to detection
    but not the false positive rate. ``min_size`` is the number of participants an arm needs before
    its variance estimate is considered reliable.
    """

    prior_variance: float = 0.01
    min_size: int = 30
    alpha: float = ALPHA


def add_order_outcomes(
    purchases: DataFrame, participants: DataFrame, days: int
) -> DataFrame:
    """Add each participant's order count in their first ``days`` days as ``outcome``.

    ``dt`` is the last day of that period. Orders are pre-aggregated by user and day so that heavy
    buyers cannot skew the join.
    """
    orders = drop_duplicate_rows(purchases, "order_id", ["user_id", "ts"])
    daily_orders = (
        orders.groupBy("user_id", date_of("ts"))
        .count()
        .toDF("user_id", "_day", "_orders")
    )
    orders_in_period = F.when(
        F.datediff("_day", "enrolled_on").between(0, days - 1), F.col("_orders")
    )
    return (
        participants.join(daily_orders, "user_id", "left")
        .groupBy(*participants.columns)
        .agg(total(orders_in_period).alias("outcome"))
        .withColumn("dt", F.date_add("enrolled_on", days - 1))
    )


def _cumulative_stats(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute daily cumulative arm sizes and means, their ``difference`` and its ``variance``."""
    value = finite_or_null(as_double("outcome"))
    arm_values = {"a": F.when(~F.col("in_b"), value), "b": F.when(F.col("in_b"), value)}
    daily = outcomes.groupBy(*by, "dt").agg(
        *(
            F.struct(
                F.count(arm_value).alias("n"),
                F.sum(arm_value).alias("sum"),
                F.sum(arm_value * arm_value).alias("squares"),
                F.min(arm_value).alias("least"),
                F.max(arm_value).alias("most"),
            ).alias(arm)
            for arm, arm_value in arm_values.items()
        )
    )
    running_window = Window.partitionBy(*by).orderBy("dt")
    sizes, means, variances = {}, {}, []
    for arm in arm_values:
        n, value_sum, sum_of_squares = (
            F.sum(f"{arm}.{c}").over(running_window) for c in ("n", "sum", "squares")
        )
        has_variance = F.min(f"{arm}.least").over(running_window) < F.max(
            f"{arm}.most"
        ).over(running_window)
        sizes[f"n_{arm}"], means[f"mean_{arm}"] = n, safe_divide(value_sum, n)
        variances.append(
            F.when(
                has_variance, (sum_of_squares - value_sum * value_sum / n) / (n - 1) / n
            ).otherwise(0)
        )
    moments = daily.withColumns(
        {**sizes, **means, "variance": variances[0] + variances[1]}
    )
    return moments.drop(*arm_values).withColumn(
        "difference", F.col("mean_b") - F.col("mean_a")
    )


def _variance_if_reliable(rule: StoppingRule) -> Column:
    is_reliable = (F.least("n_a", "n_b") >= rule.min_size) & (F.col("variance") > 0)
    return F.when(is_reliable, F.col("variance"))


def sequential_test(
    outcomes: DataFrame, by: Sequence[str], rule: StoppingRule = StoppingRule()
) -> DataFrame:
    """Return cumulative arm stats, an always-valid ``p_value`` and a ``decision`` per group and day.

    The p-value is non-increasing. The decision is ``continue`` until the p-value drops below alpha,
    then stays ``a_wins`` or ``b_wins``, depending on which arm led that day. ``fixed_p_value`` is
    the day's fixed-horizon z-test, which is valid only if that day was the planned end date.
    """
    difference = F.col("difference")
    prior_variance = rule.prior_variance
    variance = _variance_if_reliable(rule)
    shrinkage = variance / (variance + prior_variance)
    log_likelihood_ratio = (
        F.ln(shrinkage)
        + prior_variance / (variance + prior_variance) * difference**2 / variance
    ) / 2

    running_window = Window.partitionBy(*by).orderBy("dt")
    running_p_value = F.exp(
        -F.greatest(F.max(log_likelihood_ratio).over(running_window), F.lit(0.0))
    )
    with_p_values = _cumulative_stats(outcomes, by).withColumns(
        {
            "p_value": F.when(running_p_value < MIN_P_VALUE, 0.0).otherwise(
                running_p_value
            ),
            "fixed_p_value": normal_p_value(difference / F.sqrt(variance)),
        }
    )
    leader = F.when(difference > 0, "b_wins").otherwise("a_wins")
    winner = F.first(
        F.when(is_significant("p_value", rule.alpha), leader), ignorenulls=True
    )
    decision = F.coalesce(winner.over(running_window), F.lit("continue"))
    return with_p_values.withColumn("decision", decision).drop("variance", "difference")


def effect_bounds(
    outcomes: DataFrame,
    by: Sequence[str],
    margin: float,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Return the cumulative ``difference`` and its confidence sequence per group and day.

    The interval from ``ci_low`` to ``ci_high`` contains every difference that the day's likelihood
    ratio does not reject, so it covers the true difference on all days simultaneously with
    probability at least 1 - alpha. It is null until the variance estimate is reliable.

    The ``decision`` matches ``sequential_test`` unless an interval first falls within ``margin`` of
    zero. It is then ``no_difference``, which stops a test that would otherwise keep running.
    """
    variance = _variance_if_reliable(rule)
    difference = F.col("difference")
    prior_variance = rule.prior_variance
    log_term = F.log1p(prior_variance / variance) - 2 * math.log(rule.alpha)
    half_width = F.sqrt(
        variance * (variance + prior_variance) / prior_variance * log_term
    )
    ci_low = difference - half_width
    ci_high = difference + half_width
    daily_decision = (
        F.when(ci_low > 0, "b_wins")
        .when(ci_high < 0, "a_wins")
        .when((ci_low > -margin) & (ci_high < margin), "no_difference")
    )
    first_decision = F.first(daily_decision, ignorenulls=True).over(
        Window.partitionBy(*by).orderBy("dt")
    )
    result_columns = {
        "ci_low": ci_low,
        "ci_high": ci_high,
        "decision": F.coalesce(first_decision, F.lit("continue")),
    }
    with_bounds = _cumulative_stats(outcomes, by).withColumns(result_columns)
    return with_bounds.select(*by, "dt", "n_a", "n_b", "difference", *result_columns)


def false_stop_rates(
    outcomes: DataFrame,
    by: Sequence[str],
    num_splits: int,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Estimate false positive rates from ``num_splits`` hash-based A/A splits, each tested daily.

    All users in a group must have had the same treatment, so that any winner is a false positive.
    ``false_stop_rate`` is the share of splits in which the stopping rule declares a winner and
    should be at most alpha; ``peeking_rate`` is the same share for a z-test repeated every day.
    """
    aa_splits = (
        force_repartition(outcomes, "user_id")
        .withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(num_splits))))
        .withColumn("in_b", F.xxhash64("user_id", "split") < 0)
    )
    split_results = (
        sequential_test(aa_splits, [*by, "split"], rule)
        .groupBy(*by, "split")
        .agg(
            F.max(F.col("n_a") + F.col("n_b")).alias("users"),
            F.count("*").alias("looks"),
            *(F.min(name).alias(name) for name in ("p_value", "fixed_p_value")),
        )
    )
    p_value_cols = {"false_stop_rate": "p_value", "peeking_rate": "fixed_p_value"}
    return split_results.groupBy(*by, "users", "looks").agg(
        *(
            F.avg(is_significant(p, rule.alpha).cast("int")).alias(name)
            for name, p in p_value_cols.items()
        )
    )
