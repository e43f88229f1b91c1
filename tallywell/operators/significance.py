"""Two-sided hypothesis tests. Each returns one row per ``by`` group, so many tests run in one job.

The samples are the rows whose ``arm`` column equals ``a`` or ``b``; a tuple pools several values.
Differences are a minus b. An empty sample or a zero standard error gives a null result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column
from tallywell.functions.distributions import normal_p_value, student_p_value
from tallywell.functions.numeric import (
    as_double,
    clamp,
    round_for_comparison,
    finite_or_null,
    safe_divide,
    sample_variance,
    total,
    has_multiple_values,
)
from tallywell.operators.ordering import with_running_stats
from tallywell.operators.pairs import pair_within_groups

ALPHA = 0.05

# Thresholds that determine when a t-test is unreliable and when variances should not be pooled.
SMALL_SAMPLE_THRESHOLD = 30
SKEWNESS_THRESHOLD = 1
UNEQUAL_VARIANCE_RATIO = 2

_STATISTIC_TOLERANCE = 1e-9


def is_significant(p_value: ColumnOrName, alpha: float = ALPHA) -> Column:
    """Return whether the p-value is below ``alpha``; false, not null, if the test could not be run."""
    return F.coalesce(as_column(p_value) < alpha, F.lit(False))


def _arm_values(value: ColumnOrName, arm: str, selected_arms: object) -> Column:
    arms = selected_arms if isinstance(selected_arms, tuple) else (selected_arms,)
    return F.when(F.col(arm).isin(*arms), finite_or_null(value))


def _moment_aggs(sample: Column, suffix: str = "") -> list[Column]:
    x = as_double(sample)
    return [
        F.count(x).alias(f"n{suffix}"),
        F.avg(x).alias(f"mean{suffix}"),
        sample_variance(x).alias(f"variance{suffix}"),
    ]


def _with_t_test(moments: DataFrame, equal_var: bool, prefix: str = "") -> DataFrame:
    n_a, n_b = F.col("n_a"), F.col("n_b")
    if equal_var:
        dof = as_double(n_a + n_b - 2)
        sum_squares = (n_a - 1) * F.zeroifnull("variance_a") + (n_b - 1) * F.zeroifnull(
            "variance_b"
        )
        se_squared = safe_divide(sum_squares, dof) * (
            safe_divide(F.lit(1), n_a) + safe_divide(F.lit(1), n_b)
        )
    else:
        se_sq_a = safe_divide("variance_a", n_a)
        se_sq_b = safe_divide("variance_b", n_b)
        se_squared = se_sq_a + se_sq_b
        dof = safe_divide(
            se_squared**2,
            safe_divide(se_sq_a**2, n_a - 1) + safe_divide(se_sq_b**2, n_b - 1),
        )
    t = safe_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se_squared))
    statistics = moments.withColumns(
        {
            f"{prefix}t": F.when(F.abs(t) <= _STATISTIC_TOLERANCE, 0.0).otherwise(t),
            f"{prefix}dof": F.when(t.isNotNull(), dof),
        }
    )
    return statistics.withColumn(
        f"{prefix}p_value", student_p_value(f"{prefix}t", f"{prefix}dof")
    )


def t_test(
    df: DataFrame,
    value: str,
    arm: str,
    a: object,
    b: object,
    by: Sequence[str] = (),
    equal_var: bool = True,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Student's t-test for independent samples, or Welch's t-test if ``equal_var=False``."""
    moments = df.groupBy(*by).agg(
        *_moment_aggs(_arm_values(value, arm, a), "_a"),
        *_moment_aggs(_arm_values(value, arm, b), "_b"),
    )
    tests = _with_t_test(moments, equal_var).drop("variance_a", "variance_b")
    return tests.withColumn("reject", is_significant("p_value", alpha))


def pairwise_t_tests(
    df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run Student's and Welch's t-tests between all ``group`` values with at least two observations.

    The data is aggregated to one row per value first, so only the aggregates are paired.
    """
    moments = (
        df.filter(F.col(group).isNotNull())
        .groupBy(*by, F.col(group).alias("group"))
        .agg(*_moment_aggs(finite_or_null(value)))
        .filter(F.col("n") >= 2)
    )
    pairs = pair_within_groups(moments, ["group"], by)
    tests = _with_t_test(
        _with_t_test(pairs, equal_var=True), equal_var=False, prefix="welch_"
    )
    return tests.select(
        *by,
        "group_a",
        "group_b",
        "n_a",
        "n_b",
        "t",
        "p_value",
        "welch_t",
        "welch_p_value",
    ).withColumn("reject", is_significant("p_value", alpha))


def mann_whitney(
    df: DataFrame,
    value: str,
    arm: str,
    a: object,
    b: object,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``u`` is the number of pairs in which a's value is greater, with ties counting as half. It is
    computed from per-value counts and a distributed running sum, which avoids a cross join.
    """
    counts = df.groupBy(*by, finite_or_null(value).alias("_value")).agg(
        F.count(_arm_values(value, arm, a)).alias("_a"),
        F.count(_arm_values(value, arm, b)).alias("_b"),
    )
    count_a = as_double("_a")
    count_b = as_double("_b")
    tie_count = count_a + count_b
    total_count = as_double("_a_total") + as_double("_b_total")
    sums = (
        with_running_stats(counts, by, ["_value"], sums=["_a", "_b"])
        .groupBy(*by)
        .agg(
            total("_a").alias("n_a"),
            total("_b").alias("n_b"),
            safe_divide(F.sum(count_a * F.col("_value")), F.sum("_a")).alias("mean_a"),
            safe_divide(F.sum(count_b * F.col("_value")), F.sum("_b")).alias("mean_b"),
            F.sum(count_a * (F.col("_b_before") + count_b / 2)).alias("u"),
            # N^3 - sum(t^3), rearranged to avoid catastrophic cancellation when nearly all values are tied.
            F.sum(
                tie_count * (total_count - tie_count) * (total_count + tie_count)
            ).alias("untied"),
        )
    )
    n_pairs = as_double("n_a") * F.col("n_b")
    n = as_double("n_a") + F.col("n_b")
    u_stddev = F.sqrt(n_pairs / 12 * safe_divide("untied", n * (n - 1)))
    corrected_diff = F.greatest(F.abs(F.col("u") - n_pairs / 2) - 0.5, F.lit(0.0))
    return (
        sums.withColumns(
            {
                "u": F.when(n_pairs > 0, F.col("u")),
                "z": safe_divide(corrected_diff, u_stddev),
            }
        )
        .withColumn("p_value", normal_p_value("z"))
        .withColumn("reject", is_significant("p_value", alpha))
        .drop("untied")
    )


def z_test(
    counts: DataFrame,
    successes: str,
    trials: str,
    arm: str,
    a: object,
    b: object,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a pooled two-proportion z-test without continuity correction.

    ``trials`` is summed into ``n_a`` and ``n_b``. ``successes`` is summed into columns of the same
    name with the suffixes ``_a`` and ``_b``.
    """
    successes_a = f"{successes}_a"
    successes_b = f"{successes}_b"
    sums = counts.groupBy(*by).agg(
        total(_arm_values(trials, arm, a)).alias("n_a"),
        total(_arm_values(trials, arm, b)).alias("n_b"),
        total(_arm_values(successes, arm, a)).alias(successes_a),
        total(_arm_values(successes, arm, b)).alias(successes_b),
    )
    p_pooled = safe_divide(
        F.col(successes_a) + F.col(successes_b), F.col("n_a") + F.col("n_b")
    )
    se = F.sqrt(
        p_pooled
        * (1 - p_pooled)
        * (safe_divide(F.lit(1), "n_a") + safe_divide(F.lit(1), "n_b"))
    )
    return (
        sums.withColumn(
            "z",
            safe_divide(
                safe_divide(successes_a, "n_a") - safe_divide(successes_b, "n_b"), se
            ),
        )
        .withColumn("p_value", normal_p_value("z"))
        .withColumn("reject", is_significant("p_value", alpha))
    )


def apply_bonferroni(
    tests: DataFrame, family: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Apply the Bonferroni correction and recompute ``reject`` from the adjusted p-value.

    ``p_adjusted`` is the p-value times the number of non-null p-values in the family, capped at 1.
    """
    n_tests = F.count("p_value").over(Window.partitionBy(*family))
    adjusted = tests.withColumn(
        "p_adjusted", clamp(F.col("p_value") * n_tests, 0.0, 1.0)
    )
    return adjusted.drop("reject").withColumn(
        "reject", is_significant("p_adjusted", alpha)
    )


def choose_test(
    df: DataFrame, value: str, arm: str, a: object, b: object, by: Sequence[str] = ()
) -> DataFrame:
    """Select the appropriate test ``method`` for each pair of samples.

    The method is ``none`` if either sample is empty, ``z_test`` for binary data, ``mann_whitney``
    if either is small or highly skewed, ``welch`` for unequal variances, and ``student`` otherwise.
    """
    x_a = as_double(_arm_values(value, arm, a))
    x_b = as_double(_arm_values(value, arm, b))
    skews = [
        F.when(has_multiple_values(x), F.abs(F.skewness(x))).otherwise(0.0)
        for x in (x_a, x_b)
    ]
    sample_stats = df.groupBy(*by).agg(
        *_moment_aggs(x_a, "_a"),
        *_moment_aggs(x_b, "_b"),
        F.greatest(*skews).alias("skew"),
        F.bool_and(F.coalesce(x_a, x_b).isin(0, 1)).alias("is_binary"),
    )
    min_n = F.least("n_a", "n_b")
    variances = ("variance_a", "variance_b")
    variance_ratio = safe_divide(F.least(*variances), F.greatest(*variances))
    method = (
        F.when(min_n == 0, "none")
        .when(F.col("is_binary"), "z_test")
        .when(
            (min_n < SMALL_SAMPLE_THRESHOLD)
            | (round_for_comparison("skew") > SKEWNESS_THRESHOLD),
            "mann_whitney",
        )
        .when(
            round_for_comparison(variance_ratio * UNEQUAL_VARIANCE_RATIO) < 1, "welch"
        )
        .otherwise("student")
    )
    return sample_stats.select(*by, "n_a", "n_b", method.alias("method"))
