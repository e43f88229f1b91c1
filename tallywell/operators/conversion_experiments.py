"""Significance tests and power analysis for conversion-rate experiments."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import lift, safe_divide, meets_threshold
from tallywell.operators.enrolment import get_clean_participants, filter_to_test_window
from tallywell.operators.funnels import funnel_by_arm
from tallywell.operators.horizons import flag_actions_within_horizon
from tallywell.operators.reshape import explode_structs, make_struct, stack_labels
from tallywell.operators.significance import ALPHA, apply_bonferroni, z_test

_STEP_KEYS = ["step", "event_type"]


def experiment_funnel(
    events: DataFrame,
    enrolments: DataFrame,
    test_name: str,
    arms: tuple[str, ...],
    steps: Sequence[str],
    days: int | None = None,
) -> DataFrame:
    """Compute ``funnel_by_arm`` for one test's clean participants, with rows for all ``arms``."""
    participants = get_clean_participants(enrolments, test_name, arms)
    events = filter_to_test_window(events, enrolments, test_name, days)
    expected_groups = [{"test_name": test_name, "arm": arm} for arm in arms]
    return funnel_by_arm(events, participants, steps, days, expected_groups)


def evaluate_expected_lift(
    arm_funnel: DataFrame,
    control: str,
    treatment: str,
    min_lift: float,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the treatment's lift and z-test at each step of an ``experiment_funnel``.

    ``effect_met`` is true when the lift is both significant and at least ``min_lift``.
    """
    tests = z_test(
        arm_funnel,
        "users",
        "participants",
        "arm",
        control,
        treatment,
        _STEP_KEYS,
        alpha,
    )
    observed_lift = lift(safe_divide("users_b", "n_b"), safe_divide("users_a", "n_a"))
    effect_met = F.coalesce(
        F.col("reject") & meets_threshold(observed_lift, min_lift), F.lit(False)
    )
    return tests.withColumns({"lift": observed_lift, "effect_met": effect_met}).select(
        *_STEP_KEYS,
        "n_a",
        "n_b",
        "users_a",
        "users_b",
        "lift",
        "z",
        "p_value",
        "effect_met",
    )


def analyze_power(
    arm_funnel: DataFrame,
    control: str,
    treatment: str,
    min_lift: float,
    alpha: float = ALPHA,
    power: float = 0.8,
) -> DataFrame:
    """Check whether an ``experiment_funnel`` has a large enough sample to detect ``min_lift``.

    Given the control rate at each step, ``detectable_lift`` is the minimum detectable effect (MDE)
    at the current arm sizes and ``power``, and ``needed_per_arm`` is the size two equal arms need
    to detect ``min_lift``. If ``large_enough`` is false, a non-significant result warrants a rerun.
    Variances are unpooled. An estimate is null if the lifted rate would exceed 1, or if the
    control rate is 0 or 1.
    """
    z_sum = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    rate = safe_divide("users_a", "n_a")
    variance = F.nullif(rate * (1 - rate), F.lit(0))
    target_rate = rate * (1 + min_lift)
    required_n = safe_divide(
        z_sum**2 * (variance + target_rate * (1 - target_rate)), (rate * min_lift) ** 2
    )
    # Solve for the absolute MDE g: g^2 = z_sum^2 (variance / n_a + (rate + g)(1 - rate - g) / n_b).
    weight_a, weight_b = (
        safe_divide(F.lit(z_sum**2), size_col) for size_col in ("n_a", "n_b")
    )
    half_linear_coef = weight_b * (0.5 - rate)
    discriminant = half_linear_coef**2 + (1 + weight_b) * variance * (
        weight_a + weight_b
    )
    absolute_mde = (half_linear_coef + F.sqrt(discriminant)) / (1 + weight_b)
    relative_mde = F.when(rate + absolute_mde <= 1, safe_divide(absolute_mde, rate))
    return z_test(
        arm_funnel, "users", "participants", "arm", control, treatment, _STEP_KEYS
    ).select(
        *_STEP_KEYS,
        "n_a",
        "n_b",
        rate.alias("control_rate"),
        relative_mde.alias("detectable_lift"),
        F.when(target_rate <= 1, F.ceil(required_n)).alias("needed_per_arm"),
        F.coalesce(relative_mde <= min_lift, F.lit(False)).alias("large_enough"),
    )


def aa_test(
    arm_funnel: DataFrame, controls: tuple[str, str], alpha: float = ALPHA
) -> DataFrame:
    """Compare two control arms at every step, with a Bonferroni correction across all tests.

    Both arms saw the same product, so ``controls_differ`` suggests a faulty experiment setup.
    """
    tests = z_test(arm_funnel, "users", "participants", "arm", *controls, _STEP_KEYS)
    return apply_bonferroni(tests, alpha=alpha).withColumnRenamed(
        "reject", "controls_differ"
    )


def compare_arms(
    arm_funnel: DataFrame,
    comparisons: Mapping[str, tuple[Sequence[str], Sequence[str]]],
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare each pair of pooled arms at every step, Bonferroni-corrected across all tests."""
    pool_memberships = explode_structs(
        make_struct(comparison=name, side=side, member=arm)
        for name, pools in comparisons.items()
        for side, pool in zip("ab", pools)
        for arm in pool
    )
    labelled_df = arm_funnel.select("*", pool_memberships).filter(
        F.col("member") == F.col("arm")
    )
    tests = z_test(
        labelled_df,
        "users",
        "participants",
        "side",
        "a",
        "b",
        ["comparison", *_STEP_KEYS],
    )
    return apply_bonferroni(tests, alpha=alpha)


def aab_test(
    arm_funnel: DataFrame,
    controls: tuple[str, str],
    treatment: str,
    pooled_name: str = "A",
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the controls with each other, then with the treatment, both separately and pooled."""
    control_1, control_2 = controls
    comparisons = {
        f"{control_1}-{control_2}": ([control_1], [control_2]),
        f"{control_1}-{treatment}": ([control_1], [treatment]),
        f"{control_2}-{treatment}": ([control_2], [treatment]),
        f"{pooled_name}-{treatment}": (controls, [treatment]),
    }
    return compare_arms(arm_funnel, comparisons, alpha)


def segment_conversion_tests(
    participants: DataFrame,
    purchases: DataFrame,
    dims: Sequence[str],
    control: str,
    treatment: str,
    days: int | None = None,
) -> DataFrame:
    """Test purchase conversion per ``dimension`` and ``segment``, with one Bonferroni correction.

    ``participants`` must include ``dims``. A conversion is a purchase within ``days`` of enrolment.
    """
    counts = (
        flag_actions_within_horizon(
            participants, purchases, {"converted": F.lit(True)}, days
        )
        .groupBy("arm", *dims)
        .agg(F.count("*").alias("users"), F.count_if("converted").alias("buyers"))
    )
    segment_keys = ["dimension", "segment"]
    segments = stack_labels(counts, ["arm", "users", "buyers"], dims, *segment_keys)
    return apply_bonferroni(
        z_test(segments, "buyers", "users", "arm", control, treatment, segment_keys)
    )
