"""Experiment enrolment: participant selection and checks against the experiment design.

``enrolments`` has ``user_id``, ``test_name``, ``arm`` and ``enrolled_on``, with any number of rows
per user.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.distributions import chi2_p_value
from tallywell.functions.numeric import safe_divide, total, has_multiple_values
from tallywell.operators.distinct import count_distinct_ids
from tallywell.operators.horizons import (
    flag_actions_within_horizon,
    filter_to_horizon_bounds,
)
from tallywell.operators.pairs import pair_within_groups
from tallywell.operators.reshape import explode_structs, make_struct
from tallywell.operators.significance import ALPHA, is_significant
from tallywell.workspace import materialize

EVEN_SPLIT = {"A": 1, "B": 1}


@dataclass(frozen=True)
class ExperimentSpec:
    """Design parameters and success criteria for a funnel experiment."""

    test_name: str
    opens: date
    closes: date
    steps: tuple[str, ...]
    control: str = "A"
    treatment: str = "B"
    horizon_days: int = 14
    min_audience: int = 500
    min_log_coverage: float = 0.95
    min_lift: float = 0.10
    alpha: float = ALPHA

    @property
    def arms(self) -> tuple[str, str]:
        """The control and treatment arm names."""
        return self.control, self.treatment


def get_clean_participants(
    enrolments: DataFrame,
    test_name: str | None = None,
    arms: tuple[str, ...] | None = None,
) -> DataFrame:
    """Return the earliest enrolment of each user assigned to exactly one arm of one test.

    ``test_name`` and ``arms`` filter the result; conflicts are still detected across all tests.
    """
    assignment = F.struct("test_name", "arm")
    users = enrolments.groupBy("user_id").agg(
        F.min(assignment).alias("placement"),
        has_multiple_values(assignment).alias("is_mixed"),
        F.min("enrolled_on").alias("enrolled_on"),
    )
    clean_users = users.filter(~F.col("is_mixed")).select(
        "user_id", "placement.*", "enrolled_on"
    )
    if test_name is not None:
        clean_users = clean_users.filter(F.col("test_name") == test_name)
    return clean_users if arms is None else clean_users.filter(F.col("arm").isin(*arms))


def filter_to_test_window(
    events: DataFrame, enrolments: DataFrame, test_name: str, days: int | None = None
) -> DataFrame:
    """Filter ``events`` to the date range covered by a test with a horizon of ``days`` days."""
    return filter_to_horizon_bounds(
        events, enrolments.filter(F.col("test_name") == test_name), days
    )


def audit_experiment(
    enrolments: DataFrame, events: DataFrame, spec: ExperimentSpec
) -> DataFrame:
    """Validate a test against its spec, returning the ``observed`` users and result per ``rule``.

    The audience must meet the minimum size and the minimum event log coverage within the horizon.
    Every user must be enrolled within the enrolment period, in one arm and in no other test.
    """
    in_test = F.col("test_name") == spec.test_name
    enrolment_date = F.when(in_test, F.col("enrolled_on"))
    audience = (
        enrolments.groupBy("user_id")
        .agg(
            F.min(enrolment_date).alias("enrolled_on"),
            F.bool_or(~enrolment_date.between(spec.opens, spec.closes)).alias(
                "enrolment_dates"
            ),
            has_multiple_values(F.when(in_test, F.col("arm"))).alias("several_arms"),
            F.bool_or(~in_test).alias("other_tests"),
        )
        .filter(F.col("enrolled_on").isNotNull())
    )
    events = filter_to_test_window(
        events, enrolments, spec.test_name, spec.horizon_days
    )
    flagged = flag_actions_within_horizon(
        audience, events, {"log_coverage": F.lit(True)}, spec.horizon_days
    )
    violations = ("enrolment_dates", "several_arms", "other_tests")
    counts = flagged.agg(
        F.count("*").alias("audience_size"),
        *(F.count_if(rule).alias(rule) for rule in (*violations, "log_coverage")),
    )
    min_logged_users = F.col("audience_size") * F.lit(
        Decimal(str(spec.min_log_coverage))
    )
    checks = {
        "audience_size": F.col("audience_size") >= spec.min_audience,
        **{rule: F.col(rule) == 0 for rule in violations},
        "log_coverage": F.col("log_coverage") >= min_logged_users,
    }
    return counts.select(
        explode_structs(
            make_struct(rule=rule, observed=F.col(rule), passed=passed)
            for rule, passed in checks.items()
        )
    )


def check_sample_ratio(
    enrolments: DataFrame,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    default_weights: Mapping[str, float] = EVEN_SPLIT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) with a chi-squared test.

    ``weights`` maps a test to its planned arms and relative weights. Unplanned arms are ignored.
    """

    def to_map_column(arm_weights: Mapping[str, float]) -> Column:
        return F.map_from_arrays(
            F.lit(list(arm_weights)), F.lit([float(w) for w in arm_weights.values()])
        )

    weight_overrides = (
        F.when(F.col("test_name") == name, to_map_column(split))
        for name, split in (weights or {}).items()
    )
    planned_arms = F.explode(
        F.coalesce(*weight_overrides, to_map_column(default_weights))
    )
    arm_counts = (
        count_distinct_ids(enrolments, ["test_name", "arm"], {"users": "user_id"})
        .select("*", planned_arms.alias("planned", "weight"))
        .groupBy("test_name", "planned", "weight")
        .agg(
            total(F.when(F.col("arm") == F.col("planned"), F.col("users"))).alias(
                "users"
            )
        )
    )
    window = Window.partitionBy("test_name")
    expected = (
        F.sum("users").over(window) * F.col("weight") / F.sum("weight").over(window)
    )
    chi2_term = safe_divide((F.col("users") - F.col("expected")) ** 2, "expected")
    return (
        arm_counts.select(
            "test_name",
            F.col("planned").alias("arm"),
            "users",
            expected.alias("expected"),
        )
        .withColumns(
            {
                "chi2": F.sum(chi2_term).over(window),
                "dof": F.count("*").over(window) - 1,
            }
        )
        .withColumn("p_value", chi2_p_value("chi2", F.nullifzero("dof")))
        .withColumn("mismatch", is_significant("p_value", alpha))
        .drop("dof")
    )


def audience_overlap(enrolments: DataFrame) -> DataFrame:
    """Count the users shared by each pair of audiences, where an audience is one arm of one test.

    Users are pre-aggregated by their set of audiences, so pairs are generated from experiment arms
    rather than from user-level rows.
    """
    audiences = F.sort_array(F.collect_set(F.struct("test_name", "arm"))).alias(
        "audiences"
    )
    membership_counts = materialize(
        enrolments.groupBy("user_id").agg(audiences).groupBy("audiences").count()
    )
    exploded = membership_counts.withColumn("audience", F.explode("audiences"))
    sizes = exploded.groupBy("audience").agg(F.sum("count").alias("size"))
    overlaps = (
        exploded.withColumn("audience_b", F.explode("audiences"))
        .groupBy(F.col("audience").alias("audience_a"), "audience_b")
        .agg(F.sum("count").alias("in_both"))
    )
    pairs = pair_within_groups(sizes, ["audience"]).join(
        overlaps, ["audience_a", "audience_b"], "left"
    )
    in_both = F.zeroifnull("in_both")
    return pairs.select(
        F.col("audience_a.test_name").alias("test_a"),
        F.col("audience_a.arm").alias("arm_a"),
        F.col("audience_b.test_name").alias("test_b"),
        F.col("audience_b.arm").alias("arm_b"),
        in_both.alias("in_both"),
        (F.col("size_a") - in_both).alias("only_a"),
        (F.col("size_b") - in_both).alias("only_b"),
        (F.col("size_a") + F.col("size_b") - in_both).alias("in_either"),
    )
