"""A/B test analyses for the shopping app's recommender, checkout and font experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators import (
    adjustment,
    bootstrap,
    conversion_experiments,
    enrolment,
    funnels,
    revenue_experiments,
    sequential,
)
from tallywell.operators.acquisition import (
    FIRST_TOUCH_ATTRIBUTES,
    deduplicate_orders,
    get_first_visits,
)
from tallywell.operators.cleaning import dedup_exact, drop_duplicate_rows
from tallywell.operators.enrolment import (
    ExperimentSpec,
    get_clean_participants,
    filter_to_test_window,
)
from tallywell.operators.horizons import join_within_horizon
from tallywell.operators.joins import find_hot_keys
from tallywell.operators.outliers import drop_anomalous_users
from tallywell.operators.sequential import StoppingRule
from tallywell.plans.marketing import AS_OF
from tallywell.plans.product import SALES_FUNNEL
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish, publish_all
from tallywell.workspace import materialize, new_run_folder

RECOMMENDER = ExperimentSpec(
    test_name="recommender",
    opens=date(2023, 11, 13),
    closes=date(2023, 12, 24),
    steps=("product_page", "cart", "purchase"),
)

REVENUE_TEST = "checkout"
REVENUE_ARMS = ("A", "B")

FONT_TEST = "fonts"
FONT_CONTROLS = ("A1", "A2")
FONT_TREATMENT = "B"

# Traffic allocation weights for tests that do not use an even A/B split.
PLANNED_SPLITS = {FONT_TEST: {"A1": 1, "A2": 1, "B": 1}}

# Analyses that cover all tests compare this arm against the other arms pooled as the control.
TREATMENT = "B"

LIFT_METRICS = {
    "orders_per_visitor": ("orders", None),
    "revenue_per_visitor": ("revenue", None),
    "avg_order": ("revenue", "orders"),
}


def _load_revenue_test(
    spark: SparkSession, data_dir: str, test_name: str
) -> tuple[DataFrame, DataFrame]:
    """Load the orders and participants of a revenue test."""
    enrolments = read_table(spark, data_dir, "enrolments")
    participants = materialize(
        get_clean_participants(enrolments, test_name, REVENUE_ARMS)
    )
    purchases = filter_to_test_window(
        read_table(spark, data_dir, "purchases"), enrolments, test_name
    )
    return revenue_experiments.participant_orders(purchases, participants), participants


def experiment_audit(
    spark: SparkSession, data_dir: str, *, spec: ExperimentSpec = RECOMMENDER
) -> DataFrame:
    """Validate a test against its specification (the recommender test by default)."""
    enrolments = read_table(spark, data_dir, "enrolments")
    return enrolment.audit_experiment(
        enrolments, read_table(spark, data_dir, "app_log"), spec
    )


def traffic_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) against its planned traffic split."""
    return enrolment.check_sample_ratio(
        read_table(spark, data_dir, "enrolments"), PLANNED_SPLITS
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the audience overlap between pairs of arms, within and across tests."""
    return enrolment.audience_overlap(read_table(spark, data_dir, "enrolments"))


def participant_events_in_horizon(
    spark: SparkSession, data_dir: str, *, days: int = 14
) -> DataFrame:
    """Return clean participants' events within ``days`` of enrolment, with days since enrolment.

    Events are deduplicated by ``event_id``, keeping the first record received.
    """
    log = read_table(spark, data_dir, "app_log").drop("platform", "props")
    events = dedup_exact(log, ["event_id"], ["received_at"]).drop(
        "received_at", "copies"
    )
    participants = get_clean_participants(read_table(spark, data_dir, "enrolments"))
    joined = join_within_horizon(
        events, participants, days, hot=find_hot_keys(log, ["user_id"])
    )
    return joined.select(
        "event_id", "user_id", "test_name", "arm", "ts", "event_type", "age_days"
    )


def funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales funnel of clean participants per experiment and arm."""
    participants = get_clean_participants(read_table(spark, data_dir, "enrolments"))
    return funnels.funnel_by_arm(
        read_table(spark, data_dir, "app_log"), participants, SALES_FUNNEL
    )


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales funnel step with the lowest conversion rate in each experiment arm."""
    return funnels.funnel_bottleneck(funnel_by_arm(spark, data_dir))


def segment_conversion_tests(
    spark: SparkSession, data_dir: str, *, spec: ExperimentSpec = RECOMMENDER
) -> DataFrame:
    """Test purchase conversion by channel, device and country, with Bonferroni correction."""
    enrolments = read_table(spark, data_dir, "enrolments")
    participants = get_clean_participants(enrolments, spec.test_name, spec.arms)
    purchases = read_table(spark, data_dir, "purchases")
    return conversion_experiments.segment_conversion_tests(
        participants.join(
            get_first_visits(read_table(spark, data_dir, "visits")), "user_id"
        ),
        filter_to_test_window(purchases, enrolments, spec.test_name, spec.horizon_days),
        FIRST_TOUCH_ATTRIBUTES,
        *spec.arms,
        spec.horizon_days,
    ).drop("reject")


def orders_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of orders per participant for each experiment and arm."""
    participants = get_clean_participants(read_table(spark, data_dir, "enrolments"))
    purchases = read_table(spark, data_dir, "purchases")
    orders = revenue_experiments.participant_orders(purchases, participants)
    return revenue_experiments.orders_per_visitor(orders, participants)


def orders_without_anomalous_users(
    spark: SparkSession, data_dir: str, *, quantile: float = 0.99
) -> DataFrame:
    """Return orders, excluding users whose order count or largest order is an outlier."""
    orders = deduplicate_orders(read_table(spark, data_dir, "purchases"))
    return drop_anomalous_users(orders, quantile)


def cumulative_ab_metrics(
    spark: SparkSession, data_dir: str, *, test_name: str = REVENUE_TEST
) -> DataFrame:
    """Compute a revenue test's cumulative visitors, buyers, orders and revenue per arm and day."""
    orders, participants = _load_revenue_test(spark, data_dir, test_name)
    return revenue_experiments.cumulative_metrics(orders, participants, REVENUE_ARMS)


def daily_relative_lift(
    spark: SparkSession, data_dir: str, *, test_name: str = REVENUE_TEST
) -> DataFrame:
    """Compute the daily cumulative lift of arm B over arm A, to show whether it has stabilized."""
    daily_metrics = cumulative_ab_metrics(spark, data_dir, test_name=test_name)
    return revenue_experiments.relative_lift(daily_metrics, *REVENUE_ARMS)


def _load_participant_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    participants = get_clean_participants(read_table(spark, data_dir, "enrolments"))
    return participants.withColumn("in_b", F.col("arm") == TREATMENT)


def lift_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = bootstrap.REPLICATES,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap confidence intervals for each test's lift in orders, revenue and order value."""
    participants = materialize(_load_participant_sides(spark, data_dir))
    purchases = read_table(spark, data_dir, "purchases")
    buyers = (
        revenue_experiments.participant_orders(purchases, participants)
        .groupBy("user_id")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    users = participants.join(buyers, "user_id", "left")
    return bootstrap.lift_intervals(
        users, "user_id", LIFT_METRICS, ["test_name"], replicates, confidence
    )


def _load_complete_outcomes(
    spark: SparkSession, data_dir: str, days: int, as_of: date
) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    outcomes = sequential.add_order_outcomes(
        purchases, _load_participant_sides(spark, data_dir), days
    )
    return outcomes.filter(F.col("dt") < as_of)


def experiment_stopping_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 14,
    as_of: date = AS_OF,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Compute each experiment's daily stopping decision from always-valid sequential p-values.

    The outcome is a participant's order count in their first ``days`` days. Participants are
    included only once that window is complete.
    """
    outcomes = _load_complete_outcomes(spark, data_dir, days, as_of)
    return sequential.sequential_test(outcomes, ["test_name"], rule).drop(
        "fixed_p_value"
    )


def experiment_effect_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    margin: float = 0.05,
    days: int = 14,
    as_of: date = AS_OF,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Compute daily confidence bounds on each experiment's effect, with a stopping decision.

    A test stops for futility once the bounds lie within +/- ``margin`` orders per participant.
    """
    outcomes = _load_complete_outcomes(spark, data_dir, days, as_of)
    return sequential.effect_bounds(outcomes, ["test_name"], margin, rule)


def experiment_adjusted_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 14,
    days_before: int = 28,
    as_of: date = AS_OF,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate each experiment's covariate-adjusted (CUPED) effect on orders, revenue and visits.

    Participants are included once their first ``days`` days are complete. The covariates are the
    same three metrics over the ``days_before`` days before enrolment.
    """
    periods = {"before": range(-days_before, 0), "after": range(days)}
    orders = deduplicate_orders(read_table(spark, data_dir, "purchases"))
    visits = drop_duplicate_rows(
        read_table(spark, data_dir, "visits"), "visit_id", ["user_id", "ts"]
    )
    order_aggs = {"orders": F.count("*"), "revenue": F.sum("revenue")}
    visit_aggs = {"visits": F.count("*")}
    users = _load_participant_sides(spark, data_dir).filter(
        F.date_add("enrolled_on", days) <= as_of
    )
    users = adjustment.add_period_activity(users, orders, order_aggs, periods)
    users = adjustment.add_period_activity(users, visits, visit_aggs, periods)
    outcomes = {name: f"{name}_after" for name in order_aggs | visit_aggs}
    covariates = [f"{name}_before" for name in outcomes]
    return adjustment.adjusted_differences(
        users, outcomes, covariates, ["test_name"], confidence
    )


def experiment_false_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: int = 200,
    days: int = 14,
    as_of: date = AS_OF,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Estimate the stopping rule's false positive rate on random A/A splits of each control group.

    This checks whether the rule is reliable on the actual order distribution, which may be skewed.
    """
    controls = _load_complete_outcomes(spark, data_dir, days, as_of).filter("NOT in_b")
    return sequential.false_stop_rates(controls, ["test_name"], splits, rule)


def revenue_ab_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_name: str = REVENUE_TEST,
) -> DataFrame:
    """Evaluate a revenue test with Mann–Whitney tests on raw and cleaned data.

    Writes ``cumulative_metrics``, ``relative_lift`` and ``tests``, and returns ``tests``.
    """
    output_dir = output_dir or new_run_folder(spark, "revenue_ab_evaluation")
    orders, participants = _load_revenue_test(spark, data_dir, test_name)
    orders = materialize(orders.select("order_id", "user_id", "arm", "ts", "revenue"))

    def build_metrics() -> DataFrame:
        return revenue_experiments.cumulative_metrics(
            orders, participants, REVENUE_ARMS
        )

    def run_tests() -> DataFrame:
        comparisons = revenue_experiments.compare_raw_and_clean(
            orders, participants, *REVENUE_ARMS
        )
        return revenue_experiments.add_ab_decision(comparisons)

    published = publish_all(
        spark, {"cumulative_metrics": build_metrics, "tests": run_tests}, output_dir
    )
    lift = revenue_experiments.relative_lift(
        published["cumulative_metrics"], *REVENUE_ARMS
    )
    publish(lift, f"{output_dir}/relative_lift")
    return published["tests"]


def _build_funnel_from_spec(
    spark: SparkSession, data_dir: str, spec: ExperimentSpec
) -> DataFrame:
    return conversion_experiments.experiment_funnel(
        read_table(spark, data_dir, "app_log"),
        read_table(spark, data_dir, "enrolments"),
        spec.test_name,
        spec.arms,
        spec.steps,
        spec.horizon_days,
    )


def experiment_sensitivity(
    spark: SparkSession, data_dir: str, *, spec: ExperimentSpec = RECOMMENDER
) -> DataFrame:
    """Check whether a test had enough power to detect its expected lift or should be rerun."""
    funnel = _build_funnel_from_spec(spark, data_dir, spec)
    return conversion_experiments.analyze_power(
        funnel, *spec.arms, spec.min_lift, spec.alpha
    )


def recommender_ab_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ExperimentSpec = RECOMMENDER,
) -> DataFrame:
    """Audit a funnel test, compare its arms at each step and check for the expected lift.

    Writes ``audit``, ``funnel`` and ``tests``, and returns ``tests``.
    """
    output_dir = output_dir or new_run_folder(spark, "recommender_ab_evaluation")
    base_reports = {
        "audit": experiment_audit(spark, data_dir, spec=spec),
        "funnel": _build_funnel_from_spec(spark, data_dir, spec),
    }
    funnel = publish_all(spark, base_reports, output_dir)["funnel"]
    tests = conversion_experiments.evaluate_expected_lift(
        funnel, *spec.arms, spec.min_lift, spec.alpha
    )
    return publish(tests, f"{output_dir}/tests")


def _font_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_experiments.experiment_funnel(
        read_table(spark, data_dir, "app_log"),
        read_table(spark, data_dir, "enrolments"),
        FONT_TEST,
        (*FONT_CONTROLS, FONT_TREATMENT),
        SALES_FUNNEL,
    )


def font_aa_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an A/A test on the font test's control arms, which should not differ in a valid test."""
    return conversion_experiments.aa_test(_font_funnel(spark, data_dir), FONT_CONTROLS)


def font_aab_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the A/A/B font test at each sales funnel step, with Bonferroni correction.

    Writes ``traffic_split``, ``funnel``, ``control_check`` and ``comparisons``, and returns
    ``comparisons``.
    """
    output_dir = output_dir or new_run_folder(spark, "font_aab_evaluation")
    enrolments = read_table(spark, data_dir, "enrolments").filter(
        F.col("test_name") == FONT_TEST
    )
    base_reports = {
        "traffic_split": enrolment.check_sample_ratio(enrolments, PLANNED_SPLITS),
        "funnel": _font_funnel(spark, data_dir),
    }
    funnel = publish_all(spark, base_reports, output_dir)["funnel"]
    tests = conversion_experiments.aab_test(funnel, FONT_CONTROLS, FONT_TREATMENT)
    # Use left/right column suffixes to avoid confusion with the arm names A and B.
    comparisons = tests.withColumnsRenamed(
        {
            "n_a": "n_left",
            "n_b": "n_right",
            "users_a": "users_left",
            "users_b": "users_right",
            "reject": "significant",
        }
    )
    test_reports = {
        "control_check": conversion_experiments.aa_test(funnel, FONT_CONTROLS),
        "comparisons": comparisons,
    }
    return publish_all(spark, test_reports, output_dir)["comparisons"]
