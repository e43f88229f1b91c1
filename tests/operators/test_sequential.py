"""Test the sequential stopping rule on hand-computed cases and A/A splits of real users."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallywell.operators.sequential import (
    StoppingRule,
    effect_bounds,
    add_order_outcomes,
    sequential_test,
)
from tallywell.plans import experiments
from tallywell.sources.catalog import SCHEMAS
from tests.support.settings import CODEGEN_ENABLED_CONF, settings

OUTCOME_SCHEMA = "test string, in_b boolean, outcome double, dt date"


def make_outcomes_df(table, daily_outcomes: list[tuple[list, list]]):
    """Build one experiment's DataFrame from the outcomes of arms A and B completed each day."""
    rows = [
        ("t", in_b, outcome, date(2024, 1, 1) + timedelta(day_offset))
        for day_offset, arms in enumerate(daily_outcomes)
        for in_b, outcomes in zip((False, True), arms)
        for outcome in outcomes
    ]
    return table(OUTCOME_SCHEMA, rows)


def run_sequential_test(
    table, daily_outcomes: list[tuple[list, list]], rule: StoppingRule
) -> list:
    return (
        sequential_test(make_outcomes_df(table, daily_outcomes), ["test"], rule)
        .orderBy("dt")
        .collect()
    )


def test_single_interim_analysis_matches_hand_computed_values(table):
    # Both sample variances are 2, so the difference in means (6) has variance 2.
    (row,) = run_sequential_test(
        table, [([0, 2], [6, 8])], StoppingRule(prior_variance=2, min_size=2)
    )
    assert (row.n_a, row.n_b, row.mean_a, row.mean_b) == (2, 2, 1, 7)
    assert row.p_value == pytest.approx(math.sqrt(2) * math.exp(-4.5))
    assert row.fixed_p_value == pytest.approx(math.erfc(3))
    assert row.decision == "b_wins"


def test_decision_is_final_even_if_effect_reverses(table):
    daily_outcomes = [
        ([6], []),
        ([8], [0, 2]),
        ([0] * 9, [5] * 9),
        ([0] * 400, [9] * 400),
    ]
    rows = run_sequential_test(
        table, daily_outcomes, StoppingRule(prior_variance=2, min_size=2)
    )
    assert [row.decision for row in rows] == ["continue", "a_wins", "a_wins", "a_wins"]
    assert rows[0].mean_b is None and rows[3].mean_b > rows[3].mean_a
    assert [row.p_value for row in rows] == [1, rows[1].p_value, rows[1].p_value, 0]


@pytest.mark.parametrize(
    "sides",
    [([0.1] * 70, [0.7] * 70), ([0, 1] * 14 + [0, None, math.nan], [50, 51] * 40)],
    ids=["no variance", "too few"],
)
def test_continues_when_variance_estimate_is_unreliable(table, sides):
    (row,) = run_sequential_test(table, [sides], StoppingRule())
    assert (row.p_value, row.fixed_p_value, row.decision) == (1, None, "continue")


def test_outcome_counts_distinct_orders_in_observation_window(table):
    day_hours = [(9, 23), (10, 0), (12, 23), (13, 0)]
    orders = [
        (n, 1, datetime(2024, 1, *day_hour), Decimal(1))
        for n, day_hour in enumerate(day_hours)
    ]
    participants = table(
        "user_id long, enrolled_on date", [(n, date(2024, 1, 10)) for n in (1, 2)]
    )
    outcomes = add_order_outcomes(
        table(SCHEMAS["purchases"], orders * 2), participants, days=3
    )
    assert sorted(outcomes.drop("enrolled_on").collect()) == [
        (1, 2, date(2024, 1, 12)),
        (2, 0, date(2024, 1, 12)),
    ]


def test_false_positive_rate_stays_within_alpha_unlike_daily_z_tests(spark, test_data):
    with settings(spark, CODEGEN_ENABLED_CONF):
        rates = experiments.experiment_false_stops(
            spark, str(test_data / "sf0.1")
        ).collect()
    assert len(rates) == 4 and min(row.looks for row in rates) > 30
    assert max(row.false_stop_rate for row in rates) <= 0.05
    assert min(row.peeking_rate for row in rates) > 2 * 0.05


def test_p_value_equals_alpha_at_confidence_bounds(table):
    rule = StoppingRule(prior_variance=2, min_size=2)
    (row,) = effect_bounds(
        make_outcomes_df(table, [([0, 2], [6, 8])]), ["test"], 0.1, rule
    ).collect()
    assert (row.difference, row.decision) == (6, "b_wins")
    for bound in (row.ci_low, row.ci_high):
        (shifted,) = run_sequential_test(
            table, [([0, 2], [6 - bound, 8 - bound])], rule
        )
        assert shifted.p_value == pytest.approx(rule.alpha)


def test_futility_stop_is_final(table):
    daily_outcomes = [([0, 1] * n, [0, 1] * n) for n in (5, 50, 2000)] + [
        ([0] * 900, [1] * 900)
    ]
    rows = (
        effect_bounds(make_outcomes_df(table, daily_outcomes), ["test"], margin=0.05)
        .orderBy("dt")
        .collect()
    )
    assert [row.decision for row in rows] == ["continue"] * 2 + ["no_difference"] * 2
    assert (rows[0].ci_low, rows[0].ci_high) == (None, None)
    assert rows[1].ci_high > 0.05 > rows[2].ci_high and rows[3].ci_low > 0


def test_confidence_sequence_covers_true_effect_on_all_days(spark):
    in_b = F.xxhash64("id") < 0
    outcomes = spark.range(0, 200 * 30 * 40, 1, 4).select(
        (F.col("id") % 200).alias("test"),
        F.date_from_unix_date((F.col("id") / (200 * 40)).cast("int")).alias("dt"),
        in_b.alias("in_b"),
        (F.randn(1) + 0.3 * in_b.cast("int")).alias("outcome"),
    )
    bounds = effect_bounds(
        outcomes, ["test"], 0.05, StoppingRule(prior_variance=0.1)
    ).collect()
    rows_with_ci = [row for row in bounds if row.ci_low is not None]
    assert (
        len({row.test for row in rows_with_ci if not row.ci_low <= 0.3 <= row.ci_high})
        <= 10
    )
    assert len({row.test for row in rows_with_ci if row.decision == "b_wins"}) >= 190
