"""Test covariate-adjusted differences against participant-level OLS and hand-computed values."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.operators.adjustment import add_period_activity, adjusted_differences

UNIT_SCHEMA = "in_b boolean, y double, x double, other double"


def compute_adjusted_effect(units, covariates=("x", "other")):
    (row,) = adjusted_differences(units, {"y": "y"}, covariates).collect()
    return row


def test_adjusted_difference_matches_ols_treatment_coefficient(table):
    rng = np.random.default_rng(1)
    in_b = rng.random(300) < 0.3
    x = rng.exponential(size=300)
    other = 1e6 + x + rng.normal(size=300)
    y = 0.5 * in_b + 2 * x - other + rng.normal(size=300) * (1 + in_b)
    design = np.column_stack([np.ones(300), in_b, x, other - 1e6])
    coefficients = np.linalg.lstsq(design, y)[0]
    residuals = y - design @ coefficients
    std_error = math.sqrt(
        sum(residuals[arm].var(ddof=1) / arm.sum() for arm in (in_b, ~in_b))
    )

    units = table(
        UNIT_SCHEMA, zip(*(v.tolist() for v in (in_b, y, x, other)))
    ).repartition(5)
    redundant_cols = {"constant": F.lit(0.1), "implied": 0.3 * F.col("x") + 7}
    row = compute_adjusted_effect(
        units.withColumns(redundant_cols), ["constant", "x", "implied", "other"]
    )
    assert row.raw_difference == pytest.approx(y[in_b].mean() - y[~in_b].mean())
    assert row.difference == pytest.approx(coefficients[1])
    assert row.ci_high - row.ci_low == pytest.approx(2 * 1.959964 * std_error)
    assert row.p_value == pytest.approx(
        math.erfc(abs(coefficients[1]) / std_error / math.sqrt(2))
    )


def test_adjustment_corrects_for_covariate_imbalance(table):
    # The outcome is twice the covariate, plus 1 in arm B, where the covariate is higher by 3.
    rows = [
        (False, 0, None, 0),
        (False, 4, 2, 0),
        (True, 7, 3, 0),
        (True, 11, 5, math.nan),
    ]
    invalid_rows = [(None, 9, 1, 1), (True, None, 1, 1), (False, math.inf, 1, 1)]
    row = compute_adjusted_effect(table(UNIT_SCHEMA, rows + invalid_rows))
    assert row == ("y", 2, 2, 7, 1, 1, 1, None, 1)


def test_empty_arm_yields_null_difference(table):
    assert compute_adjusted_effect(
        table(UNIT_SCHEMA, [(True, 1, 2, 3), (True, 2, 1, 5)])
    ) == ("y", 0, 2, *[None] * 6)


def test_adjustment_reduces_variance_and_preserves_ci_coverage(spark):
    in_b = F.xxhash64("id") < 0
    units = (
        spark.range(0, 400 * 200, 1, 4)
        .withColumns({"test": F.col("id") % 400, "in_b": in_b, "x": F.randn(1)})
        .withColumn("y", 0.2 * in_b.cast("int") + 2 * F.col("x") + F.randn(100))
    )
    rows = adjusted_differences(units, {"y": "y"}, ["x"], ["test"]).collect()
    assert 0.92 <= np.mean([row.ci_low <= 0.2 <= row.ci_high for row in rows]) <= 0.98
    assert np.mean([row.variance_reduction for row in rows]) == pytest.approx(
        0.8, abs=0.01
    )


def test_pre_period_excludes_enrolment_day(table):
    day_hours = [(7, 23), (8, 0), (9, 23), (10, 0), (11, 0)]
    events = table(
        "user_id long, ts timestamp_ntz",
        [(1, datetime(2024, 1, *t)) for t in day_hours],
    )
    users = table(
        "user_id long, enrolled_on date", [(n, date(2024, 1, 10)) for n in (1, 2)]
    )
    periods = {"before": range(-2, 0), "after": range(1)}
    result = add_period_activity(users, events, {"n": F.count("*")}, periods).orderBy(
        "user_id"
    )
    assert result.select("n_before", "n_after").collect() == [(2, 1), (0, 0)]
