"""Tests of the Cox model against a published trial, a brute-force reference and a sales backtest."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.models.hazards import fit_hazard_model
from tallywell.plans import flats
from tallywell.sources.catalog import read_table
from tests.support.failures import simulate_executor_loss, losses_after_checkpoints
from tests.support.settings import CODEGEN_ENABLED_CONF, settings

SURVIVAL_SCHEMA = "place string, days double, ended boolean, x double, y double"

# Weeks in remission in the leukaemia trial of Freireich et al. (1963); negative where censored.
TREATED = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def simulate_survival_data(count: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    stratum = rng.integers(3, size=count)
    x = rng.normal(50, 2, count)
    y = rng.random(count)
    days = np.ceil(rng.exponential(8 * (1 + stratum) / np.exp(0.4 * (x - 50) - y)))
    censor_days = rng.integers(0, 40, count)
    columns = (
        np.array(["a", "b", None])[stratum],
        np.minimum(days, censor_days),
        days <= censor_days,
        x,
        y,
    )
    return list(zip(*(column.tolist() for column in columns)))


def at_risk(rows: list[tuple], stratum: str | None, days: float) -> np.ndarray:
    return np.array([row[3:] for row in rows if row[0] == stratum and row[1] >= days])


def score_and_information(
    rows: list[tuple], coefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and information matrix for both features and their log-time interactions."""
    score, information = np.zeros(4), np.zeros((4, 4))
    for stratum, days, _, *features in (row for row in rows if row[2]):
        risk_set = at_risk(rows, stratum, days)
        time_terms = [1, math.log1p(days)]
        risk_weights = np.exp(risk_set @ coefs) / np.exp(risk_set @ coefs).sum()
        centered = np.kron(time_terms, risk_set - risk_weights @ risk_set)
        score += np.kron(time_terms, features - risk_weights @ risk_set)
        information += centered.T * risk_weights @ centered
    return score, information


def test_hazard_ratio_matches_published_trial(table):
    arms = enumerate((TREATED, PLACEBO))
    rows = [
        ("a", abs(weeks), weeks > 0, placebo, 0)
        for placebo, arm in arms
        for weeks in arm
    ]
    invalid_rows = [
        ("a", -1, True, 1, 0),
        ("a", 3, None, 1, 0),
        ("a", 3, True, math.nan, 0),
    ]
    features = {"constant": "y", "placebo": "x", "treated": 1 - F.col("x")}
    model = fit_hazard_model(
        table(SURVIVAL_SCHEMA, rows + invalid_rows), "days", "ended", features
    )
    constant, placebo, treated = model.effects().collect()
    assert placebo[1:4] == pytest.approx((4.523, 2.027, 10.094), abs=1e-3)
    assert constant[1:] == treated[1:] == (None,) * 5


def test_fit_and_forecast_match_brute_force(table, any_scale):
    rows = simulate_survival_data(240)
    model = fit_hazard_model(
        table(SURVIVAL_SCHEMA, rows), "days", "ended", ["x", "y"], ["place"]
    )
    effects = model.effects().collect()
    coefs = np.log([effect.hazard_ratio for effect in effects])
    score, information = score_and_information(rows, coefs)
    assert score[:2] == pytest.approx(0, abs=1e-6)
    std_errors = np.sqrt(np.linalg.inv(information[:2, :2]).diagonal())
    for i, effect in enumerate(effects):
        indices = [0, 1, 2 + i]
        chi2 = score[indices] @ np.linalg.solve(
            information[np.ix_(indices, indices)], score[indices]
        )
        assert effect.drift_p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
        assert math.log(effect.ci_high / effect.ci_low) == pytest.approx(
            3.919928 * std_errors[i]
        )

    def event_probability(
        stratum: str | None, days: float, _: bool, *features: float
    ) -> float:
        event_days = [
            row[1]
            for row in rows
            if row[2] and row[0] == stratum and days < row[1] <= days + 5
        ]
        baseline = sum(
            1 / np.exp(at_risk(rows, stratum, day) @ coefs).sum() for day in event_days
        )
        return 1 - math.exp(-baseline * math.exp(coefs @ features))

    valid_rows = [*rows[:60], ("a", 500, False, 50, 0), ("new", 1, False, 50, 0)]
    null_rows = [("a", None, False, 50, 0), ("a", 1, False, None, 0)]
    expected = {row: event_probability(*row) for row in valid_rows} | dict.fromkeys(
        null_rows
    )
    actual = model.forecast(
        table(SURVIVAL_SCHEMA, valid_rows + null_rows), "days", horizon=5
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:5]: row.chance for row in actual} == pytest.approx(expected)


def test_fully_censored_data_yields_no_estimates(table):
    censored_df = table(SURVIVAL_SCHEMA, [("a", 3, False, 1, 2), ("a", 4, False, 2, 1)])
    model = fit_hazard_model(censored_df, "days", "ended", ["x"])
    assert model.effects().collect() == [("x", *[None] * 5)]
    assert [row.chance for row in model.forecast(censored_df, "days", 9).collect()] == [
        0,
        0,
    ]


def test_step_halving_converges_despite_executor_loss(spark, table, as_if_large):
    # The only x=1 row and one of 200 x=0 rows have tied events, so the hazard ratio's MLE is 200.
    rows = [("a", 1, True, 1, 0), ("a", 1, True, 0, 0), *[("a", 2, False, 0, 0)] * 199]
    with losses_after_checkpoints(spark):
        model = fit_hazard_model(table(SURVIVAL_SCHEMA, rows), "days", "ended", ["x"])
        forecast = model.forecast(
            table(SURVIVAL_SCHEMA, [("a", 0, False, 0, 0)]), "days", horizon=1
        )
    simulate_executor_loss(spark)
    assert model.effects().first().hazard_ratio == pytest.approx(200)
    assert forecast.first().chance == pytest.approx(1 - math.exp(-2 / 400))


def test_perfectly_separating_feature_is_not_significant(table):
    rows = [("a", days, True, float(days < 4), days % 2) for days in range(1, 9)]
    model = fit_hazard_model(table(SURVIVAL_SCHEMA, rows), "days", "ended", ["x", "y"])
    separating, other = model.effects().collect()
    assert (
        separating.hazard_ratio > 1e6
        and separating.ci_low < 1
        and separating.p_value > 0.9
    )
    assert 0 < other.ci_low < other.ci_high < 100


def test_backtest_forecast_matches_actual_sales(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    with settings(spark, CODEGEN_ENABLED_CONF):
        forecast = flats.flat_sale_forecast(spark, data_dir, last_day=date(2023, 9, 30))
        joined = forecast.join(read_table(spark, data_dir, "listings"), "listing_id")
        sold = (F.col("days_on_market") <= F.col("days") + 30).eqNullSafe(True)
        probs, sales = np.array(joined.select("chance", sold).dropna().collect()).T
    assert probs.sum() == pytest.approx(sales.sum(), rel=0.1)
    assert np.mean((probs - sales) ** 2) < sales.var()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_outputs_one_row_per_unsold_flat_and_per_feature(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    unsold_ids = {
        row.listing_id
        for row in read_table(spark, data_dir, "listings").collect()
        if (age := (flats.LAST_DAY - row.listed_on).days) >= 0
        and (row.days_on_market is None or row.days_on_market > age)
    }
    forecast = flats.flat_sale_forecast(spark, data_dir).collect()
    assert sorted(row.listing_id for row in forecast) == sorted(unsold_ids)
    assert all(row.chance is None or 0 <= row.chance <= 1 for row in forecast)
    assert len(flats.flat_sale_hazards(spark, data_dir).collect()) == 5
