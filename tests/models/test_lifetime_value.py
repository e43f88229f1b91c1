"""Tests of the lifetime value forecast against simulated buyers and holdout actuals."""

import math
from dataclasses import astuple
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywell.models import lifetime_value
from tallywell.models.lifetime_value import ValueModel
from tallywell.models.repeat_purchases import (
    RepeatPurchaseModel,
    fit_repeat_model,
    build_log_likelihood,
)
from tallywell.plans import marketing
from tallywell.plans.shared_sql import FIRST_VISITS, ORDERS
from tallywell.sources.catalog import read_table
from tallywell.sources.results import read_result
from tests.support.definitions import fetch_sql_rows

BUYER_SCHEMA = "repeats long, recency double, tenure double"
TRUE_MODEL = RepeatPurchaseModel(rate_shape=1.5, rate_days=20.0, leave=1.2, stay=4.0)
BACKTEST_DAY = date(2024, 3, 4)

HOLDOUT_ACTUALS_SQL = f"""
SELECT v.user_id, date_trunc('month', first_ts)::DATE,
       coalesce(sum(revenue) FILTER (ts < '{BACKTEST_DAY}'), 0),
       count(ts) FILTER (ts >= '{BACKTEST_DAY}'),
       coalesce(sum(revenue) FILTER (ts >= '{BACKTEST_DAY}'), 0)::DOUBLE
FROM ({FIRST_VISITS}) v
LEFT JOIN ({ORDERS}) o ON o.user_id = v.user_id AND ts >= first_ts AND ts < '2024-04-01'
WHERE first_ts < '{BACKTEST_DAY}'
GROUP BY ALL
ORDER BY 1
"""


@pytest.fixture(scope="module")
def simulated(table):
    """Simulate buyers from ``TRUE_MODEL``, with their purchase counts for the next 30 days."""
    rng, rows = np.random.default_rng(0), []
    for tenure in rng.uniform(10, 200, 6000):
        rate = rng.gamma(TRUE_MODEL.rate_shape, 1 / TRUE_MODEL.rate_days)
        num_repeats = min(
            rng.geometric(rng.beta(TRUE_MODEL.leave, TRUE_MODEL.stay)) - 1, 500
        )
        times = rng.exponential(1 / rate, num_repeats).cumsum()
        observed = times[times <= tenure]
        rows.append(
            (
                len(observed),
                observed.max(initial=0),
                tenure,
                sum(times <= tenure + 30) - len(observed),
            )
        )
    return table(f"{BUYER_SCHEMA}, later long", rows)


@pytest.fixture(scope="module")
def study(spark, test_data, tmp_path_factory) -> tuple[str, str, pd.DataFrame]:
    data_dir = str(test_data / "sf0.1")
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    return (
        data_dir,
        output_dir,
        marketing.user_ltv_forecast(spark, data_dir, output_dir).toPandas(),
    )


def test_log_likelihood_matches_manual_calculation(table):
    # All parameters are 1. A buyer with no repeat in 3 days churned immediately (1/2) or stayed
    # without buying (1/2 * 1/4). One who bought on day 1 churned (1/6 * 1/4) or stayed (1/3 * 1/16).
    log_likelihood = build_log_likelihood(
        table(BUYER_SCHEMA, [(0, 0.0, 3.0), (0, 0.0, 3.0), (1, 1.0, 3.0)])
    )
    assert log_likelihood(np.ones((1, 4))) == pytest.approx(
        [2 * math.log(5 / 8) + math.log(1 / 16)]
    )


def test_fit_recovers_simulation_parameters(simulated):
    assert astuple(fit_repeat_model(simulated)) == pytest.approx(
        astuple(TRUE_MODEL), rel=0.2
    )


def test_expected_purchases_match_simulation(simulated):
    expected = TRUE_MODEL.expected_days(F.lit(30))
    totals = (
        simulated.groupBy(expected > 0.5).agg(F.sum(expected), F.sum("later")).collect()
    )
    assert [actual / predicted for _, predicted, actual in totals] == pytest.approx(
        [1, 1], abs=0.12
    )


def test_non_buyer_forecast_uses_conversion_rate_by_age(table):
    no_repeat_model = RepeatPurchaseModel(1.0, 1.0, leave=1e12, stay=1.0)
    model = ValueModel(
        BACKTEST_DAY, no_repeat_model, [0.9, 0.5, 0.2, 0.1], 2.0, order_value=10.0
    )
    schema = f"waited int, past_orders long, past_revenue decimal(28,2), {BUYER_SCHEMA}"
    users = table(schema, [(age, 0, 0, None, None, None) for age in (0, 2, 3, 50)])
    rows = model.forecast(users, days=2).orderBy("waited").collect()
    assert [row.predicted_orders for row in rows] == pytest.approx([1.2, 0.2, 0, 0])
    assert [row.forecast_ltv for row in rows] == pytest.approx([12, 2, 0, 0])


def test_backtest_beats_cohort_mean_baseline_and_reports_errors(spark, study):
    data_dir, output_dir, forecasts = study
    backtest = forecasts[forecasts.as_of == BACKTEST_DAY].sort_values(
        "user_id", ignore_index=True
    )
    shared_cols = ["user_id", "cohort_month", "past_revenue"]
    actuals = pd.DataFrame(
        fetch_sql_rows(HOLDOUT_ACTUALS_SQL, data_dir),
        columns=[*shared_cols, "orders", "revenue"],
    )
    assert backtest[shared_cols].equals(actuals[shared_cols])
    assert backtest.predicted_orders.sum() == pytest.approx(
        actuals.orders.sum(), rel=0.15
    )
    assert backtest.predicted_revenue.sum() == pytest.approx(
        actuals.revenue.sum(), rel=0.15
    )

    predictions = backtest.predicted_orders, actuals.groupby(
        "cohort_month"
    ).orders.transform("mean")
    error, cohort_error = (((pred - actuals.orders) ** 2).sum() for pred in predictions)
    assert error < 0.75 * cohort_error
    stored = (
        read_result(spark, f"{output_dir}/backtest").where("measure = 'orders'").first()
    )
    assert (stored.squared_error, stored.cohort_mean_error) == pytest.approx(
        (error, cohort_error)
    )


def test_payback_includes_latest_cohort(spark, study):
    _, output_dir, forecasts = study
    latest = forecasts[forecasts.as_of == marketing.AS_OF]
    payback = read_result(spark, f"{output_dir}/payback").toPandas()
    assert payback.cohort_month.max() == date(
        2024, 3, 1
    ) and payback.users.sum() == len(latest)
    assert payback.forecast_ltv @ payback.users == pytest.approx(
        latest.forecast_ltv.sum()
    )


def test_spend_is_allocated_to_users_by_acquisition_date(table):
    users = [
        (datetime(2024, 1, day), "mail", "x", Decimal(2), 5.0) for day in (1, 1, 2)
    ]
    user_schema = "first_ts timestamp_ntz, channel string, cohort string"
    forecasts = table(
        f"{user_schema}, past_revenue decimal(28,2), forecast_ltv double", users
    )
    spend_rows = [("mail", date(2024, 1, day), Decimal(12)) for day in (1, 3)]
    spend = table("channel string, dt date, spend decimal(28,2)", spend_rows)
    payback = lifetime_value.forecast_payback(forecasts, spend, ["cohort"])
    assert payback.collect() == [("mail", "x", 3, 2, 5, 4, 0.5, 1.25)]


def test_forecast_ignores_future_data_and_is_reproducible_from_saved_model(
    spark, awkward_dir, tmp_path
):
    rows = sorted(
        marketing.user_ltv_forecast(spark, awkward_dir, f"{tmp_path}/run").collect()
    )
    assert all(0 <= value < math.inf for row in rows for value in row[-3:])
    for name, time_col in {"visits": "ts", "purchases": "ts", "ad_costs": "dt"}.items():
        history_df = read_table(spark, awkward_dir, name).where(
            f"{time_col} < '{BACKTEST_DAY}'"
        )
        history_df.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    cutoff_forecast = marketing.user_ltv_forecast(spark, str(tmp_path)).where(
        F.col("as_of") == BACKTEST_DAY
    )
    assert sorted(cutoff_forecast.collect()) == [
        row for row in rows if row.as_of == BACKTEST_DAY
    ]

    with patch.object(lifetime_value, "fit_value_model", side_effect=AssertionError):
        rerun = marketing.user_ltv_forecast(
            spark, awkward_dir, models_dir=f"{tmp_path}/run"
        )
    assert sorted(rerun.collect()) == rows
    with pytest.raises(ValueError, match="knows what follows"):
        ValueModel.from_table(read_result(spark, f"{tmp_path}/run/model"), BACKTEST_DAY)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert marketing.user_ltv_forecast(spark, empty_dir).collect() == []
