"""Test Poisson bootstrap intervals against identically weighted sums and multinomial resampling."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.operators.bootstrap import lift_intervals, poisson_weight
from tallywell.plans import experiments
from tallywell.plans.shared_sql import ORDERS, PARTICIPANTS
from tests.support.definitions import fetch_sql_rows
from tests.support.settings import CODEGEN_ENABLED_CONF, settings

USER_SCHEMA = "user_id long, in_b boolean, orders long, revenue decimal(18,2)"
METRICS = experiments.LIFT_METRICS

USER_TOTALS_SQL = f"""
SELECT test_name, (arm = 'B')::INT, count(order_id), coalesce(sum(revenue), 0)::DOUBLE
FROM ({PARTICIPANTS}) p LEFT JOIN ({ORDERS}) o ON o.user_id = p.user_id AND ts >= enrolled_on
GROUP BY p.user_id, test_name, arm
ORDER BY p.user_id
"""


@pytest.fixture(scope="module")
def users() -> list[tuple]:
    rng = random.Random(0)
    orders = [rng.choice([0, 0, 1, 3]) for _ in range(200)]
    return [
        (n, n % 3 == 0, k, k * Decimal(rng.randrange(99)) / 10)
        for n, k in enumerate(orders)
    ]


def weighted_lifts(totals: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each metric's lift per row of weights from (in_b, orders, revenue) totals."""
    in_b, orders, revenue = totals.T
    control, treatment = (
        np.array(
            [w @ orders / w.sum(1), w @ revenue / w.sum(1), w @ revenue / (w @ orders)]
        )
        for w in (weights * (1 - in_b), weights * in_b)
    )
    return dict(zip(METRICS, treatment / control - 1))


def test_weights_are_poisson_and_independent_between_replicates(spark):
    weights_df = spark.range(100_000).select(
        *(poisson_weight("id", F.lit(n)) for n in (1, 2))
    )
    first, second = weights_df.toDF("first", "second").toPandas().to_numpy().T
    expected_pmf = [math.exp(-1) / math.factorial(k) for k in range(6)]
    assert np.bincount(first)[:6] / len(first) == pytest.approx(expected_pmf, abs=0.005)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_intervals_match_numpy_with_same_weights(table, users):
    replicates = F.sequence(F.lit(1), F.lit(201))
    weights_col = F.transform(
        replicates, lambda replicate: poisson_weight("user_id", replicate)
    )
    weights = np.array(
        table(USER_SCHEMA, users).orderBy("user_id").select(weights_col).collect()
    )[:, 0].T
    totals = np.array(users, float)[:, 1:]
    lifts, observed = (
        weighted_lifts(totals, w) for w in (weights, np.ones((1, len(users))))
    )
    for row in lift_intervals(
        table(USER_SCHEMA, users), "user_id", METRICS, replicates=201
    ).collect():
        assert (row.n_a, row.n_b) == (133, 67)
        expected = [
            *observed[row.metric],
            *np.percentile(lifts[row.metric], [2.5, 97.5]),
        ]
        assert [row.lift, row.ci_low, row.ci_high] == pytest.approx(expected)


def test_intervals_are_independent_of_row_order_and_partitioning(
    table, users, as_if_large
):
    input_dfs = table(USER_SCHEMA, users).coalesce(1), table(
        USER_SCHEMA, users[::-1]
    ).repartition(7)
    first_df, second_df = (
        lift_intervals(df, "user_id", METRICS, replicates=50) for df in input_dfs
    )
    with settings(first_df.sparkSession, {"spark.sql.shuffle.partitions": "3"}):
        rows = sorted(first_df.collect())
    assert rows == sorted(second_df.collect())


def test_interval_is_null_exactly_when_lift_is_null(table):
    cases = {
        "one each": [(False, 1, 2), (True, 2, 6)],
        "no control": [(True, 1, 2)],
        "no buyer in a": [(False, None, None), (True, 1, 2)],
        "refunded in a": [(False, 1, 5), (False, 1, -5), (True, 1, 2)],
    }
    rows = [
        (test, n, *user)
        for test, test_users in cases.items()
        for n, user in enumerate(test_users)
    ]
    result = lift_intervals(
        table(f"test string, {USER_SCHEMA}", rows), "user_id", METRICS, ["test"], 100
    )
    estimates = {
        row.test: row[-3:] for row in result.where("metric = 'avg_order'").collect()
    }
    assert estimates == {
        **dict.fromkeys(cases, (None, None, None)),
        "one each": (0.5, 0.5, 0.5),
    }


def test_lift_confidence_intervals_match_stratified_bootstrap(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rng = np.random.default_rng(0)
    with settings(spark, CODEGEN_ENABLED_CONF):
        result = experiments.lift_confidence_intervals(spark, data_dir).collect()
    participants = fetch_sql_rows(USER_TOTALS_SQL, data_dir)
    for test in {name for name, *_ in participants}:
        totals = np.array(
            [user_totals for name, *user_totals in participants if name == test]
        )
        arm_masks = (totals[:, 0], 1 - totals[:, 0])
        weights = sum(
            rng.multinomial(mask.sum(), mask / mask.sum(), 2000) for mask in arm_masks
        )
        lifts = weighted_lifts(totals, weights)
        rows = [row for row in result if row.test_name == test]
        assert len(rows) == len(METRICS)
        for row in rows:
            assert 0.01 < (lifts[row.metric] < row.ci_low).mean() < 0.05
            assert 0.01 < (lifts[row.metric] > row.ci_high).mean() < 0.05


def test_lift_confidence_intervals_handle_empty_and_edge_case_tables(
    spark, empty_dir, awkward_dir
):
    assert experiments.lift_confidence_intervals(spark, empty_dir).collect() == []
    rows = experiments.lift_confidence_intervals(
        spark, awkward_dir, replicates=40
    ).collect()
    assert {row.lift is None for row in rows} == {True, False}
    for row in rows:
        assert row.ci_low is None if row.lift is None else row.ci_low <= row.ci_high
