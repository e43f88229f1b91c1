"""Test correlations against pandas and φK against numerical integration of the normal density."""

import math

import numpy as np
import pandas as pd
import pytest

from tallywell.operators.dependence import correlation_matrix, phik_matrix
from tallywell.plans.bank import MEASUREMENTS, client_phik_matrix

normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2)


def cell_probabilities(rho: float, n_rows: int, n_cols: int) -> np.ndarray:
    x_edges = np.linspace(-5, 5, n_rows + 1)
    y_edges = np.linspace(-5, 5, n_cols + 1)
    if rho == 1:
        start = np.maximum.outer(x_edges[:-1], y_edges[:-1])
        end = np.minimum.outer(x_edges[1:], y_edges[1:])
        return np.maximum(normal_cdf(end) - normal_cdf(start), 0)
    steps_per_bin = 1000
    x = -5 + (np.arange(n_rows * steps_per_bin) + 0.5) * 10 / (n_rows * steps_per_bin)
    mass = np.exp(-(x**2) / 2) / math.sqrt(2 * math.pi) * 10 / (n_rows * steps_per_bin)
    p_y_given_x = np.diff(
        normal_cdf((y_edges - rho * x[:, None]) / math.sqrt(1 - rho**2))
    )
    return (
        (mass[:, None] * p_y_given_x).reshape(n_rows, steps_per_bin, n_cols).sum(axis=1)
    )


def chi2_at(rho: float, n: int, n_rows: int, n_cols: int) -> float:
    """Return the chi-squared statistic of a contingency table whose φK is ``rho``."""
    p_indep, p_rho, p_max = (
        cell_probabilities(corr, n_rows, n_cols) for corr in (0, rho, 1)
    )
    chi2_ratio = ((p_rho - p_indep) ** 2 / p_indep).sum() / (
        (p_max - p_indep) ** 2 / p_indep
    ).sum()
    dof = (n_rows - 1) * (n_cols - 1)
    return dof + (n * (min(n_rows, n_cols) - 1) - dof) * chi2_ratio


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_client_phik_matches_numerical_integration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clients = pd.read_parquet(f"{data_dir}/bank_clients.parquet")
    for name in MEASUREMENTS:
        scaled = (clients[name].astype(float) * 100).round()
        clients[name] = (
            10 * (scaled - scaled.min()) // (scaled.max() - scaled.min())
        ).clip(upper=9)
    result = client_phik_matrix(spark, data_dir).collect()
    assert len(result) == 45
    for a, b, n, phik in result:
        observed = pd.crosstab(clients[a], clients[b]).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        chi2, (n_rows, n_cols) = (
            (observed - expected) ** 2 / expected
        ).sum(), observed.shape
        assert n == observed.sum()
        if min(n_rows, n_cols) < 2:
            assert phik is None
        elif chi2 <= (n_rows - 1) * (n_cols - 1):
            assert phik == 0
        else:
            assert chi2_at(phik, n, n_rows, n_cols) == pytest.approx(chi2, rel=1e-4)


def test_phik_is_null_for_empty_input(spark, empty_dir):
    assert [row[2:] for row in client_phik_matrix(spark, empty_dir).collect()] == [
        (0, None)
    ] * 45


def test_phik_recovers_the_correlation_of_normal_data(spark):
    normals = spark.range(100_000).selectExpr("randn(1) AS x", "randn(100) AS noise")
    df = normals.selectExpr("x", "0.6 * x + 0.8 * noise AS y", "-x AS z")
    phik = {row[:2]: row.phik for row in phik_matrix(df, [], ["x", "y", "z"]).collect()}
    assert phik["x", "y"] == pytest.approx(0.6, abs=0.04)
    assert phik["x", "z"] == pytest.approx(1)


def test_correlations_handle_large_offsets_ties_and_constants(table, any_scale):
    x, noise = np.random.default_rng(1).normal(size=(2, 200))
    pdf = pd.DataFrame({"far": 1e8 + x, "tied": np.round(x + noise), "flat": 0.1})
    rows = [*pdf.itertuples(index=False), (math.nan, 1, 1), (1, None, 1)]
    result = correlation_matrix(
        table("far double, tied double, flat double", rows), list(pdf)
    )
    expected = [
        pdf.corr(method).loc["far", "tied"] for method in ("pearson", "spearman")
    ]
    assert {row[:2]: row[2:] for row in result.collect()} == {
        ("far", "tied"): pytest.approx((200, *expected)),
        ("far", "flat"): (200, None, None),
        ("tied", "flat"): (200, None, None),
    }
