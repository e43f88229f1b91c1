"""Test multivariate outliers against NumPy and on injected rows that univariate checks miss."""

import numpy as np
import pandas as pd
import pytest

from tallywell.functions.distributions import chi2_quantile
from tallywell.models.robust_covariance import flag_joint_outliers
from tallywell.plans import flats

FEATURES = ["price", "total_area", "living_area", "kitchen_area"]


def flagged(spark, values: np.ndarray) -> pd.DataFrame:
    df = spark.createDataFrame(pd.DataFrame(values, columns=FEATURES).reset_index())
    return flag_joint_outliers(df, "index", FEATURES).orderBy("index").toPandas()


def make_correlated_samples(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, 1)) + rng.normal(0, 0.1, (count, 4))


def assert_support_converged(result: pd.DataFrame, values: np.ndarray) -> None:
    """Assert the support is the closest 75% of complete rows by its own Mahalanobis distance."""
    is_finite = np.isfinite(values)
    support = values[result.in_core]
    assert result.features.tolist() == is_finite.sum(axis=1).tolist()
    assert 0.74 <= len(support) / is_finite.all(axis=1).sum() <= 0.76
    covariance = 1.486 * np.cov(support.T)
    squared_distances = [
        (
            diff[mask] @ np.linalg.solve(covariance[np.ix_(mask, mask)], diff[mask])
            if mask.any()
            else np.nan
        )
        for diff, mask in zip(values - support.mean(axis=0), is_finite)
    ]
    np.testing.assert_allclose(result.distance**2, squared_distances, rtol=1e-6)
    threshold = np.sort(result.distance[result.features == 4])[len(support) - 1]
    assert (result.distance[result.in_core] <= threshold).mean() >= 0.995


def test_chi2_quantile_matches_published_values():
    quantiles = [chi2_quantile(0.999, dof) for dof in (1, 2, 3, 4, 9)]
    assert quantiles == pytest.approx(
        [10.828, 13.816, 16.266, 18.467, 27.877], abs=0.001
    )


def test_detects_large_outlier_cluster_within_univariate_fences(spark):
    values = make_correlated_samples(3000)
    values[:600] = [0.6, -0.6, 0.6, -0.6] + make_correlated_samples(600) / 20
    q1, q3 = np.percentile(values, [25, 75], axis=0)
    assert (np.abs(values[:600] - (q1 + q3) / 2) < 2 * (q3 - q1)).all()
    deviations = values[:600] - values.mean(axis=0)
    assert (deviations @ np.linalg.inv(np.cov(values.T)) * deviations).sum(
        axis=1
    ).max() < 18.467

    values[0, 2:], values[-1] = [np.nan, np.inf], np.nan
    result = flagged(spark, values)
    assert result.is_outlier[:600].all() and result.is_outlier[600:].sum() <= 5
    assert_support_converged(result, values)


def test_breaks_ties_between_duplicates_at_support_boundary(spark):
    values = np.concatenate([make_correlated_samples(66), np.full((35, 4), 3.0)])
    assert_support_converged(flagged(spark, values), values)


@pytest.mark.parametrize(
    "last", [lambda rows: 0.1, lambda rows: rows[:, 0] - rows[:, 1] / 3]
)
def test_singular_covariance_yields_null_flags(spark, last):
    values = make_correlated_samples(200)
    values[:, 3] = last(values)
    result = flagged(spark, values)
    assert result.in_core.sum() == 150 and result[
        ["distance", "is_outlier"]
    ].isna().all(axis=None)


def test_too_few_complete_rows_yield_null_flags(spark, empty_dir):
    result = flagged(spark, make_correlated_samples(99))
    assert not result.in_core.any() and result[["distance", "is_outlier"]].isna().all(
        axis=None
    )
    assert flats.listing_joint_outliers(spark, empty_dir).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_listing_joint_outliers_converges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listings = pd.read_parquet(f"{data_dir}/listings.parquet").sort_values("listing_id")
    values = listings[FEATURES].astype(float)
    result = (
        flats.listing_joint_outliers(spark, data_dir).orderBy("listing_id").toPandas()
    )
    assert_support_converged(result, np.log(values.where(values > 0)).to_numpy())
