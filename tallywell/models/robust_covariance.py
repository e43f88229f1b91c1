"""Multivariate outlier detection using a robust Minimum Covariance Determinant (MCD) estimate.

The mean and covariance are estimated from the support: the fraction of rows closest to its own
fit. The support is found with concentration steps (Rousseeuw and Van Driessen, 1999), each of which
refits on the closest rows and reduces the determinant. A step is a few global aggregations with no
row shuffle, and distances are column expressions. Suitable for a handful of features, not dozens.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import constant_array
from tallywell.functions.distributions import chi2_quantile
from tallywell.functions.numeric import as_double, finite_or_null
from tallywell.operators.quantiles import QUARTILES, SKETCH_ACCURACY
from tallywell.operators.reshape import NamedColumns, to_column_map
from tallywell.workspace import materialize, collect_single_row

MAX_STEPS = 200

# The support has converged when another step would replace at most this fraction of its rows.
_CONVERGENCE_TOLERANCE = 0.002

# A correlation matrix is treated as singular if its smallest eigenvalue is below this threshold.
_SINGULARITY_TOLERANCE = 1e-11

# Minimum scale of the initial estimate along each axis, in interquartile ranges.
_MIN_AXIS_SCALE = 1e-3


@dataclass(frozen=True)
class SupportSpec:
    """Settings for the MCD support and the outlier threshold.

    ``share`` is the fraction of complete rows in the support, and fitting requires at least
    ``min_rows`` complete rows. ``inflation`` is the consistency factor that corrects for the support
    having less variance than the full data; the default assumes a 75% support of normal data with
    four features. ``confidence`` is the fraction of normally distributed rows that are not flagged.
    """

    share: float = 0.75
    inflation: float = 1.486
    confidence: float = 0.999
    min_rows: int = 100


def _weighted_sum_sql(weights: np.ndarray, terms: Iterable[str]) -> str:
    """Return SQL for a linear combination. A Column version would take longer to build than to run."""
    return " + ".join(f"{w}D * {term}" for w, term in zip(weights, terms) if w) or "0D"


@dataclass(frozen=True)
class Ellipsoid:
    """The mean vector and covariance matrix of the named features."""

    features: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    def is_singular(self) -> bool:
        """Return whether any feature is constant or linearly dependent on the others."""
        stddevs = np.sqrt(self.covariance.diagonal())
        if not stddevs.all():
            return True
        return (
            np.linalg.eigvalsh(self.covariance / np.outer(stddevs, stddevs))[0]
            < _SINGULARITY_TOLERANCE
        )

    def _squared_distance(self, feature_mask: Sequence[bool]) -> str:
        """Return SQL for the sum of squared whitened deviations over the selected features."""
        whitening = np.linalg.inv(
            np.linalg.cholesky(self.covariance[np.ix_(feature_mask, feature_mask)])
        )
        deviations = [
            f"({name} - {mean}D)" for name, mean in zip(self.features, self.mean)
        ]
        projections = (
            _weighted_sum_sql(axis, compress(deviations, feature_mask))
            for axis in whitening
        )
        return (
            " + ".join(f"pow({projection}, 2)" for projection in projections) or "NULL"
        )

    def squared_distance(self, is_complete: bool = False) -> Column:
        """Return the squared Mahalanobis distance over non-null features, or null if there are none."""
        if is_complete:
            return F.expr(self._squared_distance([True] * len(self.features)))
        cases = []
        for feature_mask in product((True, False), repeat=len(self.features)):
            conditions = (
                f"isnotnull({name}) = {present}"
                for name, present in zip(self.features, feature_mask)
            )
            cases.append(
                f"WHEN {' AND '.join(conditions)} THEN {self._squared_distance(feature_mask)}"
            )
        return F.expr(f"CASE {' '.join(cases)} END")


@dataclass(frozen=True)
class _Support:
    """A support's membership predicate, fit, row count and overlap with the previous support."""

    holds: Column
    fit: Ellipsoid
    rows: int
    retained: int


def _projection_stats(
    df: DataFrame, features: Sequence[str], axes: np.ndarray
) -> np.ndarray:
    """Return the median and interquartile range of the rows projected onto each axis."""
    projections = (F.expr(_weighted_sum_sql(axis, features)) for axis in axes)
    quartile_aggs = (
        F.percentile_approx(projection, list(QUARTILES.values()))
        for projection in projections
    )
    q1, median, q3 = np.array(collect_single_row(df.agg(*quartile_aggs))).T
    return np.array([median, np.where(q3 > q1, q3 - q1, 1.0)])


def _initial_estimate(df: DataFrame, features: Sequence[str]) -> Ellipsoid:
    """Compute an outlier-resistant initial estimate from quartiles (Maronna and Zamar, 2002).

    The correlation of two features is estimated from the spread of their sum and difference. The
    correlations give the ellipsoid's axes, along which its location and scale are then measured.
    """
    n_features = len(features)
    scaling = np.diag(1 / _projection_stats(df, features, np.eye(n_features))[1])
    row_idx, col_idx = np.tril_indices(n_features)
    pair_axes = np.concatenate(
        [scaling[row_idx] + scaling[col_idx], scaling[row_idx] - scaling[col_idx]]
    )
    sum_iqrs, diff_iqrs = _projection_stats(df, features, pair_axes)[1].reshape(2, -1)
    correlations = np.zeros((n_features, n_features))
    correlations[row_idx, col_idx] = np.where(
        row_idx == col_idx, 1, (sum_iqrs**2 - diff_iqrs**2) / 4
    )
    axes = np.linalg.eigh(correlations).eigenvectors.T @ scaling
    location, scales = _projection_stats(df, features, axes)
    axes_inv = np.linalg.inv(axes)
    return Ellipsoid(
        features,
        axes_inv @ location,
        axes_inv * scales.clip(_MIN_AXIS_SCALE) ** 2 @ axes_inv.T,
    )


def _fit_support(df: DataFrame, in_support: Column, previous: _Support) -> _Support:
    features = previous.fit.features
    covariance_sql = ", ".join(
        f"if(min({a}) < max({a}) AND min({b}) < max({b}), covar_samp({a}, {b}), 0)"
        for a, b in map(sorted, product(features, repeat=2))
    )
    moments = F.array(*map(F.avg, features)), F.expr(f"array({covariance_sql})")
    mean, covariance, *counts = collect_single_row(
        df.filter(in_support).agg(*moments, F.count("*"), F.count_if(previous.holds))
    )
    fit = Ellipsoid(
        features, np.array(mean), np.reshape(covariance, (len(features), -1))
    )
    return _Support(in_support, fit, *counts)


def _concentration_step(
    df: DataFrame, row_count: int, support_size: int, previous: _Support
) -> _Support:
    """Refit on the ``support_size`` rows closest to the previous fit, breaking ties by row ID hash.

    Above a few thousand rows, the size is accurate to within ``2 * row_count / SKETCH_ACCURACY``.
    """
    distance = previous.fit.squared_distance(is_complete=True)
    (cutoff,) = collect_single_row(
        df.agg(F.percentile_approx(distance, (support_size - 0.5) / row_count))
    )
    support = _fit_support(df, distance <= cutoff, previous)
    if support.rows - support_size <= 2 * row_count // SKETCH_ACCURACY:
        return support
    tied_df = df.filter(distance == cutoff)
    keep_fraction = max(1 - (support.rows - support_size + 0.5) / tied_df.count(), 0)
    (hash_cutoff,) = collect_single_row(
        tied_df.agg(F.percentile_approx("_lot", keep_fraction))
    )
    wins_tie = (distance == cutoff) & (F.col("_lot") <= hash_cutoff)
    return _fit_support(df, (distance < cutoff) | wins_tie, previous)


def _run_concentration_steps(
    df: DataFrame, row_count: int, support_size: int, features: Sequence[str]
) -> _Support:
    """Run concentration steps until the support converges or its covariance becomes singular."""
    support = _concentration_step(
        df,
        row_count,
        support_size,
        _Support(F.lit(False), _initial_estimate(df, features), 0, 0),
    )
    for _ in range(MAX_STEPS):
        if support.fit.is_singular():
            return support
        next_support = _concentration_step(df, row_count, support_size, support)
        if (
            support.rows - next_support.retained
            <= _CONVERGENCE_TOLERANCE * support_size
        ):
            return support
        support = next_support
    raise ArithmeticError(f"the core has not settled in {MAX_STEPS} steps")


def flag_joint_outliers(
    df: DataFrame,
    row_id: str,
    features: NamedColumns,
    spec: SupportSpec = SupportSpec(),
) -> DataFrame:
    """Flag multivariate outliers by their robust Mahalanobis distance.

    For each ``row_id``, which must be unique, returns ``features`` (the number of non-missing
    features), ``in_core`` (support membership), ``distance`` and ``is_outlier``.

    Only complete rows can be in the support, but every row is scored on its available features.
    The last two columns are null for a row with no features, and for all rows if too few are
    complete or the support's covariance is singular.
    """
    feature_cols = {
        f"_x{i}": finite_or_null(as_double(col))
        for i, col in enumerate(to_column_map(features).values())
    }
    tiebreaker = as_double(F.xxhash64(row_id))
    features_df = materialize(
        df.withColumns(feature_cols).select(
            row_id, *feature_cols, tiebreaker.alias("_lot")
        )
    )
    non_null_count = sum(F.isnotnull(name).cast("int") for name in feature_cols)
    is_complete = non_null_count == len(feature_cols)
    in_support = F.lit(False)
    squared_distance = F.lit(None).cast("double")

    complete_count = features_df.filter(is_complete).count()
    if complete_count >= max(spec.min_rows, 1):
        support_size = math.floor(spec.share * complete_count + 0.5)
        support = _run_concentration_steps(
            features_df.filter(is_complete),
            complete_count,
            support_size,
            list(feature_cols),
        )
        in_support = is_complete & support.holds
        if not support.fit.is_singular():
            squared_distance = support.fit.squared_distance() / spec.inflation
    thresholds = constant_array(
        chi2_quantile(spec.confidence, 1 + i) for i in range(len(feature_cols))
    )
    return features_df.withColumn("_squared", squared_distance).select(
        row_id,
        non_null_count.alias("features"),
        in_support.alias("in_core"),
        F.sqrt("_squared").alias("distance"),
        (F.col("_squared") > F.get(thresholds, non_null_count - 1)).alias("is_outlier"),
    )
