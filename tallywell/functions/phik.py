"""The phi_K coefficient of a contingency table, computed from its shape and chi-squared statistic.

phi_K is the correlation of a binned bivariate normal distribution with the same degree of
dependence as the table (Baak, Koopman, Snoek and Klous, 2020). Spark aggregates the data to one row
per table; only the root finding for that correlation runs in Python.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_LIMIT = 5.0
QUADRATURE_POINTS = 96
BISECTION_STEPS = 45


class _BinnedNormal:
    """A standard bivariate normal distribution binned on a uniform grid within ``GRID_LIMIT``."""

    def __init__(self, rows: int, columns: int):
        self.nodes, self.weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
        self.row_edges = np.linspace(-GRID_LIMIT, GRID_LIMIT, min(rows, columns) + 1)
        self.column_edges = np.linspace(-GRID_LIMIT, GRID_LIMIT, max(rows, columns) + 1)
        self.independent = np.outer(
            self._bands(self.row_edges), self._bands(self.column_edges)
        )

    def _bands(self, edges: np.ndarray) -> np.ndarray:
        """Return the standard normal probability mass between consecutive edges."""
        half_width = (edges[1] - edges[0]) / 2
        points = edges[:-1, None] + half_width * (self.nodes + 1)
        return np.exp(-(points**2) / 2) @ self.weights * half_width / np.sqrt(2 * np.pi)

    def dependence(self, rho: float) -> float:
        """Return the chi-squared distance between the cell probabilities at ``rho`` and at 0.

        Plackett's identity gives the change in the joint CDF at each cell corner as an integral
        over the angle from 0 to arcsin(rho), which stays smooth up to ``rho = 1``.
        """
        half_angle = np.arcsin(rho) / 2
        angles = half_angle * (self.nodes + 1)
        diff_denom = 2 * np.cos(angles) ** 2
        cross_denom = 1 + np.sin(angles)
        y = self.column_edges[:, None]
        integrands = [
            np.exp(-((x - y) ** 2) / diff_denom - x * y / cross_denom)
            for x in self.row_edges
        ]
        cdf_deltas = (
            np.stack([f @ self.weights for f in integrands]) * half_angle / (2 * np.pi)
        )
        cell_deltas = np.diff(np.diff(cdf_deltas, axis=0), axis=1)
        return float(np.sum(cell_deltas**2 / self.independent))


def _solve_correlation(strength: float, rows: int, columns: int) -> float | None:
    if np.isnan(strength):
        return None
    if strength <= 0 or strength >= 1:
        return float(strength >= 1)
    grid = _BinnedNormal(rows, columns)
    target = strength * grid.dependence(1.0)
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if grid.dependence(mid) < target else (low, mid)
    return (low + high) / 2


def _solve_correlations(
    strength: pd.Series, rows: pd.Series, columns: pd.Series
) -> pd.Series:
    return pd.Series(map(_solve_correlation, strength, rows, columns), dtype="float64")


def phik(chi2: Column, n: Column, rows: ColumnOrName, columns: ColumnOrName) -> Column:
    """Compute phi_K for a ``rows`` by ``columns`` contingency table with ``n`` observations.

    The result is 0 up to the chi-squared expected from noise alone, 1 at the maximum possible
    chi-squared, and null for tables smaller than 2x2.
    """
    min_dim = F.least(rows, columns)
    max_dim = F.greatest(rows, columns)
    noise_chi2 = (min_dim - 1) * (max_dim - 1)
    max_chi2 = n * (min_dim - 1)
    excess = F.round(chi2 - noise_chi2, 10)
    strength = F.when(excess <= 0, 0.0).otherwise(
        F.try_divide(excess, max_chi2 - noise_chi2)
    )
    return F.pandas_udf(_solve_correlations, "double")(
        F.when(min_dim > 1, strength), min_dim, max_dim
    )
