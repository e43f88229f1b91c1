"""Modified BG/NBD model of repeat purchases and churn.

While a buyer is active, their purchase days follow a Poisson process whose rate is gamma
distributed across buyers. After each purchase day, including the first, they churn with a beta
distributed dropout probability (Fader, Hardie and Lee, 2005; Batislam, Denizel and Filiztekin, 2007).

A buyer's history consists of ``repeats`` (purchase days after the first), ``recency`` (days from
the first purchase to the last) and ``tenure`` (days from the first purchase to the last observed day).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import constant_array
from tallywell.workspace import materialize

HISTORY_COLUMNS = ("repeats", "recency", "tenure")

# A wide normal prior on the log parameters keeps the estimates finite on any data.
_PRIOR_MEAN = np.log([1.0, 10.0, 2.0, 2.0])
_PRIOR_STDDEV = 3.0

_MAX_STEPS = 60
_MAX_STEP_SIZE = 1.5
_CONVERGENCE_TOLERANCE = 1e-3
_FINITE_DIFF_STEP = 1e-3


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Gamma parameters of the daily purchase rate and beta parameters of the dropout probability."""

    rate_shape: float
    rate_days: float
    leave: float
    stay: float

    def chance_active(self) -> Column:
        """Return the probability that a buyer is still active, given their history."""
        repeats, recency, tenure = map(F.col, HISTORY_COLUMNS)
        inactivity_ratio = (self.rate_days + tenure) / (self.rate_days + recency)
        dropout_odds = (
            self.leave
            / (self.stay + repeats)
            * inactivity_ratio ** (self.rate_shape + repeats)
        )
        return 1 / (1 + dropout_odds)

    def expected_days(self, days: Column) -> Column:
        """Return a buyer's expected number of purchase days in the next ``days``.

        This is the sum over k of the probability that the process generates at least k purchase days
        (a negative binomial tail) times the probability that the buyer is still active for the k-th.
        """
        posterior_shape, posterior_stay = (
            F.col("repeats") + prior for prior in (self.rate_shape, self.stay)
        )
        horizon_fraction = days / (self.rate_days + F.col("tenure") + days)

        def add_term(acc: Column, k: Column) -> Column:
            expected, pmf, tail_prob, survival = (acc[i] for i in range(4))
            next_pmf = pmf * horizon_fraction * (posterior_shape + k - 1) / k
            next_survival = (
                survival * (posterior_stay + k) / (self.leave + posterior_stay + k)
            )
            return F.array(
                expected + tail_prob * survival,
                next_pmf,
                tail_prob - next_pmf,
                next_survival,
            )

        prob_zero = (1 - horizon_fraction) ** posterior_shape
        initial = F.array(F.lit(0.0), prob_zero, 1 - prob_zero, F.lit(1.0))
        expected_if_active = F.aggregate(
            F.sequence(F.lit(1), F.greatest(days, F.lit(1))), initial, add_term
        )[0]
        return self.chance_active() * F.greatest(expected_if_active, F.lit(0.0))


def _log_rising_factorial(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the logarithm of x * (x + 1) * ... * (x + n - 1)."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(x + n) - log_gamma(x)


def build_log_likelihood(buyers: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the total log-likelihood for each row of four parameters.

    Buyers are pre-aggregated by history up front. Each call then runs one aggregation over those
    counts, summing decimals so that the result is independent of partitioning. The gamma function
    terms depend only on ``repeats``, whose cardinality is bounded by the number of days, and are
    added on the driver.
    """
    history_counts = materialize(buyers.groupBy(*HISTORY_COLUMNS).count())
    counts_by_repeats = sorted(history_counts.groupBy("repeats").sum("count").collect())
    x, buyer_counts = np.array(counts_by_repeats, float).reshape(-1, 2).T

    def log_likelihood(parameters: np.ndarray) -> np.ndarray:
        shape, rate_days, leave, stay = (
            constant_array(values)[F.col("at")] for values in parameters.T
        )
        repeats, recency, tenure = map(F.col, HISTORY_COLUMNS)
        active_term = ((rate_days + recency) / (rate_days + tenure)) ** (
            shape + repeats
        )
        history_term = F.ln(leave / (stay + repeats) + active_term) - (
            shape + repeats
        ) * F.ln(rate_days + recency)
        param_index = F.explode(F.sequence(F.lit(0), F.lit(len(parameters) - 1)))
        weighted_sum = F.sum((history_term * F.col("count")).cast("decimal(38,16)"))
        sums = dict(
            history_counts.withColumn("at", param_index)
            .groupBy("at")
            .agg(weighted_sum)
            .collect()
        )

        r, alpha, a, b = parameters.T[:, :, None]
        gamma_terms = _log_rising_factorial(r, x) + r * np.log(alpha)
        beta_terms = _log_rising_factorial(b, x + 1) - _log_rising_factorial(
            a + b, x + 1
        )
        return (gamma_terms + beta_terms) @ buyer_counts + [
            float(sums.get(n, 0)) for n in range(len(parameters))
        ]

    return log_likelihood


def _finite_difference_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian by central differences, calling ``objective`` once."""
    num_params = len(point)
    offsets = np.array(
        [m for m in product((0, 1, -1), repeat=num_params) if np.count_nonzero(m) <= 2]
    )
    values = objective(point + _FINITE_DIFF_STEP * offsets)
    deltas = values - values[0]
    num_axes = np.count_nonzero(offsets, axis=1)
    on_axis = deltas * (num_axes == 1)
    off_axis = deltas * (num_axes == 2)
    hessian = offsets.T * off_axis @ offsets / 4
    np.fill_diagonal(hessian, on_axis @ offsets**2)
    return (
        values[0],
        on_axis @ offsets / (2 * _FINITE_DIFF_STEP),
        hessian / _FINITE_DIFF_STEP**2,
    )


def fit_repeat_model(buyers: DataFrame) -> RepeatPurchaseModel:
    """Fit maximum a posteriori parameters by Newton's method, running one Spark job per iteration."""
    log_likelihood = build_log_likelihood(buyers)

    def log_posterior(log_params: np.ndarray) -> np.ndarray:
        prior_penalty = (
            np.square((log_params - _PRIOR_MEAN) / _PRIOR_STDDEV).sum(axis=1) / 2
        )
        return log_likelihood(np.exp(log_params)) - prior_penalty

    point = _PRIOR_MEAN
    best_value = -math.inf
    step = np.zeros_like(_PRIOR_MEAN)
    for _ in range(_MAX_STEPS):
        value, gradient, hessian = _finite_difference_derivatives(
            log_posterior, point + step
        )
        if value < best_value:
            step /= 2
        else:
            point, best_value = point + step, value
            # Absolute eigenvalues keep the step an ascent direction near saddle points.
            eigenvalues, eigenvectors = np.linalg.eigh(hessian)
            step = eigenvectors @ (
                gradient @ eigenvectors / np.abs(eigenvalues).clip(1e-9)
            )
            step /= max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return RepeatPurchaseModel(*np.exp(point).tolist())
