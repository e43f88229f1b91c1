"""Cox proportional hazards model for right-censored survival data.

A row's hazard is its stratum's nonparametric baseline hazard times the exponential of a linear
combination of its features. The coefficients maximise the partial likelihood by Newton's method,
using the Breslow (1974) approximation for ties. Each iteration aggregates by stratum and duration
and builds risk sets from cumulative sums, so it scales to strata of any size and collects only one
row to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column, constant_array
from tallywell.functions.distributions import normal_p_value
from tallywell.functions.numeric import (
    as_double,
    finite_or_null,
    safe_divide,
    sample_variance,
)
from tallywell.operators.joins import join_dimension
from tallywell.operators.ordering import with_running_stats
from tallywell.operators.reshape import (
    NamedColumns,
    to_column_map,
    explode_structs,
    make_struct,
)
from tallywell.workspace import materialize, collect_single_row

MAX_STEPS = 60

# The fit has converged once a step would improve the log-likelihood by less than roughly this.
_CONVERGENCE_TOLERANCE = 1e-9

# A standardised feature is treated as collinear if its information per event, conditional on the
# preceding features, is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class _Likelihood:
    """Log partial likelihood with its score (gradient) and information matrix (negative Hessian)."""

    value: float
    score: np.ndarray
    information: np.ndarray

    def covariance(self, feature_indices: list[int]) -> np.ndarray:
        """Return the coefficient covariance matrix for the given features, with zeros elsewhere."""
        inverse = np.zeros_like(self.information)
        block = np.ix_(feature_indices, feature_indices)
        inverse[block] = np.linalg.inv(self.information[block])
        return inverse


def _relative_hazard(values: Sequence[Column], weights: np.ndarray) -> Column:
    # A single array keeps the coefficients out of the generated code, so iterations can reuse it.
    weight_array = constant_array(weights)
    return F.exp(sum(weight_array[i] * value for i, value in enumerate(values)))


@dataclass(frozen=True)
class _SurvivalData:
    """Training rows with _stratum, duration, ended and ``width`` standardised features x0, x1, ..."""

    rows: DataFrame
    width: int
    most_durations: int

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.width), 2))

    def risk_sets(self, weights: np.ndarray) -> DataFrame:
        """Return, per stratum and duration with ``events``, the events' feature sums e0, e1, ... and
        the risk-set sums of the relative hazard ``w`` and of its products with one or two features.
        """
        indices = range(self.width)
        terms = {"w": "w", **{f"w{i}": f"w * x{i}" for i in indices}}
        terms |= {f"w{i}_{j}": f"w * x{i} * x{j}" for i, j in self._pairs}
        hazard = _relative_hazard([F.col(f"x{i}") for i in indices], weights)
        totals_df = (
            self.rows.withColumn("w", hazard)
            .groupBy("_stratum", "duration")
            .agg(
                F.count_if("ended").alias("events"),
                *(F.expr(f"sum(x{i}) FILTER (WHERE ended) AS e{i}") for i in indices),
                *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
            )
        )
        keyed_df = totals_df.withColumn("order", -F.col("duration"))
        cumulative_df = with_running_stats(
            keyed_df, ["_stratum"], ["order"], terms, (), self.most_durations
        )
        return cumulative_df.filter("events > 0").selectExpr(
            *totals_df.drop(*terms).columns,
            *(f"{name}_before + {name} AS {name}" for name in terms),
        )

    def likelihoods(self, weights: np.ndarray, moments: int = 1) -> list[_Likelihood]:
        """Return likelihoods with events weighted by ln(1 + duration) ** n, for 0 <= n < ``moments``."""
        means = [f"try_divide(w{i}, w)" for i in range(self.width)]
        linear_predictor = " + ".join(f"weights[{i}] * e{i}" for i in range(self.width))
        terms = [
            f"{linear_predictor} - events * coalesce(ln(w), double('NaN'))",
            *(f"e{i} - events * {mean}" for i, mean in enumerate(means)),
            *(
                f"events * (try_divide(w{i}_{j}, w) - {means[i]} * {means[j]})"
                for i, j in self._pairs
            ),
        ]
        sum_exprs = (
            f"sum(pow(log1p(duration), {n}) * ({t}))"
            for n in range(moments)
            for t in terms
        )
        risk_sets = self.risk_sets(weights).withColumn(
            "weights", constant_array(weights)
        )
        results = []
        for value, *derivatives in np.reshape(
            collect_single_row(risk_sets.selectExpr(*sum_exprs)), (moments, -1)
        ):
            upper = np.zeros((self.width, self.width))
            upper[np.triu_indices(self.width)] = derivatives[self.width :]
            information = upper + np.triu(upper, 1).T
            results.append(
                _Likelihood(value, np.array(derivatives[: self.width]), information)
            )
        return results


def _select_independent_features(initial: _Likelihood, event_count: int) -> list[int]:
    """Return indices of features that vary within risk sets and are not collinear with earlier ones."""
    selected = []
    for i, row in enumerate(initial.information):
        if (
            row[i] - row @ initial.covariance(selected) @ row
            > _COLLINEARITY_TOLERANCE * event_count
        ):
            selected.append(i)
    return selected


def _maximise_likelihood(
    data: _SurvivalData, event_count: int
) -> tuple[np.ndarray, list[int]]:
    """Run Newton's method with step halving; return the coefficients and selected feature indices."""
    weights, step_size = np.zeros(data.width), 1.0
    if not event_count:
        return weights, []
    (best,) = data.likelihoods(weights)
    selected = _select_independent_features(best, event_count)
    for _ in range(MAX_STEPS):
        step = best.covariance(selected) @ best.score
        if step @ best.score < _CONVERGENCE_TOLERANCE:
            return weights + step, selected
        (candidate,) = data.likelihoods(weights + step_size * step)
        rounding_tolerance = 1e-12 * abs(best.value)
        if (
            candidate.value >= best.value - rounding_tolerance
            and np.isfinite(candidate.information).all()
        ):
            weights = weights + step_size * step
            best = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise RuntimeError(f"the hazards did not settle in {MAX_STEPS} steps")


def _stratum(strata: Sequence[str]) -> Column:
    return F.struct(*strata) if strata else F.lit(0)


def _clean_duration(duration: ColumnOrName) -> Column:
    return F.when(as_double(duration) >= 0, finite_or_null(as_double(duration)))


@dataclass(frozen=True)
class HazardModel:
    """A fitted Cox model on standardised ``features``; ``used`` indexes the estimated ``weights``."""

    features: dict[str, Column]
    scales: np.ndarray
    weights: np.ndarray
    used: list[int]
    strata: Sequence[str]
    spells: _SurvivalData

    def effects(self, confidence: float = 0.95) -> DataFrame:
        """Return the per-unit ``hazard_ratio``, confidence interval and ``p_value`` per ``feature``.

        A ratio above 1 means earlier events. A small ``drift_p_value`` (the score test of Grambsch
        and Therneau, 1994) indicates non-proportional hazards, so the ratio is only a time average.
        All values are null for a feature that is constant within strata or collinear with earlier
        ones. A feature that perfectly orders the events gets an extreme ratio and unbounded interval.
        """
        std_errors, drift_z_scores = np.full((2, len(self.features)), np.nan)
        if self.used:
            fit, first_moment, second_moment = self.spells.likelihoods(
                self.weights, moments=3
            )
            covariance = fit.covariance(self.used)
            for i in self.used:
                cross_info = first_moment.information[i]
                drift_info = second_moment.information[i, i]
                std_errors[i] = np.sqrt(covariance[i, i])
                if (
                    variance := drift_info - cross_info @ covariance @ cross_info
                ) > _COLLINEARITY_TOLERANCE * drift_info:
                    drift_z_scores[i] = first_moment.score[i] / np.sqrt(variance)

        def to_finite_column(values: np.ndarray) -> Column:
            return finite_or_null(constant_array(values)[F.col("id")])

        z = to_finite_column(self.weights / std_errors)
        std_error = to_finite_column(std_errors / self.scales)
        z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
        return self.spells.rows.sparkSession.range(0, len(self.features), 1, 1).select(
            F.lit(list(self.features))[F.col("id")].alias("feature"),
            F.exp(z * std_error).alias("hazard_ratio"),
            F.exp((z - z_critical) * std_error).alias("ci_low"),
            F.exp((z + z_critical) * std_error).alias("ci_high"),
            normal_p_value(z).alias("p_value"),
            normal_p_value(to_finite_column(drift_z_scores)).alias("drift_p_value"),
        )

    def forecast(
        self, df: DataFrame, duration: ColumnOrName, horizon: float
    ) -> DataFrame:
        """Add ``relative_hazard`` and ``chance``, the probability of an event within ``horizon``
        given survival to ``duration``. The probability is null if the duration or a feature is
        missing, and 0 if the stratum had no training events in that interval.

        Each baseline hazard increment is added to a running sum one horizon before its event time
        and subtracted at that time. This gives the hazard over every window without a range join.
        """
        if horizon <= 0:
            raise ValueError(f"the horizon must be positive, not {horizon}")
        keyed_df = df.withColumns(
            {"_stratum": _stratum(self.strata), "_at": _clean_duration(duration)}
        )
        increment = safe_divide("events", "w")
        join_keys = ["_stratum", "_at"]
        sum_cols = ["hazard", "jumps"]
        window_start = make_struct(
            _at=F.col("duration") - horizon, hazard=increment, jumps=1
        )
        window_end = make_struct(_at=F.col("duration"), hazard=-increment, jumps=-1)
        deltas_df = materialize(
            self.spells.risk_sets(self.weights)
            .select("_stratum", explode_structs([window_start, window_end]))
            .unionByName(
                keyed_df.select(join_keys).filter(F.isnotnull("_at")),
                allowMissingColumns=True,
            )
            .groupBy(join_keys)
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols))
        )
        cumulative_df = with_running_stats(
            deltas_df, ["_stratum"], ["_at"], sum_cols, (), _max_stratum_size(deltas_df)
        )
        window_hazard = F.expr(
            "if(jumps_before + jumps > 0, greatest(hazard_before + hazard, 0), 0)"
        )
        baseline_df = materialize(
            cumulative_df.select(*join_keys, window_hazard.alias("_ahead"))
        )
        return (
            join_dimension(keyed_df, baseline_df, join_keys)
            .withColumn(
                "relative_hazard",
                _relative_hazard(self.features.values(), self.weights),
            )
            .withColumn("chance", -F.expm1(-F.col("_ahead") * F.col("relative_hazard")))
            .drop(*join_keys, "_ahead")
        )


def _max_stratum_size(df: DataFrame) -> int:
    return collect_single_row(
        df.groupBy("_stratum").count().agg(F.zeroifnull(F.max("count")))
    )[0]


def fit_hazard_model(
    df: DataFrame,
    duration: ColumnOrName,
    event: ColumnOrName,
    features: NamedColumns,
    strata: Sequence[str] = (),
) -> HazardModel:
    """Fit a Cox model to all rows. A row whose ``event`` flag is false is censored at its duration.

    Rows are compared only within ``strata``, where null is a distinct value. Rows with a missing or
    negative duration, a missing event flag or any missing feature are dropped. The cost is
    quadratic in the number of features, so this suits up to about a dozen.
    """
    values = {
        name: finite_or_null(as_double(column))
        for name, column in to_column_map(features).items()
    }
    if not values:
        raise ValueError("a model of hazards needs at least one feature")
    feature_cols = [f"x{i}" for i in range(len(values))]
    train_df = materialize(
        df.select(
            _stratum(strata),
            _clean_duration(duration),
            as_column(event),
            *values.values(),
        )
        .toDF("_stratum", "duration", "ended", *feature_cols)
        .dropna()
    )
    moments = (
        F.array(*map(aggregate, feature_cols)) for aggregate in (F.avg, sample_variance)
    )
    event_count, means, variances = collect_single_row(
        train_df.agg(F.count_if("ended"), *moments)
    )
    scales = np.sqrt([variance or 1.0 for variance in variances])

    def standardise(columns: dict[str, Column]) -> dict[str, Column]:
        column_stats = zip(columns.items(), means, scales.tolist())
        return {
            name: (value - (mean or 0.0)) / scale
            for (name, value), mean, scale in column_stats
        }

    max_distinct_durations = _max_stratum_size(
        train_df.select("_stratum", "duration").distinct()
    )
    data = _SurvivalData(
        train_df.withColumns(standardise(to_column_map(feature_cols))),
        len(feature_cols),
        max_distinct_durations,
    )
    return HazardModel(
        standardise(values),
        scales,
        *_maximise_likelihood(data, event_count),
        strata,
        data,
    )
