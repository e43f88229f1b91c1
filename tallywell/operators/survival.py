"""Survival analysis of right-censored durations: Kaplan–Meier curves and the log-rank test.

Rows are pre-aggregated by group and duration, so large groups do not cause skew. Groups are never
cross joined with durations, so the cost scales with the row count even for millions of groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column
from tallywell.functions.distributions import chi2_p_value
from tallywell.functions.numeric import (
    as_double,
    round_for_comparison,
    is_finite,
    safe_divide,
    total,
)
from tallywell.operators.joins import join_dimension, with_scalars
from tallywell.operators.ordering import with_running_stats
from tallywell.workspace import materialize, collect_single_row

# Statistics below this threshold are floating-point error in observed minus expected events.
_CHI2_TOLERANCE = 1e-12


def _exit_count() -> Column:
    return F.col("events") + F.col("censored")


def _inclusive_cumsum(name: str) -> Column:
    return F.col(f"{name}_before") + F.col(name)


def _with_risk_sets(counts: DataFrame, by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the per-duration counts with ``at_risk`` added, and the largest group's row count."""
    counts = materialize(counts.withColumn("leaving", _exit_count()))
    (max_group_size,) = collect_single_row(
        counts.groupBy(*by).count().agg(F.zeroifnull(F.max("count")))
    )
    cumulative = with_running_stats(
        counts, by, ["duration"], ["leaving"], largest_group=max_group_size
    )
    at_risk = (F.col("leaving_total") - F.col("leaving_before")).alias("at_risk")
    return (
        cumulative.select(*by, "duration", at_risk, "events", "censored"),
        max_group_size,
    )


def kaplan_meier(
    df: DataFrame,
    duration: ColumnOrName,
    event_observed: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``at_risk``, ``events``, ``censored`` and ``survival`` per group and ``duration``.

    ``survival`` is the estimated probability of surviving beyond that duration. Rows where
    ``event_observed`` is false are right-censored: they count as at risk up to and including their
    duration. Rows with a missing or negative duration, or a null event flag, are dropped.
    """
    observations = df.select(
        *by,
        as_column(duration).alias("duration"),
        as_column(event_observed).alias("ended"),
    )
    counts = (
        observations.filter(
            (F.col("duration") >= 0) & is_finite("duration") & F.isnotnull("ended")
        )
        .groupBy(*by, "duration")
        .agg(
            F.count_if("ended").alias("events"),
            F.count_if(~F.col("ended")).alias("censored"),
        )
    )
    risk_table, max_group_size = _with_risk_sets(counts, by)
    # The log is null when events == at_risk. That is a curve's last row, so no later sum needs it.
    log_factors = risk_table.withColumn(
        "log_share", F.log1p(-safe_divide("events", "at_risk"))
    )
    cumulative = with_running_stats(
        log_factors, by, ["duration"], ["log_share"], largest_group=max_group_size
    )
    survival = F.zeroifnull(F.exp(_inclusive_cumsum("log_share")))
    return cumulative.select(*risk_table.columns, survival.alias("survival"))


def _log_rank_sums(curves: DataFrame) -> DataFrame:
    """Compute the cumulative log-rank hazard and variance terms by duration, pooled over groups."""
    counts = curves.groupBy("duration").agg(
        *(F.sum(c).alias(c) for c in ("events", "censored"))
    )
    pooled, num_durations = _with_risk_sets(counts, [])
    n, events = as_double("at_risk"), F.col("events")
    variance_factor = F.zeroifnull(safe_divide(events * (n - events), n - 1))
    terms = {
        "hazard": events / n,
        "linear": variance_factor / n,
        "square": variance_factor / (n * n),
    }
    cumulative = with_running_stats(
        pooled.withColumns(terms), [], ["duration"], list(terms), (), num_durations
    )
    return materialize(
        cumulative.select(
            "duration", *(_inclusive_cumsum(name).alias(name) for name in terms)
        )
    )


def compare_survival(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` survival time and a one-vs-rest log-rank test.

    ``curves`` is the output of ``kaplan_meier`` and is read twice. The median is null if survival
    stays above 0.5. ``observed`` and ``expected`` are the group's event counts; ``chi2`` and
    ``p_value`` are null when their difference has zero variance.

    The test sums over the event times of all groups. A group's risk set changes only at its own
    durations, so summation by parts needs only those rows and cumulative sums of the pooled events.
    """
    exits = _exit_count()
    at_risk = as_double("at_risk")
    variance = exits * (F.col("linear") - (2 * at_risk - exits) * F.col("square"))
    group_stats = materialize(
        join_dimension(curves, _log_rank_sums(curves), ["duration"])
        .groupBy(*by)
        .agg(
            F.min(
                F.when(round_for_comparison("survival") <= 0.5, F.col("duration"))
            ).alias("median"),
            F.sum("events").alias("observed"),
            F.sum(exits * F.col("hazard")).alias("expected"),
            F.sum(variance).alias("variance"),
            total(F.when(F.col("linear") > 0, exits)).alias("contenders"),
        )
    )
    # "contenders" counts subjects at risk at the first event time that contributes variance. The
    # variance is zero unless both the group and the rest have some. Integer counts detect this
    # exactly, whereas floating-point sums would not.
    totals = group_stats.agg(F.sum("contenders").alias("all_contenders"))
    has_variance = F.col("contenders").between(1, F.col("all_contenders") - 1)
    chi2 = F.when(
        has_variance,
        safe_divide((F.col("observed") - F.col("expected")) ** 2, "variance"),
    )
    return (
        with_scalars(group_stats, totals)
        .withColumn("chi2", F.when(chi2 < _CHI2_TOLERANCE, 0.0).otherwise(chi2))
        .withColumn("p_value", chi2_p_value("chi2", F.lit(1)))
        .select(*by, "median", "observed", "expected", "chi2", "p_value")
    )
