"""Tests for numeric, date, distance and p-value functions against known values."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallywell.functions import dates, geo, numeric
from tallywell.functions.distributions import (
    chi2_p_value,
    normal_p_value,
    student_p_value,
)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_undefined_values_are_null(evaluate):
    non_finite = [
        numeric.finite_or_null(F.lit(value))
        for value in (math.nan, math.inf, -math.inf)
    ]
    null_double = F.lit(None).cast("double")
    undefined = [
        *non_finite,
        numeric.safe_divide(F.lit(1), F.lit(0)),
        numeric.clamp(null_double, 0, 1),
    ]
    assert evaluate(*undefined) == [None] * 5


def test_floor_to_rounds_toward_negative_infinity(evaluate):
    assert evaluate(*(numeric.floor_to(F.lit(x), 10) for x in (-0.5, 0, 19.9))) == [
        -10,
        0,
        10,
    ]


def test_decimal_bins_include_lower_edge(evaluate):
    tenths = [F.lit(Decimal(n) / 10) for n in range(1, 12)]
    bins = [
        numeric.equal_width_bin(x, tenths[0], tenths[-1], 10, exact=True)
        for x in tenths
    ]
    assert evaluate(*bins) == [*range(10), 9]


def test_periods_across_year_boundary(evaluate):
    sunday = F.lit(date(2023, 12, 31))
    monday = F.lit(date(2024, 1, 1))
    period_diffs = [
        dates.periods_between(sunday, monday, grain)
        for grain in ("day", "week", "month")
    ]
    assert evaluate(*period_diffs, dates.iso_weekday(sunday)) == [1, 1, 1, 7]
    assert evaluate(dates.period_start(F.lit(date(2021, 1, 3)), "week")) == [
        date(2020, 12, 28)
    ]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        dates.period_start("ts", "fortnight")


def test_dst_does_not_shift_ntz_timestamps(table, as_if_large):
    dst_rows = [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30, 0, 1))]
    result = table("a timestamp_ntz, b timestamp_ntz", dst_rows).select(
        dates.seconds_between("a", "b"),
        dates.epoch_seconds("b"),
        dates.time_slot("b", 1800),
    )
    assert result.first() == (
        Decimal("3600.000001"),
        Decimal("1710041400.000001"),
        950_023,
    )


def test_great_circle_distances(evaluate):
    points = [(11.0, 20.0), (10.0, 20.0), (-10.0, -160.0)]
    distances = [
        geo.distance_to_point_km(F.lit(lat), F.lit(lon), geo.Point(10, 20))
        for lat, lon in points
    ]
    assert evaluate(*distances) == pytest.approx(
        [111.195080, 0, math.pi * geo.EARTH_RADIUS_KM]
    )


def test_normal_p_values(evaluate):
    z_scores = [0.0, 1e-6, -1.96, 7.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    p_values = evaluate(*(normal_p_value(F.lit(z)) for z in z_scores))
    assert p_values == pytest.approx(expected, rel=1e-10, abs=0)
    assert evaluate(normal_p_value(F.lit(8)), normal_p_value(F.lit(None))) == [0, None]


@pytest.mark.parametrize("t", [0.0, 1e-7, 0.7, -3.0, 6.0])
def test_student_p_values_match_closed_forms(evaluate, t):
    expected = {
        1: 1 - 2 * math.atan(abs(t)) / math.pi,
        2: 1 - abs(t) / math.sqrt(2 + t * t),
        1e13: math.erfc(abs(t) / math.sqrt(2)),
    }
    p_values = evaluate(*(student_p_value(F.lit(t), F.lit(dof)) for dof in expected))
    assert p_values == pytest.approx(list(expected.values()), rel=1e-9, abs=0)


def test_student_p_values_are_continuous_at_approximation_threshold(evaluate):
    below, above = evaluate(
        *(student_p_value(F.lit(5), F.lit(dof)) for dof in (1e7, 1e7 + 1))
    )
    assert below == pytest.approx(above, rel=1e-7, abs=0)


def test_chi2_p_values_match_closed_forms(evaluate):
    expected = {
        (0, 3): 1,
        (2, 2): math.exp(-1),
        (40, 4): 21 * math.exp(-20),
        (4, 1): math.erfc(math.sqrt(2)),
    }
    p_values = evaluate(*(chi2_p_value(F.lit(x), F.lit(dof)) for x, dof in expected))
    assert p_values == pytest.approx(list(expected.values()), rel=1e-10, abs=0)
