"""Test cohort metrics and unit economics on a small set of users."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallywell.operators import acquisition, cohorts
from tallywell.operators.cohorts import CohortSpec
from tallywell.sources.catalog import SCHEMAS

SPEC = CohortSpec(as_of=date(2024, 1, 5), horizon=3)


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 1, day, hour)


@pytest.fixture
def visits(table):
    """Three users acquired via "mail" on Jan 1, one via "free" on Jan 2, one in an immature cohort."""
    rows = [
        (2, 1, at(1), "free"),
        (1, 1, at(1), "mail"),
        (3, 1, at(3), "free"),
        (4, 2, at(1), "mail"),
        (5, 3, at(1), "mail"),
        (6, 4, at(2), "free"),
        (7, 5, at(3, 0), "mail"),
    ]
    return table(SCHEMAS["visits"], [(*row, "phone", f"land {row[1]}") for row in rows])


@pytest.fixture
def purchases(table):
    """Orders covering pre-acquisition, duplicate, past-horizon and immature-cohort cases."""
    rows = [
        (1, 1, at(1, 11), 500),
        (2, 1, at(2), 100),
        (2, 1, at(2), 100),
        (3, 2, at(3), 50),
    ]
    rows += [(4, 2, at(4, 0), 900), (5, 5, at(3), 70)]
    return table(SCHEMAS["purchases"], [(*row[:3], Decimal(row[3])) for row in rows])


@pytest.fixture
def profiles(visits, purchases):
    return acquisition.build_user_profiles(visits, purchases)


@pytest.fixture
def spend(table):
    rows = [(1, 1, 120), (1, 1, 120), (2, 1, -20), (3, 2, 40)]
    cost_rows = [
        (line_id, at(day).date(), "mail", None, Decimal(cost))
        for line_id, day, cost in rows
    ]
    return acquisition.daily_spend(table(SCHEMAS["ad_costs"], cost_rows))


def curve(df, column: str) -> list:
    return [row[column] for row in df.orderBy("age").collect()]


@pytest.mark.parametrize(
    ("grain", "cutoff"),
    [
        ("day", date(2024, 2, 12)),
        ("week", date(2024, 1, 29)),
        ("month", date(2023, 12, 1)),
    ],
)
def test_maturity_cutoff_excludes_incomplete_period(grain, cutoff):
    assert CohortSpec(date(2024, 2, 14), 3, grain).cutoff == cutoff


def test_cohort_spec_rejects_zero_horizon():
    with pytest.raises(ValueError, match="horizon"):
        CohortSpec(date(2024, 1, 1), 0)


def test_overall_retention_ltv_and_conversion_curves(profiles, visits, purchases):
    assert curve(cohorts.retention(profiles, visits, SPEC), "retention") == [1, 0, 0.25]
    assert curve(cohorts.ltv(profiles, purchases, SPEC), "ltv") == [0, 25, 37.5]
    assert curve(cohorts.conversion_curve(profiles, purchases, SPEC), "converted") == [
        0,
        1,
        2,
    ]


def test_break_even_counts_as_payback_with_cost_split_across_segments(
    profiles, purchases, spend
):
    economics = cohorts.unit_economics(
        profiles, purchases, spend, SPEC, ["channel", "country"]
    )
    result = cohorts.payback(cohorts.roi(economics, ["channel"]), ["channel"])
    assert sorted(result.collect()) == [
        ("free", 1, None, None),
        ("mail", 3, pytest.approx(1.5), 1),
    ]


def test_spend_without_new_users_is_unallocated(profiles, spend):
    row = acquisition.cac(profiles, spend).filter("channel = 'mail'").first()
    assert (row.new_users, row.allocated_spend, row.unallocated_spend, row.cac) == (
        4,
        100,
        40,
        25,
    )
