"""Test survival analysis against a published trial and a brute-force log-rank reference."""

import random
from fractions import Fraction

import pytest

from tallywell.operators.survival import compare_survival, kaplan_meier

SURVIVAL_SCHEMA = "arm string, weeks int, ended boolean"

# Weeks of remission in the leukaemia trial of Freireich et al. (1963), and whether it ended.
TRIAL = [
    *(("drug", weeks, True) for weeks in (6, 6, 6, 7, 10, 13, 16, 22, 23)),
    *(
        ("drug", weeks, False)
        for weeks in (6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35)
    ),
    *(("placebo", weeks, True) for weeks in (1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8)),
    *(("placebo", weeks, True) for weeks in (11, 11, 12, 12, 15, 17, 22, 23)),
]


def compare_arms(table, subjects: list[tuple]) -> dict:
    curves = kaplan_meier(table(SURVIVAL_SCHEMA, subjects), "weeks", "ended", ["arm"])
    return {row.arm: row for row in compare_survival(curves, ["arm"]).collect()}


def log_rank(subjects: list[tuple], arm: str | None) -> float | None:
    excess = variance = 0
    for time in {weeks for _, weeks, ended in subjects if ended}:
        at_risk = [
            subject_arm == arm for subject_arm, weeks, _ in subjects if weeks >= time
        ]
        events = [
            subject_arm == arm
            for subject_arm, weeks, ended in subjects
            if weeks == time and ended
        ]
        n = len(at_risk)
        d = len(events)
        share = Fraction(sum(at_risk), len(at_risk))
        excess += sum(events) - d * share
        variance += d * share * (1 - share) * Fraction(n - d, max(n - 1, 1))
    return float(excess**2 / variance) if variance else None


def test_kaplan_meier_matches_published_curve_with_ties_and_censoring(table, any_scale):
    invalid_rows = [("drug", None, True), ("drug", -1, True), ("drug", 3, None)]
    curves = kaplan_meier(
        table(SURVIVAL_SCHEMA, TRIAL + invalid_rows), "weeks", "ended", ["arm"]
    )
    steps = curves.filter("arm = 'drug' AND events > 0").orderBy("duration").collect()
    assert [row.at_risk for row in steps] == [21, 17, 15, 12, 11, 7, 6]
    published = [0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448]
    assert [round(row.survival, 3) for row in steps] == published
    assert curves.filter("arm = 'placebo' AND duration = 23").first().survival == 0


def test_medians_and_log_rank_match_published_values(table):
    drug, placebo = (compare_arms(table, TRIAL)[arm] for arm in ("drug", "placebo"))
    assert (drug.median, placebo.median) == (23, 8)
    assert (drug.observed, round(drug.expected, 2), round(drug.chi2, 2)) == (
        9,
        19.25,
        16.79,
    )
    assert placebo.chi2 == pytest.approx(drug.chi2)
    assert drug.p_value == pytest.approx(4.17e-5, rel=0.01)


def test_one_vs_rest_log_rank_matches_reference(table, any_scale):
    rng = random.Random(0)
    arms = ["big"] * 8 + [None, *"abcdefg"]
    subjects = [
        (rng.choice(arms), rng.randint(1, 40), rng.random() < 0.7) for _ in range(300)
    ]
    subjects.append(("gone before any event", 0, False))
    chi2_by_arm = {arm: row.chi2 for arm, row in compare_arms(table, subjects).items()}
    assert chi2_by_arm == pytest.approx(
        {arm: log_rank(subjects, arm) for arm, _, _ in subjects}
    )
    assert chi2_by_arm["gone before any event"] is None


def test_single_group_has_null_log_rank_and_median_at_half_survival(table):
    row = compare_arms(table, [("a", weeks, weeks <= 5) for weeks in range(1, 11)])["a"]
    assert (row.median, row.chi2, row.p_value) == (5, None, None)
    assert (
        compare_arms(table, [("a", 1, True), ("a", 2, False), ("a", 2, False)])[
            "a"
        ].median
        is None
    )
