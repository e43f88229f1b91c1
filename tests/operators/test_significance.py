"""Check hypothesis tests against hand-computed results and brute-force pair counts."""

import random
from datetime import date

import pytest

from tallywell.operators.backlog import prioritize_hypotheses
from tallywell.operators.enrolment import check_sample_ratio
from tallywell.operators.revenue_experiments import add_ab_decision
from tallywell.operators.significance import (
    apply_bonferroni,
    choose_test,
    mann_whitney,
    pairwise_t_tests,
    t_test,
    z_test,
)

A, B = [1, 2, 2, 3, 5], [2, 4, 5, 6, 7, 9]


def about(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture
def run(table):
    """Return a helper that runs a test on each named pair of samples and keys results by name."""

    def run_test(test_fn, cases: dict, **options):
        rows = [
            (name, arm, value)
            for name, samples in cases.items()
            for arm, sample in zip("abc", [*samples, [99]])
            for value in [*sample, None]
        ]
        df = table("name string, arm string, x double", rows)
        results = test_fn(df, "x", "arm", "a", "b", ["name"], **options)
        return {row.name: row for row in results.collect()}

    return run_test


def test_student(run):
    cases = {
        "usual": (A, B),
        "single": ([1], [2, 4]),
        "flat": ([0.1] * 9, [0.3] * 7),
        "empty": ([], B),
    }
    results = run(t_test, cases)
    usual = results["usual"]
    assert (usual.t, usual.dof, usual.p_value) == about(-2.309554, 9, 0.046270)
    assert usual.reject
    assert results["single"].t == pytest.approx(-2 / 3**0.5)
    for name in ("flat", "empty"):
        assert (results[name].t, results[name].p_value, results[name].reject) == (
            None,
            None,
            False,
        )


def test_welch(run):
    row = run(t_test, {"usual": (A, B)}, equal_var=False)["usual"]
    assert (row.t, row.dof, row.p_value) == about(-2.413874, 8.458405, 0.040659)


def test_pairwise_t_tests_skip_null_and_singleton_groups(table):
    rows = [
        *(("b", x) for x in B),
        *(("a", x) for x in A),
        ("c", 1),
        (None, 1),
        (None, 2),
    ]
    (row,) = pairwise_t_tests(table("name string, x int", rows), "x", "name").collect()
    assert (row.group_a, row.group_b) == ("a", "b")
    assert (row.p_value, row.welch_p_value) == about(0.046270, 0.040659)


def test_mann_whitney(run, any_scale):
    rng = random.Random(1)
    large_samples = [
        [rng.choice([0, 0, rng.randrange(60)]) for _ in range(n)] for n in (300, 200)
    ]
    cases = {
        "usual": (A, B),
        "swapped": (B, A),
        "many": large_samples,
        "tied": ([1, 1], [1]),
        "empty": ([], B),
    }
    results = run(mann_whitney, cases)
    usual = results["usual"]
    swapped = results["swapped"]
    assert (usual.u, usual.z, usual.p_value) == about(4.5, 1.846849, 0.064769)
    assert (swapped.u, swapped.p_value) == about(30 - usual.u, usual.p_value)
    assert results["many"].u == sum(
        (a > b) + (a == b) / 2 for a in large_samples[0] for b in large_samples[1]
    )
    assert (results["tied"].u, results["tied"].p_value) == (1, None)
    assert (results["empty"].u, results["empty"].p_value) == (None, None)


def test_choose_test_selects_method_from_sample_properties(run):
    uniform = list(range(30))
    cases = {
        "none": ([], uniform),
        "z_test": ([0, 1], [1]),
        "mann_whitney": (uniform[:29], uniform),
        "mann_whitney, skewed": ([*uniform, 500], uniform),
        "welch": ([2 * x for x in uniform], uniform),
        "welch, constant": ([0.1] * 30, uniform),
        "student": ([x + 7 for x in uniform], uniform),
        "student, constants": ([0.1] * 30, [0.7] * 31),
    }
    methods = {name: row.method for name, row in run(choose_test, cases).items()}
    assert methods == {name: name.split(",")[0] for name in cases}


def test_proportion_z_test_pools_arms(table):
    counts = table(
        "arm string, hits int, n int", [("A1", 20, 90), ("A2", 30, 110), ("B", 30, 200)]
    )
    row = z_test(counts, "hits", "n", "arm", ("A1", "A2"), "B").first()
    assert (row.hits_a, row.n_a, row.z, row.p_value) == about(50, 200, 2.5, 0.012419)


def test_bonferroni_counts_only_non_null_p_values_per_family(table):
    rows = [("x", 0.01), ("x", 0.04), ("x", 0.5), ("x", None), ("y", 0.02)]
    adjusted = apply_bonferroni(
        table("family string, p_value double", rows), ["family"]
    ).collect()
    assert {row.p_value: (row.p_adjusted, row.reject) for row in adjusted} == {
        0.01: (0.03, True),
        0.04: (0.12, False),
        0.5: (1.0, False),
        None: (None, False),
        0.02: (0.02, True),
    }


def test_sample_ratio_is_checked_against_allocation_weights(table):
    sizes = {
        ("even", "X"): 90,
        ("even", "Y"): 100,
        ("even", "Z"): 110,
        ("ramp", "A"): 90,
    }
    sizes |= {("ramp", "B"): 10, ("broken", "A"): 50}
    rows = [
        (user, *arm, date.min) for arm, size in sizes.items() for user in range(size)
    ]
    enrolments = table(
        "user_id bigint, test_name string, arm string, enrolled_on date", rows
    )
    weights = {"even": dict.fromkeys("XYZ", 1), "ramp": {"A": 9, "B": 1}}
    results = {
        row.test_name: row for row in check_sample_ratio(enrolments, weights).collect()
    }
    assert (results["even"].chi2, results["even"].p_value) == about(2, 0.367879)
    assert (results["ramp"].chi2, results["ramp"].mismatch) == (0, False)
    assert (results["broken"].chi2, results["broken"].mismatch) == (50, True)


@pytest.mark.parametrize(
    ("u", "reject", "decision"),
    [(10, True, "b_wins"), (90, True, "a_wins"), (10, False, "inconclusive")],
)
def test_decision_uses_only_primary_metric_on_clean_data(table, u, reject, decision):
    test_results = table(
        "dataset string, metric string, n_a int, n_b int, u double, reject boolean",
        [
            ("clean", "orders_per_visitor", 10, 10, u, reject),
            ("raw", "orders_per_visitor", 10, 10, 0, True),
            ("clean", "order_value", 10, 10, 100, True),
        ],
    )
    assert {row.decision for row in add_ab_decision(test_results).collect()} == {
        decision
    }


def test_equal_priority_scores_share_a_rank(table):
    backlog = table(
        "id int, reach int, impact int, confidence int, effort int",
        [(1, 10, 7, 8, 5), (2, 3, 1, 1, 10), (3, 1, 3, 1, 10), (4, 1, 1, 1, 0)],
    )
    ranked = prioritize_hypotheses(backlog).select(
        "id", "ice", "rice", "ice_rank", "rice_rank"
    )
    assert sorted(ranked.collect()) == [
        (1, 11.2, 112, 1, 1),
        (2, 0.1, 0.3, 3, 2),
        (3, 0.3, 0.3, 2, 2),
        (4, None, None, None, None),
    ]
