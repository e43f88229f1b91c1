"""Test rule mining against an exhaustive search over all combinations of conditions."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallywell.operators.rules import quartile_bands, search_rules

ATTRIBUTES = list("abcdefg")
CLIENT_SCHEMA = "a string, b int, c boolean, d int, e int, f int, g string, left boolean, held boolean"


def rule_generalizations(rule: tuple) -> set[tuple]:
    return set(product(*({value, None} for value in rule)))


def rate(outcomes: list[bool]) -> Fraction:
    return Fraction(sum(outcomes), len(outcomes) or 1)


@pytest.fixture(scope="module")
def clients() -> list[tuple]:
    """Generate clients with high churn when conditions on four non-adjacent attributes all hold."""
    rng, rows = random.Random(0), []
    domains = (
        ["x", "", None],
        [0, 1],
        [True, False],
        [0, 0, 0, 1, None],
        [0, 1],
        range(9),
        "yz",
    )
    for _ in range(1500):
        values = [rng.choice(domain) for domain in domains]
        is_planted = (values[0], values[2], values[4], values[6]) == (
            "x",
            False,
            1,
            "z",
        )
        rows.append(
            (*values, rng.random() < (0.9 if is_planted else 0.1), rng.random() < 0.2)
        )
    return rows


def test_rules_match_exhaustive_search(table, clients, any_scale):
    train = defaultdict(list)
    holdout = defaultdict(list)
    for *values, churned, is_holdout in clients:
        for rule in rule_generalizations(values):
            (holdout if is_holdout else train)[rule].append(churned)
    baseline = holdout[(None,) * len(ATTRIBUTES)]
    expected = Counter(
        (
            *rule,
            len(labels),
            sum(labels),
            sum(labels) / len(labels),
            len(holdout[rule]),
            sum(holdout[rule]),
        )
        + (rate(holdout[rule]) > rate(baseline),)
        for rule, labels in train.items()
        if len(labels) >= 25
        and all(
            rate(labels) > rate(train[other])
            for other in rule_generalizations(rule) - {rule}
        )
        and any(value is not None for value in rule)
    )
    actual = search_rules(
        table(CLIENT_SCHEMA, clients), "left", ATTRIBUTES, F.col("held"), 25
    ).collect()
    assert Counter(map(tuple, actual)) == expected
    (planted_rule,) = (
        row for row in actual if row[:7] == ("x", None, False, None, 1, None, "z")
    )
    assert (
        planted_rule.confirmed and planted_rule.held_hits > 0.7 * planted_rule.held_rows
    )


def test_min_share_is_inclusive_and_redundant_conditions_are_pruned(table):
    rows = [("x", 1, True)] * 7 + [("y", 2, True)] * 6 + [("z", 3, False)] * 87
    clients = table("a string, b int, left boolean", rows)
    rules = search_rules(
        clients, "left", ["a", "b"], F.lit(False), min_rows=1, min_share=0.07
    )
    assert {(row.a, row.b, row.confirmed) for row in rules.collect()} == {
        ("x", None, False),
        (None, 1, False),
    }


def test_value_on_quartile_boundary_falls_in_lower_band(table):
    schema = "money decimal(18,2), unknown int"
    sample = table(schema, [(Decimal(cents) / 100, None) for cents in (10, 20, 40)])
    bands = quartile_bands(sample, ["money", "unknown"])
    df = table(
        schema, [*((Decimal(c) / 100, 5) for c in (15, 16, 20, 30, 31)), (None, None)]
    )
    expected = [(1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (None, None)]
    assert df.select(*bands.values()).collect() == expected
