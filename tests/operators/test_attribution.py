"""Test attribution against a hand-solved Markov chain and brute-force channel removal."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest

from tallywell.operators.attribution import attribute_paths, count_path_steps
from tallywell.plans import marketing
from tallywell.sources.catalog import SCHEMAS
from tests.support.definitions import assert_rows_equal, fetch_sql_rows
from tests.support.failures import losses_after_checkpoints

TIMELINE_SQL = """
SELECT user_id, channel, revenue
FROM (SELECT DISTINCT * FROM visits UNION ALL BY NAME SELECT DISTINCT * FROM purchases)
ORDER BY user_id, ts, visit_id NULLS LAST
"""


def run_attribution(
    table, visits: list[tuple], orders: list[tuple], **limits
) -> list[tuple]:
    """Run attribution on (user, day, channel) visits and (user, day, revenue) orders."""
    visit_rows = [
        (n, u, datetime(2024, 1, d), c, None, None)
        for n, (u, d, c) in enumerate(visits)
    ]
    order_rows = [
        (n, u, datetime(2024, 1, d), Decimal(r)) for n, (u, d, r) in enumerate(orders)
    ]
    duplicated_dfs = table(SCHEMAS["visits"], visit_rows * 2), table(
        SCHEMAS["purchases"], order_rows * 2
    )
    return attribute_paths(count_path_steps(*duplicated_dfs), **limits).collect()


def reference_removal_effects(data_dir: str) -> list[tuple]:
    paths, revenue = [], 0
    for _, rows in groupby(fetch_sql_rows(TIMELINE_SQL, data_dir), lambda row: row[0]):
        user_paths = []
        for _, channel, order_revenue in rows:
            if order_revenue is None:
                user_paths += (
                    [["<start>", "<loss>"]]
                    if not user_paths or user_paths[-1][-1] == "<win>"
                    else []
                )
                user_paths[-1].insert(-1, channel)
            elif user_paths:
                user_paths[-1][-1], revenue = "<win>", revenue + order_revenue
        paths += user_paths
    channels = list({channel for path in paths for channel in path[1:-1]})
    states = ["<start>", *channels, "<loss>", "<win>"]
    transitions = Counter(step for path in paths for step in pairwise(path))
    counts = np.array(
        [[transitions[src, dst] for dst in states] for src in states[:-2]]
    )

    def conversion_probability(*removed: str | None) -> float:
        probs = (
            counts
            / counts.sum(axis=1, keepdims=True)
            * [s not in removed for s in states]
        )
        return np.linalg.solve(np.eye(len(probs)) - probs[:, :-2], probs[:, -1])[0]

    effects = np.array(
        [
            1 - conversion_probability(channel) / conversion_probability()
            for channel in channels
        ]
    )
    converted = [path for path in paths if path[-1] == "<win>"]
    first_touch, last_touch = (
        Counter(path[index] for path in converted) for index in (1, -2)
    )
    return [
        (
            channel,
            first_touch[channel],
            last_touch[channel],
            effect,
            share * len(converted),
            share * float(revenue),
        )
        for channel, effect, share in zip(channels, effects, effects / effects.sum())
    ]


def test_attribution_matches_hand_solved_markov_chain(table):
    # The paths are a > b > win, a > loss and b > win, so 2/3 convert: 1/3 without a, 0 without b.
    # User 1's two orders count as one conversion, and user 2's first order precedes any visit.
    visits = [(1, 1, "a"), (1, 2, "b"), (1, 9, "a"), (2, 5, "b")]
    orders = [(1, 2, 10), (1, 3, 20), (2, 4, 999), (2, 5, 30), (3, 1, 999)]
    expected = [("a", 1, 0, 0.5, 2 / 3, 20.0), ("b", 1, 2, 1.0, 4 / 3, 40.0)]
    assert_rows_equal(run_attribution(table, visits, orders), expected)


def test_assigns_no_credit_without_conversions(table):
    assert run_attribution(table, [(1, 2, None)], [(1, 1, 5)]) == [
        (None, 0, 0, None, None, None)
    ]
    assert run_attribution(table, [], []) == []


def test_raises_when_max_channels_is_exceeded(table):
    with pytest.raises(ValueError, match="max_channels"):
        run_attribution(table, [(1, 1, "a"), (1, 2, "b")], [], max_channels=1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_matches_reference_when_hot_user_spans_partitions(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    with losses_after_checkpoints(spark):
        result = marketing.channel_path_attribution(spark, data_dir)
    assert_rows_equal(result.collect(), reference_removal_effects(data_dir))
