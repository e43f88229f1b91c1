"""Test funnels against a reference implementation that iterates over each user's events."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tallywell.operators import funnels

STEPS = ["open", "view", "open", "buy"]
RNG = random.Random(1)
EVENTS = [
    (
        RNG.choice([None, 0, 0, *RNG.choices(range(80), k=3)]),
        RNG.choice(["ios", None]),
        datetime(2024, 1, 1) + timedelta(minutes=RNG.randrange(12)),
        RNG.choice([*STEPS, "other", None]),
    )
    for _ in range(2500)
]


@pytest.fixture
def events(table):
    return table(
        "user_id bigint, platform string, ts timestamp_ntz, event_type string", EVENTS
    )


def expected_users(depth_fn) -> Counter:
    journeys = defaultdict(list)
    for user, platform, ts, event_type in EVENTS:
        if user is not None and event_type is not None:
            journeys[platform, user].append((ts, event_type))
    return Counter(
        (platform, step + 1)
        for (platform, _), journey in journeys.items()
        for step in range(depth_fn(sorted(journey)))
    )


def depth_in_order(journey) -> int:
    depth, reached_at = 0, datetime.min
    for ts, event_type in journey:
        if depth < len(STEPS) and event_type == STEPS[depth] and ts > reached_at:
            depth, reached_at = depth + 1, ts
    return depth


def depth_in_any_order(journey) -> int:
    seen_types = {event_type for _, event_type in journey}
    return next(
        (index for index, step in enumerate(STEPS) if step not in seen_types),
        len(STEPS),
    )


def collect_user_counts(funnel_df) -> dict:
    return {(row.platform, row.step): row.users for row in funnel_df.collect()}


def test_unordered_funnel_matches_reference(events):
    user_counts = collect_user_counts(funnels.funnel(events, STEPS, ["platform"]))
    assert user_counts == expected_users(depth_in_any_order)


def test_ordered_funnel_handles_ties_repeated_step_and_hot_user(events, any_scale):
    user_counts = collect_user_counts(
        funnels.ordered_funnel(events, STEPS, ["platform"])
    )
    assert user_counts == expected_users(depth_in_order)
    assert user_counts != expected_users(depth_in_any_order)
