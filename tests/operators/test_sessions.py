"""Test sessionization and transitions on a small event log with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from tallywell.operators.sessions import sessionize, transitions

START = datetime(1969, 12, 31, 23, 10)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@pytest.fixture
def events(table):
    rows = [
        (2, 1, at(0), "view"),
        (1, 1, at(0), "buy"),
        (3, 1, at(1800), "view"),
        (4, 1, at(3600), "view"),
        (5, 1, at(5400.000001), "buy"),
        (6, 2, at(1), "view"),
    ]
    return table(
        "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string", rows
    )


def test_session_ends_only_when_gap_exceeds_idle_timeout(events):
    assert sorted(sessionize(events, ["view", "buy"], idle_minutes=30).collect()) == [
        (1, 1, at(0), at(3600), 4, "buy", "view", 2),
        (1, 2, at(5400.000001), at(5400.000001), 1, "buy", "buy", 0),
        (2, 1, at(1), at(1), 1, "view", "view", 1),
    ]


def test_each_event_transitions_to_next_event_or_exit(events, any_scale):
    assert set(transitions(events, idle_minutes=30).collect()) == {
        ("buy", "view", 1, 1, 0.5, 0.0),
        ("buy", None, 1, 1, 0.5, None),
        ("view", "view", 2, 1, 0.5, 1800.0),
        ("view", None, 2, 2, 0.5, None),
    }
