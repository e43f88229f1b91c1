"""Streaming jobs count each row exactly once across files, runs and failures."""

from datetime import date, datetime, timedelta

import pytest

from tallywell.sources.catalog import SCHEMAS
from tallywell.sources.results import list_partitions, list_versions
from tallywell.streaming import active_users, dashboard, experiment_funnels

START = datetime(2024, 3, 9, 23, 30)

parametrize_after_writing = pytest.mark.parametrize("after_writing", [False, True])


def make_card_event(event_id: int, event_hours: float, received_hours: float) -> tuple:
    """Build an event whose reader ID equals its event ID. Times are hour offsets from ``START``."""
    ts, received_at = (
        START + timedelta(hours=hours) for hours in (event_hours, received_hours)
    )
    return (event_id, ts, received_at, event_id, 1, "show", None, "news", "18-24")


def collect_daily_counts(spark, output_dir) -> dict:
    rows = dashboard.read_daily_counts(spark, output_dir).collect()
    return {row.event_date: row.interactions for row in rows}


@parametrize_after_writing
def test_daily_counts(
    spark, inbox, output_dir, deliver, stopped, as_if_large, after_writing
):
    on_time = make_card_event(1, 0, 0)
    clock_ahead = make_card_event(2, 9000, 1)
    deliver("card_events", [on_time, on_time, clock_ahead, make_card_event(3, 72, 72)])
    dashboard.refresh_daily_counts(spark, inbox, output_dir)
    assert collect_daily_counts(spark, output_dir) == {
        date(2024, 3, 9): 1,
        date(2024, 3, 12): 1,
    }

    at_lateness_limit = make_card_event(4, 0, 72)
    too_late = make_card_event(5, 0, 72.001)
    deliver("card_events", [on_time, clock_ahead, at_lateness_limit, too_late])
    deliver("card_events", [make_card_event(6, 2400, 2400)])
    with stopped("counts", after_writing):
        dashboard.refresh_daily_counts(spark, inbox, output_dir, files_per_batch=1)
    dashboard.refresh_daily_counts(spark, inbox, output_dir, files_per_batch=1)

    expected = {date(2024, 3, 9): 2, date(2024, 3, 12): 1, date(2024, 6, 17): 1}
    assert collect_daily_counts(spark, output_dir) == expected
    rejected_df = dashboard.read_rejected_events(spark, output_dir).select(
        "event_id", "reason"
    )
    assert sorted(rejected_df.collect()) == [(2, "clock_ahead"), (5, "too_late")]


def test_daily_counts_include_late_arriving_files(spark, inbox, output_dir, deliver):
    deliver("card_events", [make_card_event(1, 0, 0), make_card_event(2, 2400, 2400)])
    dashboard.refresh_daily_counts(spark, inbox, output_dir)
    deliver("card_events", [make_card_event(1, 0, 0), make_card_event(3, 0, 0)])
    dashboard.refresh_daily_counts(spark, inbox, output_dir)
    assert collect_daily_counts(spark, output_dir) == {
        date(2024, 3, 9): 2,
        date(2024, 6, 17): 1,
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_hourly_readers_include_all_events_regardless_of_file_order(
    spark, inbox, output_dir, deliver, stopped, as_if_large, order
):
    batches = [
        [
            make_card_event(1, 3, 3),
            make_card_event(2, 2403, 4),
            make_card_event(3, 75, 75),
        ],
        [
            make_card_event(1, 3, 3),
            make_card_event(4, 3, 75),
            make_card_event(5, 3, 9000),
        ],
        [make_card_event(6, -477, -477)],
    ]
    for batch_index in order:
        deliver("card_events", batches[batch_index])
        with stopped("counts", after_writing=True):
            dashboard.refresh_hourly_readers(spark, inbox, output_dir)
        dashboard.refresh_hourly_readers(spark, inbox, output_dir)

    assert dict(
        dashboard.read_hourly_readers(spark, output_dir).drop("topic").collect()
    ) == {
        datetime(2024, 2, 19, 2): 1,
        datetime(2024, 3, 10, 2): 3,
        datetime(2024, 3, 13, 2): 1,
        datetime(2024, 6, 18, 2): 1,
    }
    rewritten_partitions = list_partitions(
        spark, list_versions(spark, f"{output_dir}/hourly/counts")[-1]
    )
    assert rewritten_partitions == {
        f"event_date={event[1].date()}" for event in batches[order[-1]]
    }


@parametrize_after_writing
def test_active_users(spark, inbox, output_dir, deliver, stopped, after_writing):
    def make_visit(visit_id: int, user_id: int, days: int, device: str | None) -> tuple:
        return (visit_id, user_id, START + timedelta(days), "mail", device, "DE")

    active_users.refresh_active_users(spark, inbox, output_dir)
    assert active_users.read_active_users(spark, output_dir).collect() == []
    deliver("visits", [make_visit(1, 1, 0, "tv"), make_visit(2, 1, 365, "tv")])
    active_users.refresh_active_users(spark, inbox, output_dir)
    deliver(
        "visits",
        [
            make_visit(1, 1, 0, "tv"),
            make_visit(3, 1, 0, "tv"),
            make_visit(4, 1, 0, None),
        ],
    )
    with stopped("counts", after_writing):
        active_users.refresh_active_users(spark, inbox, output_dir)
    deliver("visits", [make_visit(5, 2, 0, "tv")])
    active_users.refresh_active_users(spark, inbox, output_dir)

    assert set(active_users.read_active_users(spark, output_dir).collect()) == {
        (date(2024, 3, 9), "tv", 2, 3),
        (date(2024, 3, 9), None, 1, 1),
        (date(2025, 3, 9), "tv", 1, 1),
    }
    versions_before = list_versions(spark, f"{output_dir}/counts")
    active_users.refresh_active_users(spark, inbox, output_dir)
    assert list_versions(spark, f"{output_dir}/counts") == versions_before


@parametrize_after_writing
def test_funnels(spark, table, inbox, output_dir, deliver, stopped, after_writing):
    def make_event(user_id: int | None, days: int, event_type: str) -> tuple:
        return (1, user_id, START + timedelta(days), START, event_type, "web", None)

    def refresh(user_ids: list[int]) -> list[tuple]:
        rows = [(user_id, "t", "A", START.date()) for user_id in user_ids]
        enrolments = table(SCHEMAS["enrolments"], rows)
        experiment_funnels.refresh_funnels(
            spark, inbox, enrolments, ["view", "buy"], output_dir
        )
        funnels = experiment_funnels.read_funnels(spark, output_dir)
        return sorted(funnels.select("step", "participants", "users").collect())

    assert refresh([1, 2]) == [(1, 2, 0), (2, 2, 0)]
    deliver(
        "app_log",
        [
            make_event(1, 400, "buy"),
            make_event(2, -1, "view"),
            make_event(3, 0, "view"),
        ],
    )
    assert refresh([1, 2]) == [(1, 2, 0), (2, 2, 0)]
    deliver(
        "app_log",
        [
            make_event(1, 0, "view"),
            make_event(1, -5, "buy"),
            make_event(None, 0, "view"),
        ],
    )
    with stopped("last_steps", after_writing):
        refresh([1, 2])
    assert refresh([1, 2]) == [(1, 2, 1), (2, 2, 1)]
    assert refresh([1, 2, 3]) == [(1, 3, 2), (2, 3, 1)]


def test_funnel_refresh_writes_only_users_in_batch(
    spark, table, inbox, output_dir, deliver
):
    enrolments = table(SCHEMAS["enrolments"], [(7, "t", "A", START.date())])
    for num_users, event_type in ((30_000, "view"), (100, "buy")):
        deliver(
            "app_log",
            [
                (user_id, user_id, START, START, event_type, "web", None)
                for user_id in range(num_users)
            ],
        )
        experiment_funnels.refresh_funnels(
            spark, inbox, enrolments, ["view", "buy"], output_dir
        )
    assert (
        spark.read.parquet(list_versions(spark, f"{output_dir}/last_steps")[-1]).count()
        == 100
    )
    funnels = experiment_funnels.read_funnels(spark, output_dir)
    assert [row.users for row in funnels.collect()] == [1, 1]
