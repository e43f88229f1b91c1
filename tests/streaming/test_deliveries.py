"""Batch merges are order-independent, idempotent and safe to retry after a failure."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallywell.sources.catalog import SCHEMAS
from tallywell.sources.results import current_folders, list_partitions, list_versions
from tallywell.streaming import app_log, dashboard, profiles
from tallywell.streaming.state import DeltaState
from tests.support.plans import get_physical_plan


def at(day: int) -> datetime:
    return datetime(2024, 3, day)


def last_written_partitions(spark, path: str) -> set[str]:
    return list_partitions(spark, list_versions(spark, path)[-1])


def test_weekly_merge_rewrites_only_affected_partitions(
    spark, table, output_dir, stopped
):
    def merge(*events: tuple) -> None:
        rows = [
            (event_id, at(day), at(30), reader_id, card_id, "show", None, None, None)
            for event_id, day, reader_id, card_id in events
        ]
        dashboard.merge_weekly_delivery(table(SCHEMAS["card_events"], rows), output_dir)

    merge((1, 4, 7, 1), (2, 11, None, 1))
    second_batch = [(1, 4, 7, 1), (3, 10, 7, 2), (4, 18, 8, 1)]
    with stopped("counts", after_writing=False):
        merge(*second_batch)
    merge(*second_batch)
    merge(*second_batch)
    merge()

    assert sorted(dashboard.read_weekly_table(spark, output_dir).collect()) == [
        (date(2024, 3, 4), None, 2, 1, 2),
        (date(2024, 3, 11), None, 1, 0, 1),
        (date(2024, 3, 18), None, 1, 1, 1),
    ]
    rewritten_partitions = last_written_partitions(spark, f"{output_dir}/weekly/counts")
    assert rewritten_partitions == {"week_start=2024-03-04", "week_start=2024-03-18"}


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_profile_merge_is_independent_of_batch_order(
    spark, table, output_dir, stopped, order
):
    batches = [
        ([(9, 1, at(5), "mail", "tv", "DE")], [2, 3]),
        ([(8, 1, at(2), "video", "tv", "US"), (6, 4, at(4), "mail", "tv", "DE")], []),
        ([(7, 1, at(2), None, "phone", "US"), (5, 2, at(3), "mail", "tv", "DE")], []),
    ]

    def merge(visits: list[tuple], buyer_ids: list[int]) -> None:
        purchase_rows = [(user_id, user_id, at(1), Decimal(0)) for user_id in buyer_ids]
        purchases = table(SCHEMAS["purchases"], purchase_rows)
        profiles.merge_profile_delivery(
            table(SCHEMAS["visits"], visits), purchases, output_dir
        )

    with stopped("users", after_writing=False):
        merge(*batches[order[0]])
    for batch_index in order:
        merge(*batches[batch_index])
    assert sorted(profiles.read_profiles(spark, output_dir).collect()) == [
        (1, at(2), None, "phone", "US", at(5), False),
        (2, at(3), "mail", "tv", "DE", at(3), True),
        (4, at(4), "mail", "tv", "DE", at(4), False),
    ]


def test_profile_merge_writes_only_users_in_batch(spark, table, output_dir):
    for num_users, day in ((30_000, 2), (100, 1)):
        rows = [
            (user_id, user_id, at(day), "mail", "tv", "DE")
            for user_id in range(num_users)
        ]
        visits = table(SCHEMAS["visits"], rows)
        purchases = table(SCHEMAS["purchases"], [])
        profiles.merge_profile_delivery(visits, purchases, output_dir)
    row_counts = [
        spark.read.parquet(path).count()
        for path in list_versions(spark, f"{output_dir}/users")
    ]
    assert row_counts == [30_000, 100]
    first_visit_counts = (
        profiles.read_profiles(spark, output_dir).groupBy("first_ts").count()
    )
    assert dict(first_visit_counts.collect()) == {at(1): 100, at(2): 29_900}


def test_weekly_merge_reads_constant_number_of_paths(
    spark, table, output_dir, folders_read
):
    read_counts = []
    for i in range(30):
        event = (i, at(4), at(4), i, 1, "show", None, None, None)
        folders_read.clear()
        dashboard.merge_weekly_delivery(
            table(SCHEMAS["card_events"], [event]), output_dir
        )
        read_counts.append(len(folders_read))
    assert set(read_counts[1:]) == {2}
    assert dashboard.read_weekly_table(spark, output_dir).first()[2:] == (30, 30, 1)


def test_compaction_merges_small_deltas_without_rewriting_large_base(spark, output_dir):
    state = DeltaState("id bigint", lambda df: df.distinct())
    state.merge(spark.range(200_000), output_dir)
    (base_path,) = current_folders(spark, output_dir)
    for i in range(30):
        state.merge(spark.range(-i - 1, -i + 1), output_dir)
        assert base_path in current_folders(spark, output_dir)[-7:]
    assert state.read(spark, output_dir).count() == 200_030


@pytest.fixture
def log_file(inbox):
    def write_log(name: str, *records: dict | str) -> str:
        defaults = {
            "user_id": 1,
            "event_type": "cart",
            "ts": at(1),
            "received_at": at(2),
        }
        lines = (
            (
                record
                if isinstance(record, str)
                else json.dumps(defaults | record, default=str)
            )
            for record in records
        )
        Path(inbox, name).write_text("\n".join(lines))
        return f"{inbox}/{name}"

    return write_log


def collect_statuses(spark, output_dir) -> list[tuple]:
    valid_df = app_log.read_events(spark, output_dir)
    quarantined_df = app_log.read_quarantine(spark, output_dir)
    return (
        valid_df.unionByName(quarantined_df)
        .orderBy("event_id")
        .select("event_id", "status")
        .collect()
    )


def test_file_ingestion_is_idempotent(spark, output_dir, log_file, stopped):
    # The truncated line and the incomplete events are synthetic.
    file = log_file(
        "a.json",
        {"event_id": 1, "props": '{"sku":"K-1","amount":2}'},
        {"event_id": 1, "received_at": at(3), "user_id": None},
        {"event_id": 2, "user_id": None, "event_type": None},
        {"event_id": 3, "event_type": None},
        {"event_id": 4, "ts": at(3)},
        {"event_id": 5, "received_at": at(31)},
        {"event_id": 6, "received_at": datetime(2024, 3, 31, 0, 0, 0, 1)},
        {"event_id": 7, "ts": None},
        '{"event_id": 8, "user_id"',
    )
    with stopped("quarantine", after_writing=False):
        app_log.ingest_app_log(spark, [file], output_dir)
    app_log.ingest_app_log(spark, [file], output_dir)
    app_log.ingest_app_log(spark, [file], output_dir)

    assert collect_statuses(spark, output_dir) == [
        *[(None, "unreadable"), (None, "unreadable"), (1, "ok"), (2, "no_user")],
        *[(3, "no_type"), (4, "bad_clock"), (5, "ok"), (6, "bad_clock")],
    ]
    first_day_df = app_log.read_events(spark, output_dir).filter(
        "event_date = '2024-03-01'"
    )
    assert first_day_df.filter("event_id = 1").select("sku", "amount").collect() == [
        ("K-1", 2.0)
    ]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(
        first_day_df, "formatted"
    )


def test_out_of_order_ingestion_keeps_earliest_received_record(
    spark, output_dir, log_file, stopped
):
    later_file = log_file(
        "later.json", {"event_id": 1, "received_at": at(9)}, {"event_id": 2}
    )
    earlier_file = log_file("earlier.json", {"event_id": 1, "user_id": None})
    app_log.ingest_app_log(spark, [later_file], output_dir)
    with stopped("withdrawn", after_writing=True):
        app_log.ingest_app_log(spark, [earlier_file], output_dir)
    app_log.ingest_app_log(spark, [earlier_file], output_dir)
    app_log.ingest_app_log(spark, [later_file], output_dir)
    assert collect_statuses(spark, output_dir) == [(1, "no_user"), (2, "ok")]


def test_index_lookup_prunes_partitions_between_old_and_new_ids(
    spark, output_dir, log_file, folders_read
):
    ids = [i * 10**7 for i in range(6)]
    for name, batch_ids in (
        ("old", ids),
        ("recent", [ids[-1] + 1]),
        ("new", [ids[0], ids[-1] + 2]),
    ):
        folders_read.clear()
        file = log_file(
            f"{name}.json", *({"event_id": event_id} for event_id in batch_ids)
        )
        app_log.ingest_app_log(spark, [file], output_dir)
    index_dirs = {Path(folder).name for folder in folders_read if "/index/" in folder}
    assert {name for name in index_dirs if "id_range" in name} == {
        "id_range=0",
        "id_range=11",
    }
    assert not [
        folder for folder in folders_read if "appended_version=000000001" in folder
    ]
    assert [row.event_id for row in collect_statuses(spark, output_dir)] == [
        *ids,
        ids[-1] + 1,
        ids[-1] + 2,
    ]


def test_ingestion_indexes_only_new_events(spark, output_dir, log_file):
    for name, ids in (("large", range(5000)), ("one", [7, 5000])):
        file = log_file(f"{name}.json", *({"event_id": event_id} for event_id in ids))
        app_log.ingest_app_log(spark, [file], output_dir)
    row_counts = [
        spark.read.parquet(path).count()
        for path in list_versions(spark, f"{output_dir}/index")
    ]
    assert row_counts == [5000, 1]


@pytest.mark.parametrize("after_writing", [False, True])
def test_retry_after_indexing_failure_creates_no_duplicates(
    spark, output_dir, log_file, stopped, after_writing
):
    file = log_file("a.json", {"event_id": 1}, {"event_id": 2, "user_id": None})
    with stopped("index", after_writing):
        app_log.ingest_app_log(spark, [file], output_dir)
    app_log.ingest_app_log(spark, [file], output_dir)
    assert collect_statuses(spark, output_dir) == [(1, "ok"), (2, "no_user")]


def test_index_compaction_keeps_earliest_received_at(spark, output_dir, log_file):
    for day in (9, 8, 7, 5, 6):
        file = log_file(f"{day}.json", {"event_id": 1, "received_at": at(day)})
        app_log.ingest_app_log(spark, [file], output_dir)
    assert len(current_folders(spark, f"{output_dir}/index")) < 4
    assert [
        row.received_at for row in app_log.read_events(spark, output_dir).collect()
    ] == [at(5)]
