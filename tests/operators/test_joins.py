"""Test that joins match standard Spark joins, salt hot keys and broadcast only small tables."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallywell.operators import horizons, joins
from tests.support.plans import get_max_partition_share, get_physical_plan
from tests.support.settings import settings


@pytest.fixture
def facts(spark):
    """A skewed fact table where half of the rows have key 0 and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 999 END")
    return spark.range(4000, numPartitions=4).select(key.alias("key"), "id")


@pytest.fixture
def names(table):
    return table(
        "key bigint, name string", [(key, f"#{key}") for key in (None, *range(500))]
    )


def test_find_hot_keys_returns_only_frequent_keys(spark, facts):
    assert sorted(joins.find_hot_keys(facts, ["key"]).values()) == pytest.approx(
        [8, 16], abs=1
    )
    assert joins.find_hot_keys(facts, ["id"]) == {}
    assert joins.find_hot_keys(spark.range(0), ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, names, as_if_large, how):
    salted_df = joins.salted_join(facts, names, ["key"], how)
    assert Counter(salted_df.collect()) == Counter(
        facts.join(names, "key", how).collect()
    )


def test_salting_reduces_partition_skew(facts, names, as_if_large):
    assert get_max_partition_share(facts.join(names, "key", "left")) >= 0.5
    assert (
        get_max_partition_share(joins.salted_join(facts, names, ["key"], "left")) < 0.3
    )
    assert get_max_partition_share(joins.join_dimension(facts, names, ["key"])) < 0.3


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, names, as_if_large
):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr("id DIV 4000 AS key")
    assert (
        get_max_partition_share(joins.salted_join(duplicates_df, names, ["key"])) < 0.4
    )


def test_salted_join_rejects_full_outer_join(facts, names):
    with pytest.raises(ValueError, match="how"):
        joins.salted_join(facts, names, ["key"], "full")


def test_join_dimension_is_null_safe(facts, names, any_scale):
    rows = joins.join_dimension(facts, names, ["key"]).collect()
    assert len(rows) == 4000
    assert all(
        name == (f"#{key}" if (key or 0) < 500 else None) for key, _, name in rows
    )


def test_join_dimension_broadcasts_based_on_measured_size(spark, facts, names):
    long_names = names.withColumn("name", F.repeat("name", 100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32KB"}):
        assert joins.fits_broadcast(names)
        assert not joins.fits_broadcast(long_names)
        assert not joins.fits_broadcast(
            long_names.select(F.array("name").alias("names"))
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.join_dimension(facts, names, ["key"])
        )


def test_membership_filters_are_complementary(facts, table, any_scale):
    members = table("key bigint", [(0,), (0,), (5,)])
    matched = joins.filter_by_membership(facts, members, ["key"]).collect()
    unmatched = joins.filter_by_membership(
        facts, members, ["key"], keep=False
    ).collect()
    assert {row.key for row in matched} == {0, 5}
    assert sorted(row.id for row in matched + unmatched) == list(range(4000))


@pytest.mark.parametrize("days", [None, 1, 3, 7])
def test_horizon_flags_and_join_match_reference_across_activity_patterns(table, days):
    start = datetime(1969, 12, 27, 23, 59)
    users = [
        (day_mask, anchor) for day_mask in range(0, 1024, 7) for anchor in range(-2, 11)
    ]
    active_days = [
        [day for day in range(10) if day_mask >> day & 1] for day_mask, _ in users
    ]
    anchors = table(
        "user_id bigint, enrolled_on date",
        [
            (user, start.date() + timedelta(anchor))
            for user, (_, anchor) in enumerate(users)
        ],
    )
    events = table(
        "user_id bigint, ts timestamp_ntz",
        [
            (user, start + timedelta(day))
            for user, user_days in enumerate(active_days)
            for day in user_days
        ],
    )
    expected = {
        user: any(0 <= day - anchor < (days or 99) for day in active_days[user])
        for user, (_, anchor) in enumerate(users)
    }
    flags = horizons.flag_actions_within_horizon(
        anchors, events, {"acted": F.lit(True)}, days
    )
    assert dict(flags.select("user_id", "acted").collect()) == expected
    matched = horizons.join_within_horizon(events, anchors, days).collect()
    assert {row.user_id for row in matched} == {
        user for user, acted in expected.items() if acted
    }


def test_horizon_bounds_are_pushed_down_to_scan(spark, table, awkward_dir):
    anchors = table("enrolled_on date", [(date(2024, 1, 1),), (date(2024, 1, 5),)])
    app_log = spark.read.parquet(f"{awkward_dir}/app_log.parquet")
    plan = get_physical_plan(
        horizons.filter_to_horizon_bounds(app_log, anchors, 2), "formatted"
    )
    assert (
        "GreaterThanOrEqual(ts,2024-01-01T00:00), LessThan(ts,2024-01-07T00:00)" in plan
    )
