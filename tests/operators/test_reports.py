"""Test series, summaries and chart tables with arguments the built-in analyses do not use."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallywell.operators import charts, pricing, series, sql_reports, summaries
from tallywell.operators.derivations import add_date_parts


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def test_densify_fills_gaps_and_clips_to_date_range(table):
    rows = [("a", day(1), 9), ("a", day(4), 2), ("a", day(9), 9)]
    rows += [(None, day(8), 9), ("c", day(3), 1)]
    dense = series.densify(
        table("key string, dt date, n int", rows), "dt", ["key"], day(3), day(5)
    )
    totals = series.with_running_totals(dense, {"so_far": "n"}, "dt", ["key"]).orderBy(
        "key", "dt"
    )
    assert [(row.key, row.dt.day, row.n, row.so_far) for row in totals.collect()] == [
        *[(None, 3, 0, 0), (None, 4, 0, 0), (None, 5, 0, 0)],
        *[("a", 3, 0, 0), ("a", 4, 2, 2), ("a", 5, 0, 2)],
        *[("c", 3, 1, 1), ("c", 4, 0, 1), ("c", 5, 0, 1)],
    ]


def test_extracts_all_date_parts_from_timestamp(table):
    row = add_date_parts(
        table("ts timestamp_ntz", [(datetime(2023, 1, 1, 23),)]), "ts"
    ).first()
    assert row[1:] == (date(2023, 1, 1), 2023, 1, 1, date(2022, 12, 26), 7)


def test_top_k_by_sum_breaks_ties_by_key(table):
    sales = table(
        "key string, amount int", [("b", 2), ("b", 3), (None, 5), ("a", 5), ("c", 1)]
    )
    top_keys = summaries.top_k(sales, ["key"], {"amount": F.sum("amount")}, k=3)
    assert sorted(top_keys.collect()) == [(1, "a", 5), (2, "b", 5), (3, None, 5)]


def test_flag_extremes_includes_ties_within_rounding_error(table):
    report = table(
        "id int, mean double", [(1, 0.1 + 0.2), (2, 0.3), (3, 0.2), (4, 0.1)]
    )
    flags = summaries.flag_extremes(report, "mean").drop("mean")
    assert sorted(flags.collect()) == [
        (1, True, False),
        (2, True, False),
        (3, False, False),
        (4, False, True),
    ]


def test_price_per_area_of_the_largest_localities(table):
    rows = [
        ("a", 100, 10.0, 1.0),
        ("a", 300, 10.0, 2.0),
        ("a", 5, 0.0, 9.0),
        ("b", 70, 7.0, None),
    ]
    listings = table(
        "place string, price int, total_area double, centre_km double", rows
    )
    assert pricing.price_per_area(listings, "place", k=1).collect() == [
        ("a", 2, 1.5, 20.0)
    ]


def test_price_by_distance_compares_only_adjacent_bins(table):
    points = table(
        "km double, price int", [(0.0, 100), (4.9, 80), (5.0, 45), (15.0, 10)]
    )
    distance_bins = pricing.price_by_distance(points, "km", "price", width=5)
    changes = distance_bins.select("ring_km", "price_change", "price_ratio")
    assert sorted(changes.collect()) == [
        (0, None, None),
        (5, -45, 0.5),
        (15, None, None),
    ]


def test_gradients_of_degenerate_groups(table):
    groups = {
        "line": [(1, 8), (3, 4)],
        "flat": [(1, 5), (2, 5)],
        "spot": [(1, 1), (1, 2)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    listings = table("name string, km int, price int", rows)
    regressions = pricing.price_gradient(listings, "km", "price", ["name"])
    assert {row.name: row[2:] for row in regressions.collect()} == {
        "line": pytest.approx((-2, 10, 1)),
        "flat": (0, 5, 1),
        "spot": (None, None, None),
    }


def test_histogram_computes_bin_edges_per_group(table, any_scale):
    rows = [("a", 0), ("a", 1), ("a", 9), (None, 4), (None, 4), ("none", None)]
    bins = charts.histogram(table("name string, x int", rows), ["x"], 3, ["name"]).drop(
        "measure"
    )
    assert bins.orderBy("name", "bin").collect() == [
        *[(None, 0, 4, 4, 2), (None, 1, 4, 4, 0), (None, 2, 4, 4, 0)],
        *[("a", 0, 0, 3, 2), ("a", 1, 3, 6, 0), ("a", 2, 6, 9, 1)],
    ]


def test_weekly_post_activity_growth_is_null_after_a_gap(table):
    rows = [(1, 1, 4), (1, 1, 4), (2, 1, 11), (3, 2, 17), (4, 2, 25)]
    posts = table(
        "event_id bigint, user_id bigint, ts timestamp_ntz",
        [
            (post, user, datetime(2024, 3, day_of_month))
            for post, user, day_of_month in rows
        ],
    )
    report = sql_reports.post_activity(posts, "week").drop("posts_per_author")
    assert sorted(report.collect()) == [
        (day(4), 1, 1, 1, None),
        (day(11), 2, 2, 1, 1),
        (day(25), 1, 1, 0, None),
    ]
    with pytest.raises(ValueError, match="grain"):
        sql_reports.post_activity(posts, "hour")
