"""Test imputation, deduplication and outlier detection on small, hand-checkable inputs."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from tallywell.operators import cleaning
from tallywell.operators.outliers import drop_anomalous_users, flag_outliers
from tallywell.sources.catalog import read_table
from tests.support.plans import get_physical_plan


def test_slice_table_pushes_down_filter_and_prunes_columns(spark, awkward_dir):
    books = read_table(spark, awkward_dir, "books")
    plan = get_physical_plan(
        cleaning.slice_table(books, ["title"], "n_pages > 50"), "formatted"
    )
    assert "GreaterThan(n_pages,50)" in plan
    assert "ReadSchema: struct<title:string,n_pages:int>" in plan


def test_rejection_reason_is_first_failed_rule(table):
    df = table("id int, a int, b int", [(1, 1, 1), (2, None, 0), (3, 1, 0)])
    valid_df, rejected_df = cleaning.set_aside(
        df, {"no_a": F.col("a") > 0, "no_b": F.col("b") > 0}
    )
    assert valid_df.collect() == [(1, 1, 1)]
    assert dict(rejected_df.select("id", "reason").collect()) == {2: "no_a", 3: "no_b"}


def test_fills_missing_values_without_grouping_keys(table, any_scale):
    rows = [(1, 1.0, "a"), (2, 4.0, None), (3, math.nan, None)]
    df = table("id int, x double, note string", rows)
    filled_df = cleaning.fill_missing(df, medians=["x"], constants={"note": "-"})
    assert sorted(filled_df.collect()) == [
        (1, 1.0, "a", 0),
        (2, 4.0, "-", 1),
        (3, 2.5, "-", 2),
    ]


def test_dedup_exact_keeps_first_row_intact(table):
    rows = [(math.nan, 2, "late"), (math.nan, 1, None), (None, 3, "a"), (None, 4, "b")]
    deduped_df = cleaning.dedup_exact(
        table("key double, id int, note string", rows), ["key"], ["id"]
    )
    assert sorted(deduped_df.drop("key").collect()) == [(1, None, 2), (3, "a", 2)]


def test_dedup_fuzzy_does_not_merge_blank_names(table):
    rows = [(1, "Ёж"), (2, " еж!"), (3, "?"), (4, "?"), (5, None), (6, None)]
    deduped_df = cleaning.dedup_fuzzy(
        table("id int, name string", rows), ["name"], "id"
    )
    assert dict(deduped_df.select("id", "copies").collect()) == {
        1: 2,
        3: 1,
        4: 1,
        5: 1,
        6: 1,
    }


def test_value_on_iqr_fence_is_not_an_outlier(table):
    prices = ["0.09", "0.10", "0.70", "0.80", "0.90", "1.00", "1.10", "1.70", "1.71"]
    df = table(
        "price decimal(18,2)", [*((Decimal(price),) for price in prices), (None,)]
    )
    flags = flag_outliers(df, "price").orderBy(F.asc_nulls_last("price")).collect()
    assert [row.is_outlier for row in flags] == [True, *[False] * 7, True, None]
    assert (flags[0].lower_fence, flags[0].upper_fence) == (0.1, 1.7)


def test_approximate_fences_detect_extreme_outliers(spark):
    df = spark.range(1000).selectExpr("if(id = 7, 1e6, id) AS x")
    outliers_df = flag_outliers(df, "x", approx=True).filter("is_outlier")
    assert outliers_df.select("x").collect() == [(1e6,)]


def test_drops_all_orders_of_users_strictly_above_threshold(table):
    revenues = {1: [10], 2: [10, 10], 3: [10, 99], 4: [10, 10], 5: [1, 1, 1]}
    rows = [
        (user, revenue) for user, amounts in revenues.items() for revenue in amounts
    ]
    filtered_df = drop_anomalous_users(
        table("user_id bigint, revenue int", rows), q=0.75
    )
    assert sorted(row.user_id for row in filtered_df.collect()) == [1, 2, 2, 4, 4]
