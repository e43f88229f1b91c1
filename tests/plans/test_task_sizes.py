"""Stages that buffer rows in memory scale their partitions with row count, and results stay exact.

The edge-case tables contain one heavily duplicated row. It is deduplicated first, in a separate
shuffle that keeps the session's single shuffle partition.
"""

from collections.abc import Iterator
from math import ceil

import pytest

from tallywell.operators.ordering import with_running_stats
from tallywell.plans import news, news_sql
from tallywell.sources.catalog import read_table
from tests.support.definitions import assert_matches_sql
from tests.support.plans import (
    get_max_partition_share,
    get_shuffle_partition_counts,
    watching_plans,
)
from tests.support.settings import small_tasks

ROWS_PER_TASK = 200


@pytest.fixture
def plans(spark) -> Iterator[list[str]]:
    captured_plans = []
    with small_tasks(spark, ROWS_PER_TASK), watching_plans(
        spark, captured_plans.append
    ):
        yield captured_plans


def test_cube_partition_count_scales_with_grouping_sets(spark, awkward_dir, plans):
    cube = news.dashboard_cube(spark, awkward_dir)
    assert_matches_sql(cube, news_sql.DASHBOARD_CUBE, awkward_dir)
    base_tasks = read_table(spark, awkward_dir, "card_events").count() / ROWS_PER_TASK
    event_tasks = ceil(base_tasks)
    cube_tasks = ceil(8 * base_tasks)
    assert sorted(get_shuffle_partition_counts(plans, "word")) == [
        1,
        1,
        event_tasks,
        event_tasks,
        cube_tasks,
    ]


@pytest.mark.parametrize("known", [{}, {"most_rows": 6000}])
def test_running_sums_are_partitioned_by_row_count(spark, known):
    df = spark.range(6000).selectExpr(
        "id", "if(id < 2000, 0, id div 10) AS user", "1 AS n"
    )
    with small_tasks(spark, ROWS_PER_TASK):
        stats_df = with_running_stats(df, ["user"], ["id"], ["n"], ["id"], **known)
        actual = stats_df.select("id", "n_before", "n_total", "id_previous").collect()
        assert get_max_partition_share(stats_df) * 6000 <= 5 * ROWS_PER_TASK
    positions = [(n, n, 2000) if n < 2000 else (n, n % 10, 10) for n in range(6000)]
    assert sorted(actual) == [
        (n, offset, size, n - 1 if offset else None) for n, offset, size in positions
    ]


def test_extract_partition_count_scales_with_events_and_readers(
    spark, awkward_dir, plans, tmp_path
):
    dashboard = news.news_dashboard_extract(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(dashboard, news_sql.NEWS_DASHBOARD_EXTRACT, awkward_dir)
    base_tasks = read_table(spark, awkward_dir, "card_events").count() / ROWS_PER_TASK
    assert get_shuffle_partition_counts(plans, "word") == [ceil(2 * base_tasks), 1]
