"""Approximate results stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from tallywell.plans.flats import price_quantiles_approx
from tallywell.plans.flats_sql import SORTED_PRICES
from tallywell.plans.news import dashboard_reach_approx
from tallywell.plans.news_sql import EXACT_REACH
from tallywell.plans.product_sql import ACTIVE_USERS
from tallywell.sources.catalog import read_table
from tests.support.definitions import fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, test_data, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "large": str(test_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def close_to(exact: int):
    return pytest.approx(exact, abs=max(0.05 * exact, 2) if exact else 0)


def test_reach_has_exact_interactions_and_approximate_readers(spark, data_dir):
    estimates = {
        row[:3]: row[3:] for row in dashboard_reach_approx(spark, data_dir).collect()
    }
    exact_rows = fetch_sql_rows(EXACT_REACH, data_dir)
    assert estimates == {row[:3]: (row[3], close_to(row[4])) for row in exact_rows}


def test_price_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    prices = dict(fetch_sql_rows(SORTED_PRICES, data_dir))
    estimates = price_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 6 * len(prices)
    for rooms, pct, n, price in estimates:
        rank, tolerance = n * pct / 100, 0.001 * n + 1
        assert n == len(prices[rooms])
        assert price in prices[rooms]
        assert bisect_left(prices[rooms], price) <= rank + tolerance
        assert bisect_right(prices[rooms], price) >= rank - tolerance
