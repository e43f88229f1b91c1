"""Test analyses on small inputs against hand-computed results, independently of their SQL."""

from datetime import date, datetime
from decimal import Decimal
from math import nan, sqrt

import pytest
from pyspark.sql.types import StructType

from tallywell.operators.conversion_experiments import analyze_power
from tallywell.plans import bank, catering, games, marketing, news, ventures
from tallywell.sources.catalog import SCHEMAS


@pytest.fixture
def folder_with(table, tmp_path):
    """Return a helper that writes a raw table from a column subset and returns the data directory."""

    def write_table(name: str, columns: list[str], rows: list[tuple]) -> str:
        id_col, *other_cols = StructType.fromDDL(SCHEMAS[name]).names
        records = [
            {id_col: row_id, **dict(zip(columns, row))}
            for row_id, row in enumerate(rows)
        ]
        padded_rows = [
            [record.get(column) for column in (id_col, *other_cols)]
            for record in records
        ]
        table(SCHEMAS[name], padded_rows).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_table


def test_typo_dedup_links_only_names_at_the_same_address(spark, folder_with):
    venues = [
        *[("Bar", "Oak 1"), ("Pub", "Oak 1"), ("par", "Elm 2"), ("pur", "Ash 3")],
        *[("Piza", "Fir 4"), ("Pizza", "fir  4"), ("PIZZA", "Fir 4"), ("Pizzas", None)],
    ]
    deduplicated = catering.venue_dedup_typos(
        spark, folder_with("venues", ["name", "address"], venues)
    )
    assert sorted(deduplicated.select("venue_id", "name_norm", "copies").collect()) == [
        *[(0, "bar", 1), (1, "pub", 1), (2, "par", 1), (3, "pur", 1)],
        *[(4, "pizza", 3), (7, "pizzas", 1)],
    ]


def test_chain_rating_ignores_nan(spark, folder_with):
    outlets = [("a", True, 4.0), ("A", True, 5.0), ("a", True, nan), ("b", True, nan)]
    data_dir = folder_with("venues", ["name", "is_chain", "rating"], outlets)
    chains = catering.top_chains(spark, data_dir).collect()
    assert sorted(chains) == [(1, "a", 3, 4.5), (2, "b", 1, None)]


def test_site_ranking_prefers_category_missing_from_dense_district(spark, folder_with):
    venues = [("cafe", 55.755, 37.625)] * 30 + [("bar", 55.955, 37.825)] * 10
    data_dir = folder_with("venues", ["category", "lat", "lon"], venues)
    ranking = (
        catering.new_venue_site_ranking(spark, data_dir).orderBy("place").collect()
    )
    assert [(row.category, row.cell_lat, row.in_district) for row in ranking] == [
        *[
            ("bar", 5575, False),
            ("cafe", 5595, False),
            ("cafe", 5575, True),
            ("bar", 5595, True),
        ]
    ]
    # Expected competitors (from the cell's venue count) over actual, each smoothed by adding 5.
    expected = [12.5 / 5, 12.5 / 5, 27.5 / 35, 7.5 / 15]
    assert [row.score for row in ranking] == pytest.approx(expected)


def test_platform_lifespans(spark, folder_with):
    sales = [(2000, 1), (2001, 2), (2001, 3), (2004, 5), (None, 9)]
    rows = [
        *(("old", year, Decimal(sold)) for year, sold in sales),
        ("new", 2010, Decimal(7)),
    ]
    data_dir = folder_with("games", ["platform", "release_year", "eu_sales"], rows)
    assert sorted(games.platform_lifespans(spark, data_dir).collect()) == [
        ("new", 2010, 2010, 2010, 1, 7, True),
        ("old", 2000, 2001, 2004, 5, 11, False),
    ]


def test_power_analysis_uses_per_arm_variance(table):
    counts = [
        (1, "open", "A", 950),
        (1, "open", "B", 0),
        (2, "buy", "A", 100),
        (2, "buy", "B", 0),
    ]
    schema = (
        "step int, event_type string, arm string, users bigint, participants bigint"
    )
    funnel = table(schema, [(*row, 1000) for row in counts])
    saturated, rare = sorted(analyze_power(funnel, "A", "B", min_lift=0.2).collect())
    assert saturated.needed_per_arm is None
    # From 10% to 12%: 2.8016² × (0.09 + 0.1056) / 0.02² = 3,838.1.
    assert (rare.needed_per_arm, rare.large_enough) == (3839, False)
    lifted_rate = 0.1 * (1 + rare.detectable_lift)
    assert (lifted_rate - 0.1) / sqrt(
        (0.09 + lifted_rate * (1 - lifted_rate)) / 1000
    ) == pytest.approx(2.801585)


def test_coinvestment_requires_same_round_and_company(spark, folder_with):
    day = date(2020, 1, 5)
    investments = [
        (1, 7, 1, None),
        (1, 7, 1, None),
        (2, 7, 1, day),
        (1, 8, 1, None),
        (3, 9, 1, day),
    ]
    columns = ["fund_id", "company_id", "round_id", "funded_on"]
    data_dir = folder_with("investments", columns, investments)
    assert ventures.fund_coinvestment(spark, data_dir).collect() == [
        (1, 2, 1, 1, day, day, 0.5)
    ]


def test_cards_are_ranked_by_readers_not_by_clicks(spark, folder_with):
    interactions = [(1, "show", 5), (1, "click", 5), (1, "click", 5), (1, "read", None)]
    interactions += [(2, "read", 5), (2, "read", 6)]
    events = [(datetime(2024, 3, 10, 23), *event) for event in interactions]
    data_dir = folder_with(
        "card_events", ["ts", "card_id", "event_type", "reader_id"], events
    )
    assert sorted(news.card_engagement_report(spark, data_dir).collect()) == [
        (date(2024, 3, 4), None, 1, 1, 2, 1, 1, 2.0, 0.5, 2),
        (date(2024, 3, 4), None, 2, 0, 0, 2, 2, None, None, 1),
    ]


def test_genre_with_outlier_ranks_first_by_total_sales_but_not_median(
    spark, folder_with
):
    sales = {"hit": (0, 0, 60), "steady": (10, 10, 20)}
    releases = [
        (genre, 2020, Decimal(sold)) for genre in sales for sold in sales[genre]
    ]
    data_dir = folder_with("games", ["genre", "release_year", "eu_sales"], releases)
    assert sorted(games.genre_popularity_trend(spark, data_dir).collect()) == [
        ("hit", 2020, 3, 60, 0.6, 0, 0, 30, 1.0, 1, 2),
        ("steady", 2020, 3, 40, 0.4, 10, 10, 15, 0.5, 2, 1),
    ]


def test_daily_ad_spend_is_allocated_across_users_of_all_countries(spark, folder_with):
    visits = [
        (0, datetime(2024, 1, 1), "mail", "DE"),
        (1, datetime(2024, 1, 1), "mail", "US"),
    ]
    purchases = [(0, 4, 20), (1, 28, 5), (1, 29, 99)]
    orders = [
        (user, datetime(2024, 1, day), revenue) for user, day, revenue in purchases
    ]
    folder_with("visits", ["user_id", "ts", "channel", "country"], visits)
    folder_with("purchases", ["user_id", "ts", "revenue"], orders)
    data_dir = folder_with(
        "ad_costs", ["dt", "channel", "cost"], [(date(2024, 1, 1), "mail", 20)]
    )
    assert sorted(
        marketing.channel_payback_within_country(spark, data_dir).collect()
    ) == [
        ("DE", "mail", 1, 10, 20, 2.0, 3),
        ("US", "mail", 1, 10, 5, 0.5, None),
    ]


def test_segment_profile_includes_churned_and_overall_statistics(spark, folder_with):
    clients = [(20, False, True), (30, False, False), (70, True, False)]
    data_dir = folder_with("bank_clients", ["age", "has_card", "churned"], clients)
    ages = bank.churn_segment_portraits(spark, data_dir).filter("feature = 'age'")
    assert sorted(ages.drop("feature", "category").collect()) == [
        ("no_card", "mean", 25, 20, 40, True),
        ("no_card", "median", 25, 20, 30, True),
        ("other", "mean", 70, None, 40, False),
        ("other", "median", 70, None, 30, False),
    ]
