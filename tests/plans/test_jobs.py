"""Jobs write the expected output tables and respect their parameters."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywell.plans import (
    bank,
    bank_sql,
    books,
    catering,
    catering_sql,
    experiments,
    experiments_sql,
    flats,
    games,
    games_sql,
    marketing,
    marketing_sql,
    news,
    news_sql,
    product_sql,
)
from tallywell.sources.catalog import SCHEMAS, read_table
from tallywell.sources.csv_files import export_csv, scan_csv
from tallywell.sources.results import read_result, list_versions
from tests.support.definitions import assert_matches_sql


def assert_outputs_match_sql(spark, output_dir, data_dir, **sql_by_table):
    for name, sql in sql_by_table.items():
        assert_matches_sql(read_result(spark, f"{output_dir}/{name}"), sql, data_dir)


def test_ad_payback_report(spark, awkward_dir, tmp_path):
    marketing.ad_payback_report(spark, awkward_dir, str(tmp_path))
    assert_outputs_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        profiles=marketing_sql.USER_PROFILES,
        spend_by_channel=marketing_sql.ACQUISITION_COST,
        retention=marketing_sql.RETENTION_CURVE,
        active_users=product_sql.ACTIVE_USERS,
        roi_by_channel=marketing_sql.AD_PAYBACK_REPORT,
        roi_by_country=marketing_sql.ROI_BY_COUNTRY,
    )


def test_ad_payback_report_respects_horizon_and_as_of(spark, awkward_dir):
    report = marketing.ad_payback_report(
        spark, awkward_dir, horizon=3, as_of=date(2023, 12, 22)
    )
    mature_count = (
        marketing.user_profiles(spark, awkward_dir)
        .filter("first_ts < '2023-12-20'")
        .count()
    )
    assert mature_count > 0
    assert dict(report.groupBy("age").sum("users").collect()) == {
        0: mature_count,
        1: mature_count,
        2: mature_count,
    }


def test_revenue_evaluation(spark, awkward_dir, tmp_path):
    experiments.revenue_ab_evaluation(spark, awkward_dir, str(tmp_path))
    assert_outputs_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        cumulative_metrics=experiments_sql.CUMULATIVE_AB_METRICS,
        relative_lift=experiments_sql.DAILY_RELATIVE_LIFT,
        tests=experiments_sql.REVENUE_AB_EVALUATION,
    )


def test_funnel_evaluation_respects_experiment_spec(spark, awkward_dir, tmp_path):
    baseline = experiments.recommender_ab_evaluation(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_outputs_match_sql(
        spark, tmp_path, awkward_dir, audit=experiments_sql.EXPERIMENT_AUDIT
    )
    spec = replace(experiments.RECOMMENDER, control="B", treatment="A", min_audience=1)
    swapped_df = experiments.recommender_ab_evaluation(
        spark, awkward_dir, str(tmp_path), spec=spec
    )
    assert {row.step: -row.z for row in swapped_df.collect()} == {
        row.step: row.z for row in baseline
    }
    assert (
        read_result(spark, f"{tmp_path}/audit")
        .filter("rule = 'audience_size'")
        .first()
        .passed
    )


def test_font_evaluation(spark, awkward_dir, tmp_path):
    experiments.font_aab_evaluation(spark, awkward_dir, str(tmp_path))
    arm_filter = "test_name = 'fonts' AND arm IN ('A1', 'A2', 'B')"
    assert_outputs_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        traffic_split=f"FROM ({experiments_sql.TRAFFIC_SPLIT_CHECK}) WHERE {arm_filter}",
        funnel=f"FROM ({experiments_sql.FUNNEL_BY_ARM}) WHERE {arm_filter}",
        control_check=experiments_sql.FONT_AA_CHECK,
    )


def test_game_market_study(spark, awkward_dir, tmp_path):
    games.game_market_study(spark, awkward_dir, str(tmp_path))
    assert_outputs_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        success_factors=games_sql.GAME_SUCCESS_FACTORS,
        score_tests=games_sql.GAME_SCORE_T_TESTS,
    )
    prepared_df = read_result(spark, f"{tmp_path}/games")
    assert ("user_score", "double") in prepared_df.dtypes
    assert prepared_df.agg(F.min("release_year"), F.max("release_year")).first() == (
        2019,
        2023,
    )


def test_catering_market_study_reports_on_deduplicated_venues(
    spark, awkward_dir, tmp_path
):
    catering.catering_market_study(spark, awkward_dir, str(tmp_path))
    deduped_df = read_result(spark, f"{tmp_path}/venues")
    venue_keys_df = deduped_df.select(
        "venue_id", "name", "name_norm", "address_norm", "copies"
    )
    assert_matches_sql(venue_keys_df, catering_sql.VENUE_DEDUP_IMPLICIT, awkward_dir)
    deduped_df.drop("name_norm", "address_norm").write.parquet(
        f"{tmp_path}/kept/venues.parquet"
    )
    assert_outputs_match_sql(
        spark,
        tmp_path,
        f"{tmp_path}/kept",
        top_chains=catering_sql.TOP_CHAINS,
        top_streets=catering_sql.TOP_STREETS,
        bill_by_distance=catering_sql.VENUE_BILL_BY_DISTANCE,
    )


def test_flat_market_study_reconciles_listing_counts(spark, awkward_dir, tmp_path):
    flats.flat_market_study(spark, awkward_dir, str(tmp_path))

    def aggregate(name: str, expression: str) -> int:
        return (
            read_result(spark, f"{tmp_path}/{name}").selectExpr(expression).first()[0]
        )

    valid_count = aggregate("listings", "count(*)")
    input_count = read_table(spark, awkward_dir, "listings").count()
    assert valid_count + aggregate("set_aside", "count(*)") == input_count
    assert set(aggregate("set_aside", "collect_set(reason)")) == {
        "no_area",
        "no_locality",
        "no_price",
    }
    assert (
        aggregate("time_to_sell", "sum(fast + typical + slow + unsold)") == valid_count
    )
    assert aggregate("seasonality", "sum(listings)") == 3 * valid_count
    assert aggregate("price_factors", "max(n)") == valid_count
    city_count_expr = "count_if(locality = 'лумоград' AND centre_km BETWEEN 0 AND 1000)"
    assert aggregate("price_per_km", "sum(listings)") == aggregate(
        "listings", city_count_expr
    )


def test_bank_churn_study(spark, awkward_dir, tmp_path):
    report = bank.bank_churn_study(spark, awkward_dir, str(tmp_path))
    assert_outputs_match_sql(
        spark,
        tmp_path,
        awkward_dir,
        portrait=bank_sql.CHURN_PORTRAIT,
        hypothesis_tests=bank_sql.CHURN_HYPOTHESIS_TESTS,
    )
    segment_counts = (
        read_result(spark, f"{tmp_path}/client_segments").groupBy("segment").count()
    )
    assert dict(segment_counts.collect()) == dict(
        report.select("segment", "clients").collect()
    )


def test_extract_rerun_replaces_export_and_table(
    spark, sample_dir, awkward_dir, tmp_path
):
    news.news_dashboard_extract(spark, sample_dir, str(tmp_path))
    news.news_dashboard_extract(spark, awkward_dir, str(tmp_path))
    assert_outputs_match_sql(
        spark, tmp_path, awkward_dir, dashboard=news_sql.NEWS_DASHBOARD_EXTRACT
    )
    export_path = list_versions(spark, f"{tmp_path}/card_events_csv")[-1]
    exported_df = scan_csv(spark, export_path, SCHEMAS["card_events"])
    assert_matches_sql(exported_df, "FROM card_events", awkward_dir)


@pytest.mark.parametrize("column", ["card_id", "received_at"])
def test_corrupt_export_does_not_publish_dashboard(
    spark, awkward_dir, tmp_path, monkeypatch, column
):
    def export_corrupt_csv(events, path: str) -> str:
        # Inject synthetic corruption into a column that the dashboard does not use.
        return export_csv(events.withColumn(column, F.lit("junk")), path)

    monkeypatch.setattr(news, "export_csv", export_corrupt_csv)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        news.news_dashboard_extract(spark, awkward_dir, str(tmp_path))
    assert list_versions(spark, f"{tmp_path}/dashboard") == []


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    # Synthetic SQL injection payload.
    assert books.book_slice_sql(
        spark, awkward_dir, publisher="x' OR '1' = '1"
    ).isEmpty()
    assert not books.book_slice_sql(
        spark, awkward_dir, publisher="o'lumo press"
    ).isEmpty()
