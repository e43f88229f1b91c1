"""Video game market analysis: regional sales, trends and factors correlated with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.parsing import parse_score
from tallywell.operators.cleaning import filter_recent_periods
from tallywell.operators.dependence import rank_factors
from tallywell.operators.reshape import stack
from tallywell.operators.series import life_cycles, popularity_trend, sales_trend
from tallywell.operators.significance import pairwise_t_tests
from tallywell.operators.summaries import top_sellers_by_region, sales_matrix
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish, publish_all
from tallywell.workspace import new_run_folder

REGIONS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales", "other": "other_sales"}

TASTES = ("platform", "genre", "age_rating")

# Lookback window: platforms have limited lifespans, so only recent years are predictive.
RELEVANT_YEARS = 5


def _prepare_games(games: DataFrame) -> DataFrame:
    total_sales = sum(F.zeroifnull(sales_col) for sales_col in REGIONS.values())
    return games.withColumns(
        {"user_score": parse_score("user_score"), "total_sales": total_sales}
    )


def _read_recent_games(spark: SparkSession, data_dir: str, years: int) -> DataFrame:
    return _prepare_games(
        filter_recent_periods(
            read_table(spark, data_dir, "games"), "release_year", years
        )
    )


def _rank_success_factors(games: DataFrame) -> DataFrame:
    return rank_factors(
        games, "total_sales", ["critic_score", "user_score"], ["platform"]
    )


def _run_score_t_tests(games: DataFrame) -> DataFrame:
    scores = stack(games, ["user_score"], ["platform", "genre"], "dimension", "group")
    return pairwise_t_tests(scores, "user_score", "group", ["dimension"])


def sales_matrix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by genre and by platform, with one column per region."""
    matrix = sales_matrix(
        read_table(spark, data_dir, "games"), ["genre", "platform"], REGIONS
    )
    return matrix.withColumnRenamed("releases", "games")


def platform_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sales, sales rank and year-over-year growth for each platform."""
    games = _prepare_games(read_table(spark, data_dir, "games"))
    return sales_trend(games, "total_sales", "release_year", ["platform"])


def genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly total sales and median sales per release for each genre.

    The median distinguishes a consistently strong genre from one skewed by a single hit.
    """
    games = _prepare_games(read_table(spark, data_dir, "games"))
    trend = popularity_trend(games, "total_sales", "release_year", ["genre"])
    return trend.withColumnRenamed("period_share", "year_share")


def platform_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's lifespan and peak year, to help choose the lookback window."""
    lifespans = life_cycles(
        platform_sales_trend(spark, data_dir), "release_year", ["platform"]
    )
    return lifespans.withColumnsRenamed(
        {name: f"{name}_year" for name in ("first", "peak", "last")}
    )


def game_success_factors(
    spark: SparkSession, data_dir: str, *, years: int = RELEVANT_YEARS
) -> DataFrame:
    """Rank critic and user scores by absolute correlation with recent games' sales, per platform."""
    return _rank_success_factors(_read_recent_games(spark, data_dir, years))


def game_score_t_tests(
    spark: SparkSession, data_dir: str, *, years: int = RELEVANT_YEARS
) -> DataFrame:
    """Run pairwise t-tests on recent games' user scores between platforms and between genres."""
    return _run_score_t_tests(_read_recent_games(spark, data_dir, years))


def game_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: int = RELEVANT_YEARS,
) -> DataFrame:
    """Find the top-selling platforms, genres and age ratings in each region.

    Writes the prepared ``games``, ``success_factors``, ``score_tests`` and
    ``regional_portraits`` (returned).
    """
    output_dir = output_dir or new_run_folder(spark, "game_market_study")
    games = publish(_read_recent_games(spark, data_dir, years), f"{output_dir}/games")
    reports = {
        "success_factors": _rank_success_factors(games),
        "score_tests": lambda: _run_score_t_tests(games),
        "regional_portraits": top_sellers_by_region(games, TASTES, REGIONS),
    }
    return publish_all(spark, reports, output_dir)["regional_portraits"]
