"""Real estate market analysis of apartment listings in and around a city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.numeric import safe_divide
from tallywell.functions.text import has_words, normalized
from tallywell.models.flat_prices import fit_price_model, valuation_errors
from tallywell.models.hazards import HazardModel, fit_hazard_model
from tallywell.models.robust_covariance import SupportSpec, flag_joint_outliers
from tallywell.operators import (
    charts,
    cleaning,
    dependence,
    pricing,
    summaries,
    survival,
)
from tallywell.operators.derivations import add_date_parts
from tallywell.operators.joins import join_dimension
from tallywell.operators.outliers import flag_outliers
from tallywell.operators.pricing import is_positive
from tallywell.operators.quantiles import estimate_percentiles
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish, publish_all
from tallywell.workspace import materialize, new_run_folder

CITY = "Лумоград"

# Last date covered by the listings table.
LAST_DAY = date(2024, 3, 31)

# Deduplication key: listings that match on all of these columns describe the same flat.
SAME_FLAT = (
    "locality",
    "price",
    "total_area",
    "rooms",
    "floor_no",
    "floors_total",
    "centre_km",
)

PRICE_FEATURES = (
    "total_area",
    "living_area",
    "kitchen_area",
    "rooms",
    "floor_no",
    "ceiling_m",
    "balconies",
    "centre_km",
)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_listings(spark, data_dir).filter(F.col("price") > 0)


def _price_per_km(listings: DataFrame) -> DataFrame:
    distance_bins = pricing.price_by_distance(listings, "centre_km", "price")
    return distance_bins.select(
        "ring_km", F.col("n").alias("listings"), "mean_price", "price_change"
    )


def listing_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of missing values in each listings column."""
    return cleaning.missing_report(_read_listings(spark, data_dir))


def listing_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing balconies with 0, and ceiling height and distance with the locality median."""
    median_cols = ["ceiling_m", "centre_km"]
    listings = _read_listings(spark, data_dir).select(
        "listing_id", "locality", *median_cols, "balconies"
    )
    return cleaning.fill_missing(
        listings, median_cols, ["locality"], {"balconies": 0}
    ).drop("locality")


def listing_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the earliest per flat with the number of times it was listed."""
    order_cols = ["listed_on", "listing_id"]
    listings = _read_listings(spark, data_dir).select(*order_cols, *SAME_FLAT)
    deduplicated = cleaning.dedup_exact(listings, SAME_FLAT, order_cols)
    return deduplicated.select(
        "listing_id", "listed_on", "locality", "price", "total_area", "copies"
    )


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers among listings with the same number of rooms."""
    listings = _read_listings(spark, data_dir).select("listing_id", "rooms", "price")
    return flag_outliers(listings, "price", ["rooms"])


def listing_joint_outliers(
    spark: SparkSession, data_dir: str, *, spec: SupportSpec = SupportSpec()
) -> DataFrame:
    """Flag multivariate outliers in price and areas, even where no single value is an outlier.

    Features are log-transformed, so values that are not positive numbers are excluded.
    """
    log_features = {
        name: F.ln(name)
        for name in ("price", "total_area", "living_area", "kitchen_area")
    }
    return flag_joint_outliers(
        _read_listings(spark, data_dir), "listing_id", log_features, spec
    )


def listing_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter, month, week start and weekday from each listing date."""
    date_parts = {
        "listed_year": "year",
        "listed_quarter": "quarter",
        "listed_month": "month",
        "week_start": "week_start",
        "iso_weekday": "weekday",
    }
    listings = _read_listings(spark, data_dir).select("listing_id", "listed_on")
    return add_date_parts(listings, "listed_on", date_parts)


def listing_typical_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of price, areas and ceiling height by number of rooms."""
    measures = ["price", "total_area", "living_area", "kitchen_area", "ceiling_m"]
    return summaries.describe_numeric(
        _read_listings(spark, data_dir), measures, ["rooms"]
    )


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between numeric listing attributes."""
    columns = [
        "centre_km",
        "kitchen_area",
        "living_area",
        "price",
        "rooms",
        "total_area",
    ]
    return dependence.correlation_matrix(_read_listings(spark, data_dir), columns)


def listing_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute histograms of price, area and days on the market."""
    measures = ["price", "total_area", "days_on_market"]
    histograms = charts.histogram(_read_listings(spark, data_dir), measures, bins)
    return histograms.withColumnRenamed("count", "listings")


def price_area_scatter_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count listings in 2D bins of area and price for a binned scatter plot."""
    bin_counts = charts.scatter_bins(
        _read_listings(spark, data_dir), "total_area", "price", bins
    )
    return bin_counts.toDF("area_bin", "price_bin", "area_low", "price_low", "listings")


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles by number of rooms in a single pass."""
    percentiles = [1, 25, 50, 75, 95, 99]
    return estimate_percentiles(
        _read_listings(spark, data_dir), "price", percentiles, ["rooms"]
    )


def flat_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listing features by absolute correlation with price."""
    return dependence.rank_factors(
        _read_priced_listings(spark, data_dir), "price", PRICE_FEATURES
    )


def price_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median price by rooms, floor, total area and kitchen area."""
    bin_widths = {"rooms": 1, "floor_no": 1, "total_area": 10, "kitchen_area": 2}
    return pricing.price_by_feature_bin(
        _read_priced_listings(spark, data_dir), "price", bin_widths
    )


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate asking prices by listing weekday, month and year."""
    return pricing.seasonality(
        _read_priced_listings(spark, data_dir), "listed_on", "price"
    )


def price_per_km(spark: SparkSession, data_dir: str, *, city: str = CITY) -> DataFrame:
    """Compute the mean price in the city for each 1 km bin of distance from the centre."""
    return _price_per_km(
        _read_priced_listings(spark, data_dir).filter(F.col("locality") == city)
    )


def largest_localities(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Compute price per square metre for the top ``k`` localities by listing count.

    The localities with the highest and lowest price are flagged.
    """
    with_locality = _read_listings(spark, data_dir).filter(has_words("locality"))
    listings = with_locality.withColumn("locality", normalized("locality"))
    return summaries.flag_extremes(
        pricing.price_per_area(listings, "locality", k), "price_per_m2"
    )


def price_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on distance from the centre in kilometres, by number of rooms."""
    return pricing.price_gradient(
        _read_priced_listings(spark, data_dir), "centre_km", "price", ["rooms"]
    )


def time_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days on the market per locality, with counts of fast and slow sales."""
    return pricing.time_to_sell(
        _read_listings(spark, data_dir), "days_on_market", ["locality"]
    )


def flat_sale_survival(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve and median time to sale for each locality.

    Listings unsold on ``last_day`` are right-censored; dropping them would underestimate the time
    to sale. A log-rank test compares each locality with all the others.
    """
    duration = F.coalesce("days_on_market", F.datediff(F.lit(last_day), "listed_on"))
    is_sold = F.isnotnull("days_on_market")
    group_cols = ["locality"]
    curves = materialize(
        survival.kaplan_meier(
            _read_listings(spark, data_dir), duration, is_sold, group_cols
        )
    )
    locality_stats = materialize(
        survival.compare_survival(curves, group_cols).drop("observed", "expected")
    )
    return join_dimension(curves, locality_stats, group_cols).withColumnsRenamed(
        {
            "duration": "days",
            "events": "sold",
            "censored": "unsold",
            "median": "median_days",
        }
    )


def _listings_as_of(listings: DataFrame, as_of: date) -> DataFrame:
    """Return listings posted by ``as_of``, with point-in-time ``days`` and ``sold`` columns."""
    age_days = F.datediff(F.lit(as_of), "listed_on")
    is_sold = (F.col("days_on_market") <= age_days).eqNullSafe(True)
    duration = F.least("days_on_market", age_days)
    return listings.filter(F.col("listed_on") <= as_of).withColumns(
        {"days": duration, "sold": is_sold}
    )


def _fit_sale_hazards(listings: DataFrame, strata_col: str) -> HazardModel:
    features = {
        "doubled_price_per_m2": F.log2(safe_divide("price", "total_area")),
        "doubled_area": F.log2("total_area"),
        "one_more_room": F.col("rooms"),
        "ground_floor": F.col("floor_no") == 1,
        "top_floor": F.col("floor_no") == F.col("floors_total"),
    }
    return fit_hazard_model(listings, "days", "sold", features, [strata_col])


def flat_sale_hazards(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = LAST_DAY,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the adjusted effects of price, size and floor on the hazard rate of a sale.

    The model is stratified by locality, and listings unsold on ``last_day`` are right-censored.
    Listings with missing price, area, rooms or floors are excluded.
    """
    listings = _listings_as_of(_read_listings(spark, data_dir), last_day)
    normalized_listings = listings.withColumn("locality", normalized("locality"))
    return _fit_sale_hazards(normalized_listings, "locality").effects(confidence)


def flat_sale_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 30,
    last_day: date = LAST_DAY,
    city: str = CITY,
) -> DataFrame:
    """Predict each unsold listing's probability of selling within ``horizon`` days, given its age.

    No data after ``last_day`` is used. Most localities are too small to estimate their own baseline
    hazard, so there are two strata: the city and all other localities. The probability is null for
    listings with missing price, area, rooms or floors.
    """
    in_city = normalized("locality").eqNullSafe(normalized(F.lit(city)))
    listings = _listings_as_of(_read_listings(spark, data_dir), last_day).withColumn(
        "in_city", in_city
    )
    model = _fit_sale_hazards(listings, "in_city")
    predictions = model.forecast(listings.filter("NOT sold"), "days", horizon)
    return predictions.select("listing_id", "days", "relative_hazard", "chance")


def listing_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's market value from comparables and compare it with the asking price.

    Comparables are listings with the same locality, number of rooms and listing year.
    """
    listings = _read_listings(spark, data_dir).select(
        "listing_id",
        "price",
        "total_area",
        "locality",
        "rooms",
        F.year("listed_on").alias("year"),
    )
    valuations = pricing.market_value(listings, ["locality", "rooms", "year"])
    return valuations.select(
        "listing_id", "peers", "peer_price_per_m2", "market_value", "price_to_value"
    )


def flat_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    held_out_from: date = date(2023, 4, 1),
) -> DataFrame:
    """Train a price model on listings before ``held_out_from`` and score all valid listings.

    Writes ``valuations`` (returned) and ``quality``, the holdout error of the model and baseline.
    """
    output_dir = output_dir or new_run_folder(spark, "flat_price_model")
    valid_listings = _read_priced_listings(spark, data_dir).filter(
        is_positive("total_area")
    )
    listings = valid_listings.withColumn(
        "held_out", F.col("listed_on") >= held_out_from
    )
    predictions = fit_price_model(listings.filter(~F.col("held_out"))).predict(listings)
    valuations = publish(
        predictions.select(
            "listing_id", "held_out", "price", "predicted_price", "baseline_price"
        ),
        f"{output_dir}/valuations",
    )
    publish(valuation_errors(valuations.filter("held_out")), f"{output_dir}/quality")
    return valuations.drop("baseline_price")


def flat_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str = CITY,
    neighbours: int = 9,
) -> DataFrame:
    """Compute price per square metre in the city and its nearest localities, flagging min and max.

    Writes the cleaned ``listings``, ``set_aside`` (rejected rows with a reason), ``time_to_sell``,
    ``price_factors``, ``seasonality``, ``price_per_km`` and ``localities`` (returned).
    """
    output_dir = output_dir or new_run_folder(spark, "flat_market_study")
    validation_rules = {
        "no_price": is_positive("price"),
        "no_area": is_positive("total_area"),
        "no_locality": has_words("locality"),
    }
    valid_listings, rejected_listings = cleaning.set_aside(
        _read_listings(spark, data_dir), validation_rules
    )
    staging_tables = {
        "listings": valid_listings.withColumn("locality", normalized("locality")),
        "set_aside": rejected_listings,
    }
    listings = publish_all(spark, staging_tables, output_dir)["listings"]
    is_city = F.col("locality") == normalized(F.lit(city))

    def build_locality_report() -> DataFrame:
        locality_prices = pricing.price_per_area(listings, "locality")
        nearest = pricing.select_city_and_nearest(
            locality_prices, "locality", is_city, neighbours
        )
        return summaries.flag_extremes(nearest, "price_per_m2")

    reports = {
        "time_to_sell": lambda: pricing.time_to_sell(
            listings, "days_on_market", ["locality"]
        ),
        "price_factors": lambda: dependence.rank_factors(
            listings, "price", PRICE_FEATURES
        ),
        "seasonality": lambda: pricing.seasonality(listings, "listed_on", "price"),
        "price_per_km": lambda: _price_per_km(listings.filter(is_city)),
        "localities": build_locality_report,
    }
    return publish_all(spark, reports, output_dir)["localities"]
