"""Hedonic regression model for flat prices.

Log price per square metre is modelled as a linear function of a flat's attributes, listing date
and locality price level. Unlike tree models, a linear model extrapolates the market trend.
Listings contain outliers, such as prices entered in thousands or with an extra digit. These are
downweighted rather than dropped: by their distance from the locality median in the first fit, and
by their first-fit residual in the second.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import (
    as_double,
    clamp,
    finite_or_null,
    lift,
    safe_divide,
)
from tallywell.functions.text import normalized
from tallywell.operators.joins import join_dimension, null_safe_join
from tallywell.operators.quantiles import MEDIAN, summarize
from tallywell.operators.reshape import stack_measures
from tallywell.workspace import materialize, collect_single_row

# Log-price residual that gets a weight of 0.25 in the first fit; weights drop sharply beyond it.
INITIAL_TOLERANCE = math.log(2)

# Tolerance of the second fit, as a multiple of the first fit's median absolute residual.
TOLERANCE_MULTIPLIER = 6

# Prior weight, in listings, for shrinking a locality's price level towards the global level.
PRIOR_LISTINGS = 2

RIDGE_PENALTY = 1e-3

_ATTRIBUTES = (
    "listed_on",
    "total_area",
    "living_area",
    "kitchen_area",
    "rooms",
    "floor_no",
    "floors_total",
    "ceiling_m",
    "balconies",
    "centre_km",
)


def _null_outside_range(value: Column, low: float, high: float) -> Column:
    return F.when(value.between(low, high), value)


def _centre_distance() -> Column:
    return _null_outside_range(F.col("centre_km"), 0, 1000)


def _with_features(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Missing or out-of-range attributes are zeroed and flagged."""
    distance_km = F.coalesce(_centre_distance(), F.col("place_km"))
    season_angle = F.dayofyear("listed_on") * (2 * math.pi / 365.25)
    nullable_features = [
        distance_km,
        _null_outside_range(safe_divide("living_area", "total_area"), 0, 1),
        _null_outside_range(safe_divide("kitchen_area", "total_area"), 0, 1),
        _null_outside_range(F.col("rooms"), 0, 20),
        F.log(_null_outside_range(F.col("floors_total"), 1, 200)),
        _null_outside_range(F.col("ceiling_m"), 2, 6),
        _null_outside_range(F.col("balconies"), 0, 10),
    ]
    regressors = [
        *nullable_features,
        *map(F.isnull, nullable_features),
        F.log1p(distance_km),
        F.col("place_level"),
        # Control for the locality's mean distance to estimate the within-locality effect.
        F.col("place_km"),
        F.col("place_log_km"),
        F.log("total_area"),
        F.col("floor_no") == 1,
        F.col("floor_no") == F.col("floors_total"),
        F.unix_date("listed_on") / 365.25,
        F.sin(season_angle),
        F.cos(season_angle),
    ]
    features = array_to_vector(
        F.array(*(F.zeroifnull(as_double(x)) for x in regressors))
    )
    return join_dimension(listings, places, ["place"]).withColumn("features", features)


def _smoothed_place_medians(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    smoothed = F.col("median") * F.col("n") / (F.col("n") + PRIOR_LISTINGS)
    return summarize(df, value, ["place"], MEDIAN).select(
        "place", smoothed.alias(output_col)
    )


def _robust_weight(residual: Column, tolerance: float) -> Column:
    """Return the Geman-McClure weight, which gives extreme outliers almost no influence."""
    return (1 + (residual / tolerance) ** 2) ** -2


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. The regression, ``line``, is None if the training set was empty."""

    median_unit_price: float
    places: DataFrame
    line: LinearRegressionModel | None

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and ``baseline_price`` (area times the median unit price)."""
        scored_df, log_ratio = listings, F.lit(0.0)
        if self.line is not None:
            keyed_df = listings.withColumn("place", normalized("locality"))
            scored_df = self.line.transform(_with_features(keyed_df, self.places))
            log_ratio = F.col("prediction") + F.zeroifnull("place_correction")
        baseline = F.col("total_area") * self.median_unit_price
        return scored_df.select(
            *listings.columns,
            clamp(baseline * F.exp(log_ratio), 0.01, 1e300).alias("predicted_price"),
            baseline.alias("baseline_price"),
        )


def fit_price_model(listings: DataFrame) -> PriceModel:
    """Fit the model to listings with a positive price and area.

    If there are no listings, the price per square metre defaults to 1.
    """
    unit_price = finite_or_null(safe_divide("price", "total_area"))
    median = (
        collect_single_row(summarize(listings, unit_price, quantiles=MEDIAN))["median"]
        or 1.0
    )
    label = F.col("level")
    labelled_df = listings.select(
        *_ATTRIBUTES,
        normalized("locality").alias("place"),
        finite_or_null(F.log(unit_price / median)).alias("level"),
    ).filter(label.isNotNull())
    place_distances = labelled_df.groupBy("place").agg(
        F.avg(_centre_distance()).alias("place_km"),
        F.avg(F.log1p(_centre_distance())).alias("place_log_km"),
    )
    place_levels = _smoothed_place_medians(labelled_df, label, "place_level")
    places = materialize(null_safe_join(place_distances, place_levels, ["place"]))
    if places.isEmpty():
        return PriceModel(median, places, None)

    initial_weight = _robust_weight(
        label - F.col("place_level"), INITIAL_TOLERANCE
    ).alias("weight")
    train_df = _with_features(labelled_df, places).select(
        "place", "level", "features", initial_weight
    )
    train_df = materialize(train_df)
    regression = LinearRegression(
        labelCol="level", weightCol="weight", solver="normal", regParam=RIDGE_PENALTY
    )
    residual = label - F.col("prediction")
    first_fit_df = regression.fit(train_df).transform(train_df)
    median_error = collect_single_row(
        summarize(first_fit_df, F.abs(residual), quantiles=MEDIAN)
    )["median"]
    refit_weight = _robust_weight(
        residual, max(TOLERANCE_MULTIPLIER * median_error, 0.01)
    )
    model = regression.fit(
        first_fit_df.withColumn("weight", refit_weight).drop("prediction")
    )
    corrections = _smoothed_place_medians(
        model.transform(train_df), residual, "place_correction"
    )
    return PriceModel(
        median, materialize(null_safe_join(places, corrections, ["place"])), model
    )


def valuation_errors(valuations: DataFrame) -> DataFrame:
    """Return the median absolute relative error of the model and baseline prices from ``predict``."""
    errors = {
        "model": F.abs(lift("predicted_price", "price")),
        "baseline": F.abs(lift("baseline_price", "price")),
    }
    errors_by_method = stack_measures(valuations, [], errors, "method")
    summary = summarize(errors_by_method, "value", ["method"], MEDIAN)
    return summary.select("method", "n", F.col("median").alias("median_error"))
