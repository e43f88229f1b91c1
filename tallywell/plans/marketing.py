"""Marketing analytics for the shopping app: user profiles, ad spend, unit economics and payback."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.dates import period_start
from tallywell.models import lifetime_value
from tallywell.operators import acquisition, activity, attribution, cohorts
from tallywell.operators.acquisition import FIRST_TOUCH_ATTRIBUTES
from tallywell.operators.cohorts import CohortSpec
from tallywell.operators.series import densify, with_running_totals
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish, publish_all, read_result
from tallywell.workspace import materialize, new_run_folder

# Exclusive end date of the source tables.
AS_OF = date(2024, 4, 1)
HORIZON_DAYS = 28

_SEGMENT = ["dimension", "segment"]

_FORECAST = (
    "as_of",
    "user_id",
    "cohort_month",
    "past_revenue",
    "predicted_orders",
    "predicted_revenue",
    "forecast_ltv",
)


def _load_profiles(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str],
    spec: CohortSpec | None = None,
) -> DataFrame:
    """Load user profiles, restricted to mature users if ``spec`` is given."""
    visits = read_table(spark, data_dir, "visits")
    purchases = read_table(spark, data_dir, "purchases")
    return acquisition.build_user_profiles(
        spec.early(visits) if spec else visits, purchases, attributes
    )


def _load_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.daily_spend(read_table(spark, data_dir, "ad_costs"))


def _compute_unit_economics(
    spark: SparkSession, data_dir: str, spec: CohortSpec, by: Sequence[str]
) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    profiles = _load_profiles(spark, data_dir, by, spec)
    return cohorts.unit_economics(
        profiles, purchases, _load_daily_spend(spark, data_dir), spec, by
    )


def _compute_monthly_cac(profiles: DataFrame, spend: DataFrame) -> DataFrame:
    return acquisition.cac(profiles, spend).withColumnRenamed(
        "period_start", "month_start"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first visit time, first-touch attributes and payer flag."""
    return _load_profiles(spark, data_dir, FIRST_TOUCH_ATTRIBUTES)


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down users and payers by first-touch device within each country."""
    profiles = _load_profiles(spark, data_dir, ["country", "device"])
    return acquisition.device_breakdown(profiles, ["country"])


def paying_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank acquisition channels by number of paying users."""
    return acquisition.rank_channels_by_payers(
        _load_profiles(spark, data_dir, ["channel"])
    )


def purchases_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the buyer's first-touch channel, device and country."""
    profiles = acquisition.get_first_visits(read_table(spark, data_dir, "visits"))
    return acquisition.attribute_orders(
        read_table(spark, data_dir, "purchases"), profiles
    )


def channel_path_attribution(
    spark: SparkSession, data_dir: str, *, max_channels: int = attribution.MAX_CHANNELS
) -> DataFrame:
    """Compute multi-touch attribution of conversions and revenue, alongside first and last touch."""
    visits, purchases = (
        read_table(spark, data_dir, name) for name in ("visits", "purchases")
    )
    return attribution.attribute_paths(
        attribution.count_path_steps(visits, purchases), max_channels
    )


def ad_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly and monthly ad spend by channel."""
    return acquisition.summarize_ad_spend(
        _load_daily_spend(spark, data_dir), ["week", "month"]
    )


def daily_spend_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's gap-filled daily spend with a running total."""
    campaign_keys = ["channel", "campaign_id"]
    spend = acquisition.daily_spend(
        read_table(spark, data_dir, "ad_costs"), campaign_keys
    )
    dense_spend = densify(materialize(spend), "dt", campaign_keys)
    return with_running_totals(
        dense_spend, {"running_spend": "spend"}, "dt", campaign_keys
    )


def acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost (CAC) and unattributed spend per month and channel."""
    return _compute_monthly_cac(
        _load_profiles(spark, data_dir, ["channel"]), _load_daily_spend(spark, data_dir)
    )


def cohort_activity(
    spark: SparkSession, data_dir: str, *, weeks: int = 8, as_of: date = AS_OF
) -> DataFrame:
    """Count active users in each weekly cohort by weeks since acquisition."""
    spec = CohortSpec(as_of, weeks, "week")
    visits = read_table(spark, data_dir, "visits")
    table = cohorts.cohort_table(
        _load_profiles(spark, data_dir, [], spec), visits, spec
    )
    return table.select(
        table["cohort"].alias("cohort_week"), "age", "cohort_size", "active_users"
    )


def retention_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute daily retention by acquisition channel and payer status."""
    spec = CohortSpec(as_of, horizon)
    profiles = _load_profiles(spark, data_dir, ["channel"], spec)
    visits = read_table(spark, data_dir, "visits")
    return cohorts.retention(profiles, visits, spec, ["channel", "is_payer"])


def cohort_ltv(
    spark: SparkSession, data_dir: str, *, months: int = 3, as_of: date = AS_OF
) -> DataFrame:
    """Compute lifetime value (LTV) by monthly cohort and country."""
    spec = CohortSpec(as_of, months, "month")
    profiles = cohorts.with_cohort(
        _load_profiles(spark, data_dir, ["country"], spec), spec
    )
    purchases = read_table(spark, data_dir, "purchases")
    curves = cohorts.ltv(profiles, purchases, spec, ["cohort", "country"])
    return curves.withColumnRenamed("cohort", "cohort_month")


def conversion_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute conversion to first purchase by device and days since acquisition."""
    spec = CohortSpec(as_of, horizon)
    profiles = _load_profiles(spark, data_dir, ["device"], spec)
    purchases = read_table(spark, data_dir, "purchases")
    return cohorts.conversion_curve(profiles, purchases, spec, ["device"])


def roi_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute LTV, CAC and ROI by country and days since acquisition."""
    economics = _compute_unit_economics(
        spark, data_dir, CohortSpec(as_of, horizon), ["channel", "country"]
    )
    return cohorts.roi(economics, ["country"])


def payback_by_channel_country(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the ad spend payback day for each channel and, separately, for each country."""
    dims = ["channel", "country"]
    economics = _compute_unit_economics(
        spark, data_dir, CohortSpec(as_of, horizon), dims
    )
    return cohorts.payback(
        cohorts.roi(cohorts.unit_economics_by_segment(economics, dims), _SEGMENT),
        _SEGMENT,
    )


def channel_payback_within_country(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute payback for each country and channel pair, to identify unprofitable spend."""
    group_cols = ["country", "channel"]
    economics = _compute_unit_economics(
        spark, data_dir, CohortSpec(as_of, horizon), group_cols
    )
    return cohorts.payback(
        cohorts.roi(economics, group_cols), group_cols, also=["cac", "ltv"]
    )


def loss_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank channels, devices and countries by loss, distinguishing low LTV from high CAC."""
    economics = _compute_unit_economics(
        spark, data_dir, CohortSpec(as_of, horizon), FIRST_TOUCH_ATTRIBUTES
    )
    return cohorts.rank_loss_drivers(economics, FIRST_TOUCH_ATTRIBUTES)


def ad_payback_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the ad payback report: LTV, CAC and ROI by channel and days since acquisition.

    Writes ``profiles``, ``daily_spend``, ``spend_by_channel``, ``retention``, ``active_users``,
    ``unit_economics``, ``roi_by_country`` and ``roi_by_channel`` (returned).
    """
    output_dir = output_dir or new_run_folder(spark, "ad_payback_report")
    spec = CohortSpec(as_of, horizon)
    visits = read_table(spark, data_dir, "visits")
    purchases = read_table(spark, data_dir, "purchases")
    staging_tables = {
        "profiles": acquisition.build_user_profiles(visits, purchases),
        "daily_spend": _load_daily_spend(spark, data_dir),
    }
    profiles, spend = publish_all(spark, staging_tables, output_dir).values()
    metric_tables = {
        "spend_by_channel": _compute_monthly_cac(profiles, spend),
        "retention": cohorts.retention(profiles, visits, spec, ["channel", "is_payer"]),
        "active_users": activity.active_users(visits),
        "unit_economics": cohorts.unit_economics(
            profiles, purchases, spend, spec, FIRST_TOUCH_ATTRIBUTES
        ),
    }
    economics = publish_all(spark, metric_tables, output_dir)["unit_economics"]
    roi_curves = {
        f"roi_by_{dim}": cohorts.roi(economics, [dim]) for dim in ("channel", "country")
    }
    return publish_all(spark, roi_curves, output_dir)["roi_by_channel"]


def _load_profiles_and_purchase_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    first_visits = acquisition.get_first_visits(
        read_table(spark, data_dir, "visits"), ["channel"]
    )
    profiles = materialize(
        first_visits.withColumn("cohort_month", period_start("first_ts", "month"))
    )
    purchases = read_table(spark, data_dir, "purchases")
    return profiles, materialize(
        lifetime_value.aggregate_daily_purchases(purchases, profiles)
    )


def user_ltv_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    as_of: date = AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast orders and LTV per user, and derive payback for every cohort, including the newest.

    A second forecast, made as of one horizon earlier, backtests the method against actuals.
    Each forecast uses only data before its own cutoff date. If ``models_dir`` points to the output
    of a previous run, its models are loaded and training is skipped.

    Writes ``model``, ``forecasts``, ``backtest_model``, ``backtest_forecasts``, ``backtest``
    (error metrics) and ``payback`` (per channel and cohort). Returns the union of both forecasts.
    """
    output_dir = output_dir or new_run_folder(spark, "user_ltv_forecast")
    profiles, daily_purchases = _load_profiles_and_purchase_days(spark, data_dir)

    def run_forecast(cutoff_date: date, model_name: str) -> DataFrame:
        histories = materialize(
            lifetime_value.build_user_histories(profiles, daily_purchases, cutoff_date)
        )
        if models_dir is None:
            model = lifetime_value.fit_value_model(histories, cutoff_date)
            model = model.calibrated(profiles, daily_purchases, horizon)
        else:
            model_table = read_result(spark, f"{models_dir}/{model_name}")
            model = lifetime_value.ValueModel.from_table(model_table, cutoff_date)
        publish(model.as_table(spark), f"{output_dir}/{model_name}")
        return model.forecast(histories, horizon).select(
            *_FORECAST, "first_ts", "channel"
        )

    forecasts = {
        "backtest_forecasts": partial(
            run_forecast, as_of - timedelta(horizon), "backtest_model"
        ),
        "forecasts": partial(run_forecast, as_of, "model"),
    }
    backtest_forecasts, latest_forecasts = publish_all(
        spark, forecasts, output_dir
    ).values()
    spend = _load_daily_spend(spark, data_dir)
    reports = {
        "backtest": lifetime_value.backtest(
            backtest_forecasts, daily_purchases, horizon, "cohort_month"
        ),
        "payback": lifetime_value.forecast_payback(
            latest_forecasts, spend, ["cohort_month"]
        ),
    }
    publish_all(spark, reports, output_dir)
    return backtest_forecasts.unionByName(latest_forecasts).select(*_FORECAST)
