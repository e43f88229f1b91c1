"""Scheduler entry points for recurring jobs. Each takes paths and returns the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.product import SALES_FUNNEL
from tallywell.sources import jdbc
from tallywell.sources.catalog import DATABASE_CONNECTIONS, read_table
from tallywell.streaming import (
    active_users,
    app_log,
    dashboard,
    experiment_funnels,
    profiles,
)


def ingest_app_log(
    spark: SparkSession, files: Sequence[str], output_dir: str
) -> DataFrame:
    """Load JSON Lines app logs into the event table, quarantining invalid events."""
    app_log.ingest_app_log(spark, files, output_dir)
    return app_log.read_events(spark, output_dir)


def refresh_daily_counts(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the dashboard's daily counts from new card events in ``inbox``."""
    dashboard.refresh_daily_counts(
        spark, inbox, output_dir, files_per_batch=files_per_batch
    )
    return dashboard.read_daily_counts(spark, output_dir)


def refresh_hourly_readers(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the hourly reader counts per topic from new card events in ``inbox``."""
    dashboard.refresh_hourly_readers(
        spark, inbox, output_dir, files_per_batch=files_per_batch
    )
    return dashboard.read_hourly_readers(spark, output_dir)


def refresh_active_users(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily active user counts from new visits in ``inbox``."""
    active_users.refresh_active_users(
        spark, inbox, output_dir, files_per_batch=files_per_batch
    )
    return active_users.read_active_users(spark, output_dir)


def refresh_funnels(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each experiment arm's sales funnel from new app events in ``inbox``."""
    enrolments = read_table(spark, data_dir, "enrolments")
    experiment_funnels.refresh_funnels(
        spark,
        inbox,
        enrolments,
        SALES_FUNNEL,
        output_dir,
        files_per_batch=files_per_batch,
    )
    return experiment_funnels.read_funnels(spark, output_dir)


def merge_weekly_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Merge a batch of card events into the dashboard's weekly table."""
    dashboard.merge_weekly_delivery(
        read_table(spark, delivery_dir, "card_events"), output_dir
    )
    return dashboard.read_weekly_table(spark, output_dir)


def merge_profile_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Merge a batch of visits and purchases into the user profiles."""
    visits = read_table(spark, delivery_dir, "visits")
    purchases = read_table(spark, delivery_dir, "purchases")
    profiles.merge_profile_delivery(visits, purchases, output_dir)
    return profiles.read_profiles(spark, output_dir)


def extract_from_database(
    spark: SparkSession,
    url: str,
    query: str,
    output_dir: str,
    *,
    split_on: str | None = None,
    connections: int = DATABASE_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store the result of a JDBC query, reading ranges of ``split_on`` in parallel if it is given.

    Pass the user and password in the connection properties, not in the URL.
    """
    ranges = None
    if split_on is not None:
        ranges = jdbc.compute_partition_ranges(
            spark, url, query, split_on, connections, properties
        )
    return jdbc.extract_from_database(
        spark, url, output_dir, query=query, ranges=ranges, properties=properties
    )
