"""Dashboard plans for reader interactions with news feed cards."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators import dashboards
from tallywell.sources.catalog import read_table
from tallywell.sources.csv_files import export_csv, scan_csv
from tallywell.sources.results import literal_path, publish
from tallywell.sources.sql import run_sql
from tallywell.workspace import new_run_folder

FILTERS = ("topic", "source_topic", "age_segment")

CARD_EVENTS_EXTRACT = """
SELECT event_id, ts, received_at, reader_id, card_id, event_type, topic, source_topic, age_segment
FROM card_events
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly interactions and readers for every combination of dashboard filters."""
    cube = dashboards.dashboard_cube(
        read_table(spark, data_dir, "card_events"), FILTERS, "week"
    )
    return cube.withColumnRenamed("period_start", "week_start")


def dashboard_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct readers per topic by day, week and month from daily sketches.

    Writes the sketches to ``daily_summaries``.
    """
    output_dir = output_dir or new_run_folder(spark, "dashboard_reach_approx")
    events = read_table(spark, data_dir, "card_events")
    sketches = dashboards.build_daily_reach_sketches(events, ["topic"])
    published_sketches = publish(sketches, f"{output_dir}/daily_summaries")
    return dashboards.reach_by_period(published_sketches, ["topic"])


def card_engagement_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report weekly impressions, clicks and reads per card, ranked within each topic.

    Writes ``card_engagement``; a rerun replaces it.
    """
    output_dir = output_dir or new_run_folder(spark, "card_engagement_report")
    engagement = dashboards.card_engagement(
        read_table(spark, data_dir, "card_events"), ["topic"]
    )
    renames = {"period_start": "week_start", "engaged_readers_rank": "topic_rank"}
    return publish(
        engagement.withColumnsRenamed(renames), f"{output_dir}/card_engagement"
    )


def news_dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export card events as CSV and build the daily dashboard table from that export.

    Writes ``card_events_csv`` and the returned ``dashboard``; a rerun replaces both.
    """
    output_dir = output_dir or new_run_folder(spark, "news_dashboard_extract")
    tables = {"card_events": read_table(spark, data_dir, "card_events")}
    events = run_sql(spark, CARD_EVENTS_EXTRACT, tables)
    export_path = export_csv(events, f"{output_dir}/card_events_csv")
    exported_events = scan_csv(spark, literal_path(export_path), events.schema)
    # The row count only sets the number of tasks. Counting the CSV export would parse every field.
    dashboard = dashboards.daily_interactions(
        exported_events, FILTERS, rows=events.count()
    )
    return publish(dashboard, f"{output_dir}/dashboard")
