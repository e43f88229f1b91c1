"""Commands for ad hoc analysis with user-supplied queries or data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators.backlog import prioritize_hypotheses
from tallywell.operators.sql_reports import venture_market
from tallywell.sources.catalog import read_source, read_table
from tallywell.sources.csv_files import scan_csv
from tallywell.sources.results import publish
from tallywell.sources.sql import run_sql

BACKLOG_SCHEMA = (
    "hypothesis string, reach double, impact double, confidence double, effort double"
)


def sql(
    spark: SparkSession, data_dir: str, text: str, tables: Sequence[str]
) -> DataFrame:
    """Run a Spark SQL query against the named raw tables."""
    return run_sql(
        spark, text, {name: read_table(spark, data_dir, name) for name in tables}
    )


def venture_market_report(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    database_table: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the venture market report by sector and year directly from an extract or a database.

    The investments source is a Parquet path, a path prefixed with csv:, or a jdbc: URL with
    connection properties passed separately. Writes ``venture_market``. A failed run, such as one
    that hits a malformed field, leaves the existing report unchanged.
    """
    investments_df = read_source(
        spark, source, "investments", database_table, properties
    )
    return publish(venture_market(investments_df), f"{output_dir}/venture_market")


def prioritize_backlog(spark: SparkSession, csv_path: str) -> DataFrame:
    """Rank a CSV backlog by ICE and RICE scores.

    The expected columns are hypothesis, reach, impact, confidence and effort.
    """
    return prioritize_hypotheses(
        scan_csv(spark, csv_path, BACKLOG_SCHEMA, any_line_ends=True)
    )
