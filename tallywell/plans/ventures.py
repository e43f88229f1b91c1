"""Plans for analyzing venture fund investments in startups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators import sql_reports
from tallywell.operators.funding import coinvestment, funding_history
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish
from tallywell.workspace import new_run_folder


def startup_funding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investor counts, amount raised and days since the previous round per funding round."""
    return funding_history(read_table(spark, data_dir, "investments"))


def fund_coinvestment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-investing funds with their shared round counts and Jaccard overlap."""
    return coinvestment(read_table(spark, data_dir, "investments"))


def fund_activity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report yearly deals, startups and amount invested per fund using SQL.

    Writes ``fund_activity``.
    """
    output_dir = output_dir or new_run_folder(spark, "fund_activity_report")
    report = (
        sql_reports.fund_activity(read_table(spark, data_dir, "investments"), "year")
        .withColumn("period_start", F.year("period_start"))
        .withColumnRenamed("period_start", "funding_year")
    )
    return publish(report, f"{output_dir}/fund_activity")
