"""Spark SQL queries and reports on a book catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators import sql_reports
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish
from tallywell.workspace import new_run_folder


def book_slice_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    publisher: str = "O'Lumo Press",
    from_date: date = date(2000, 1, 1),
    to_date: date = date(2024, 1, 1),
    least_pages: int = 50,
) -> DataFrame:
    """Filter books by publisher and date range, excluding brochures under ``least_pages`` pages."""
    books = read_table(spark, data_dir, "books")
    return sql_reports.book_slice(books, publisher, from_date, to_date, least_pages)


def book_catalog_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_titles: int = 3,
) -> DataFrame:
    """Summarise each publisher with at least ``min_titles`` books and write ``publishers``."""
    output_dir = output_dir or new_run_folder(spark, "book_catalog_report")
    books = read_table(spark, data_dir, "books")
    report = sql_reports.catalog_report(books, "publisher", min_titles)
    return publish(report, f"{output_dir}/publishers")
