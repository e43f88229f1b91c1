"""Schemas and readers for the raw tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywell.sources.csv_files import scan_csv
from tallywell.sources.jdbc import compute_partition_ranges, scan_jdbc
from tallywell.workspace import materialize

DATABASE_CONNECTIONS = 8

SCHEMAS = {
    # One row per delivery of an app event; an event may be delivered several times.
    "app_log": """
        event_id bigint, user_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        event_type string, platform string, props string""",
    # One row per session start. Rows with the same visit_id are duplicates.
    "visits": """
        visit_id bigint, user_id bigint, ts timestamp_ntz,
        channel string, device string, country string""",
    # One row per paid order. Rows with the same order_id are duplicates.
    "purchases": "order_id bigint, user_id bigint, ts timestamp_ntz, revenue decimal(18,2)",
    # One row per advertising invoice line item. Rows with the same line_id are duplicates.
    "ad_costs": "line_id bigint, dt date, channel string, campaign_id bigint, cost decimal(18,2)",
    # One row per assignment of a user to an experiment arm; a user may have several.
    "enrolments": "user_id bigint, test_name string, arm string, enrolled_on date",
    # One row per interaction with a news card. Rows with the same event_id are duplicates.
    "card_events": """
        event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, reader_id bigint,
        card_id bigint, event_type string, topic string, source_topic string, age_segment string""",
    # One row per release of a game on a platform.
    "games": """
        game_id bigint, title string, platform string, genre string, release_year int,
        na_sales decimal(18,2), eu_sales decimal(18,2), jp_sales decimal(18,2),
        other_sales decimal(18,2), critic_score int, user_score string, age_rating string""",
    # One row per directory entry for a dining venue.
    "venues": """
        venue_id bigint, name string, category string, address string, lat double, lon double,
        rating double, avg_bill decimal(18,2), is_chain boolean, seats string, opened_on string,
        delivery string, about string""",
    # One row per apartment sale listing.
    "listings": """
        listing_id bigint, listed_on date, locality string, price decimal(18,2),
        total_area double, living_area double, kitchen_area double, rooms int, floor_no int,
        floors_total int, ceiling_m double, balconies int, centre_km double, days_on_market int""",
    # One row per bank client.
    "bank_clients": """
        client_id bigint, city string, gender string, age int, credit_score int,
        balance decimal(18,2), salary decimal(18,2), n_products int, has_card boolean,
        is_active boolean, churned boolean""",
    # One row per investment by a venture fund in a startup.
    "investments": """
        investment_id bigint, fund_id bigint, company_id bigint, round_id bigint,
        round_type string, funded_on date, amount decimal(18,2), sector string""",
    # One row per edition in a book catalog.
    "books": """
        book_id bigint, title string, author_id bigint, publisher string, n_pages int,
        published_on date""",
}


def _snapshot_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema_ddl: str,
    properties: Mapping[str, str] | None,
) -> DataFrame:
    """Read a JDBC table in parallel, range-partitioned on its first column.

    The result is materialized so that later actions do not query the database again.
    """
    schema = StructType.fromDDL(schema_ddl)
    properties = {"preferTimestampNTZ": "true", **(properties or {})}
    query = f"SELECT {', '.join(schema.names)} FROM {table}"
    ranges = compute_partition_ranges(
        spark, url, query, schema.names[0], DATABASE_CONNECTIONS, properties
    )
    df = scan_jdbc(spark, url, query=query, ranges=ranges, properties=properties)
    return materialize(
        df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
    )


def read_source(
    spark: SparkSession,
    source: str,
    table_name: str,
    database_table: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the raw table ``table_name`` from Parquet, CSV or JDBC with its declared schema.

    ``source`` is a Parquet path, ``csv:`` followed by the path to CSV files with a header, or a
    ``jdbc:`` URL. For JDBC sources, ``properties`` are the connection properties and
    ``database_table`` is the table to query, which defaults to ``table_name``.
    """
    if source.startswith("jdbc:"):
        return _snapshot_jdbc_table(
            spark, source, database_table or table_name, SCHEMAS[table_name], properties
        )
    if source.startswith("csv:"):
        return scan_csv(spark, source.removeprefix("csv:"), SCHEMAS[table_name])
    return spark.read.schema(SCHEMAS[table_name]).parquet(source)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory.

    If ``data_dir`` has a ``csv:`` prefix, read ``<table_name>.csv`` instead. If it is a ``jdbc:``
    URL, read the database table of that name.
    """
    if data_dir.startswith("jdbc:"):
        return read_source(spark, data_dir, table_name)
    extension = "csv" if data_dir.startswith("csv:") else "parquet"
    return read_source(spark, f"{data_dir}/{table_name}.{extension}", table_name)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from Parquet files arriving in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
