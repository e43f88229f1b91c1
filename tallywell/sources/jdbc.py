"""Parallel, range-partitioned JDBC reads from relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywell.sources.results import publish
from tallywell.workspace import collect_single_row

# Without a fetch size, some databases (including PostgreSQL) send the entire result set at once.
FETCH_SIZE = 10_000

# Spark configs with this prefix apply to every connection, e.g. ``spark.tallywell.jdbc.password``.
PROPERTY_PREFIX = "spark.tallywell.jdbc."


@dataclass(frozen=True)
class PartitionRanges:
    """``count`` equal-width ranges of an integer, date or timestamp column, one per read task.

    The bounds only determine the partition boundaries and do not filter rows. The first partition
    also includes nulls and values below ``lower``, and the last includes values above ``upper``,
    so every row is read exactly once.
    """

    column: str
    lower: int | date
    upper: int | date
    count: int


def scan_jdbc(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    ranges: PartitionRanges | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or query result from the database at ``url``.

    ``properties`` are connection properties, such as ``user`` and ``password``, and override those
    in the session configuration. Each partition is read in a separate transaction, so the source
    data must not change during the read.
    """
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    session_properties = {
        key.removeprefix(PROPERTY_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(PROPERTY_PREFIX)
    }
    options = {"fetchsize": FETCH_SIZE, **session_properties, **(properties or {})}
    options.update(url=url, dbtable=table or f"({query}) extracted")
    if ranges is not None:
        options.update(
            partitionColumn=ranges.column,
            lowerBound=str(ranges.lower),
            upperBound=str(ranges.upper),
            numPartitions=ranges.count,
        )
    return spark.read.format("jdbc").options(**options).load()


def compute_partition_ranges(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> PartitionRanges | None:
    """Build partition ranges from the min and max of ``column`` in the query result.

    Returns None if the column has no non-null values.
    """
    bounds_query = (
        f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM ({query}) measured"
    )
    lower, upper = collect_single_row(
        scan_jdbc(spark, url, query=bounds_query, properties=properties)
    )
    return (
        None if lower is None else PartitionRanges(column, lower, upper, num_partitions)
    )


def extract_from_database(
    spark: SparkSession,
    url: str,
    path: str,
    *,
    table: str | None = None,
    query: str | None = None,
    ranges: PartitionRanges | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a table or query result to ``path`` so downstream jobs do not query the database.

    Column names are lowercased because identifier case folding differs between databases.
    """
    df = scan_jdbc(
        spark, url, table=table, query=query, ranges=ranges, properties=properties
    )
    return publish(df.toDF(*(name.lower() for name in df.columns)), path)
