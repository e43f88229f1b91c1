"""Run SQL queries against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views in the session and run a Spark SQL query.

    ``args`` supplies the query's ``:name`` parameters. Values are bound rather than interpolated,
    which prevents SQL injection.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
