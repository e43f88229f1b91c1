"""Read and write CSV extracts for other tools (RFC 4180, UTF-8) with lossless round trips.

Null is written as an unquoted empty field and the empty string as a pair of quotes, so no string
value is reserved for null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.sources.results import MARK_SUCCESS, Schema, next_version

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as a new version of the extract at ``path`` and return its directory."""
    version_dir = next_version(df.sparkSession, path)
    writer = df.write.options(
        **CSV_OPTIONS, **MICROSECOND_TIMESTAMP_FORMATS, **MARK_SUCCESS
    )
    writer.options(sep=sep, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        version_dir
    )
    return version_dir


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Force Spark to parse every field by adding an always-true filter on all columns.

    Column pruning would otherwise skip unused fields. The filter is nondeterministic, which also
    prevents later filters from being pushed down into the parser.
    """
    null_flags = (
        F.isnull(f"`{name.replace('`', '``')}`").cast("int") for name in df.columns
    )
    return df.filter(sum(null_flags, F.spark_partition_id()) >= 0)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    sep: str = ",",
    any_line_ends: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with ``schema``, failing on a malformed row or header mismatch.

    Every field is validated, including those in columns and rows that are dropped downstream.
    ``any_line_ends`` also accepts files with Windows (CRLF) line endings. It is off by default
    because Spark then converts CRLF inside values to LF.
    """
    return _force_full_parse(
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, sep=sep, multiLine=True)
        .options(**({} if any_line_ends else {"lineSep": "\n"}))
        .options(
            mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
        )
        # Spark reads an unquoted empty field as this sentinel and the sentinel as null. With the
        # default (an empty string), quoted empty strings would become null too.
        .option("nullValue", uuid.uuid4().hex)
        # If unset, this defaults to NUL, and NUL characters would be dropped from quoted values.
        .option("charToEscapeQuoteEscaping", '"')
        .csv(path)
    )
