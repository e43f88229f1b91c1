"""Partitioned JDBC reads from an in-memory Derby database embedded in the driver JVM."""

from datetime import date
from decimal import Decimal

import pytest

from tallywell import upkeep
from tallywell.sources.jdbc import PartitionRanges, compute_partition_ranges, scan_jdbc
from tests.support.definitions import assert_rows_equal

ROWS = [
    (1, None, Decimal("0.01"), " Посев 🌱 "),
    (2, date(1999, 1, 1), Decimal("9999999999999999.99"), ""),
    (3, date(2015, 1, 1), None, None),
    (4, date(2015, 1, 2), Decimal("5.00"), "O'Fund"),
    (5, date(2031, 1, 1), Decimal("-5.00"), "seed"),
]


@pytest.fixture(scope="module")
def url(spark, table, tmp_path_factory) -> str:
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    deals = table("ID bigint, CLOSED date, AMOUNT decimal(18,2), NOTE string", ROWS)
    deals.coalesce(1).write.jdbc("jdbc:derby:memory:deals;create=true", "deals")
    return "jdbc:derby:memory:deals"


@pytest.mark.parametrize(
    "ranges",
    [
        None,
        PartitionRanges("closed", date(2010, 1, 1), date(2020, 1, 1), 4),
        PartitionRanges("id", 100, 200, 3),
    ],
)
def test_reads_each_row_once_regardless_of_partition_ranges(spark, url, ranges):
    df = scan_jdbc(spark, url, table="deals", ranges=ranges)
    assert df.rdd.getNumPartitions() == (ranges.count if ranges else 1)
    assert_rows_equal(df.collect(), ROWS)


def test_query_extract_uses_computed_partition_ranges(spark, url, tmp_path):
    query = "SELECT * FROM deals WHERE amount > 0"
    extracted_df = upkeep.extract_from_database(
        spark, url, query, str(tmp_path), split_on="closed"
    )
    assert extracted_df.columns == ["id", "closed", "amount", "note"]
    assert_rows_equal(extracted_df.collect(), [ROWS[0], ROWS[1], ROWS[3]])
    assert compute_partition_ranges(spark, url, query, "id", 2) == PartitionRanges(
        "id", 1, 4, 2
    )
    assert (
        compute_partition_ranges(spark, url, f"{query} AND id = 1", "closed", 2) is None
    )


def test_table_and_query_are_mutually_exclusive(spark, url):
    with pytest.raises(ValueError, match="either"):
        scan_jdbc(spark, url, table="deals", query="SELECT * FROM deals")
