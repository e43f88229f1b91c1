"""Reports are identical across Parquet, CSV and JDBC sources."""

import pytest

from tallywell.adhoc import venture_market_report
from tallywell.cli import main
from tallywell.plans import ventures, ventures_sql
from tallywell.sources.catalog import read_table
from tallywell.sources.csv_files import CSV_OPTIONS
from tallywell.sources.jdbc import PROPERTY_PREFIX
from tallywell.sources.results import read_result
from tests.support.definitions import assert_matches_sql, assert_rows_equal

HEADER = (
    "investment_id,fund_id,company_id,round_id,round_type,funded_on,amount,sector\n"
)
SAMPLE_CSV = f"""{HEADER}\
1,1,1,1,seed,2020-01-01,10.00,food
2,2,1,1,seed,2020-01-01,20.00,food
3,1,2,1,seed,2020-05-01,50.00,food
4,1,2,2,a,2020-06-01,,food
5,3,3,1,seed,2020-01-01,20.00,""
6,3,4,1,seed,,,
"""


@pytest.fixture(scope="module")
def url(spark, awkward_dir, tmp_path_factory) -> str:
    """Return the URL of an embedded database where only the test user ``analyst`` has the table."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    df = read_table(spark, awkward_dir, "investments")
    writer = df.toDF(*map(str.upper, df.columns)).write.option("user", "analyst")
    writer.jdbc("jdbc:derby:memory:funds;create=true", "investments")
    return "jdbc:derby:memory:funds"


def test_venture_market_report_keeps_expected_rows_after_failed_rerun(spark, tmp_path):
    (tmp_path / "good.csv").write_text(SAMPLE_CSV)
    # Synthetic malformed ID in a column that the report does not use.
    (tmp_path / "bad.csv").write_text(f"{HEADER}XX,1,1,1,seed,2020-01-01,1.00,food\n")
    venture_market_report(spark, f"csv:{tmp_path}/good.csv", str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        venture_market_report(spark, f"csv:{tmp_path}/bad.csv", str(tmp_path))
    assert set(read_result(spark, f"{tmp_path}/venture_market").collect()) == {
        ("food", 2020, 4, 2, 2, 3, 80, 40.0, 0.8),
        ("", 2020, 1, 1, 1, 1, 20, 20.0, 0.2),
        (None, None, 1, 1, 1, 1, None, None, None),
    }


def test_jdbc_source_uses_properties_file(spark, awkward_dir, url, tmp_path):
    (tmp_path / "login").write_text("# who connects\nuser = analyst\n")
    main(
        [
            "venture_market_report",
            url,
            str(tmp_path),
            "--properties",
            f"{tmp_path}/login",
        ]
    )
    expected_df = venture_market_report(
        spark, f"{awkward_dir}/investments.parquet", f"{tmp_path}/b"
    )
    actual_df = read_result(spark, f"{tmp_path}/venture_market")
    assert_rows_equal(actual_df.collect(), expected_df.collect())


def test_report_reads_from_csv_directory_or_jdbc(spark, awkward_dir, url, tmp_path):
    df = read_table(spark, awkward_dir, "investments")
    df.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/investments.csv")
    session = spark.newSession()
    session.conf.set(f"{PROPERTY_PREFIX}user", "analyst")
    for source in (f"csv:{tmp_path}", url):
        report = ventures.fund_activity_report(session, source)
        assert_matches_sql(report, ventures_sql.FUND_ACTIVITY_REPORT, awkward_dir)
