"""CSV extracts round-trip losslessly and reject malformed input. Malformed files are synthetic."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallywell.sources.csv_files import export_csv, scan_csv
from tests.support.awkward_tables import FREE_TEXTS
from tests.support.definitions import assert_rows_equal

TEXTS = [*FREE_TEXTS, "\x00", "\ufeffmark", "a;b", "\u2028", "x" * 2_000_000]


@pytest.mark.parametrize("sep", [",", ";"])
def test_text_round_trips_in_first_and_last_columns(spark, table, tmp_path, sep):
    rows = [(text, row_id, text) for row_id, text in enumerate(TEXTS)]
    df = table("first string, id int, last string", rows)
    export_path = export_csv(df, str(tmp_path), sep)
    assert_rows_equal(scan_csv(spark, export_path, df.schema, sep).collect(), rows)


def test_round_trip_preserves_numeric_and_timestamp_precision(
    spark, table, tmp_path, as_if_large
):
    ts = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    amount = Decimal("-9999999999999999.99")
    doubles = [0.1 + 0.2, 5e-324, math.nan, math.inf, -math.inf, None]
    rows = [
        (row_id, x, amount, ts, date(1900, 1, 1), True)
        for row_id, x in enumerate(doubles)
    ]
    schema = "id int, x double, money decimal(18,2), ts timestamp_ntz, day date, flag boolean"
    df = table(schema, rows)
    assert_rows_equal(
        scan_csv(spark, export_csv(df, str(tmp_path)), df.schema).collect(), rows
    )


def test_export_is_readable_by_standard_csv_parser(table, tmp_path):
    texts = [text for text in FREE_TEXTS if text is not None]
    df = table("id int, text string", enumerate(texts)).coalesce(1)
    (file,) = Path(export_csv(df, str(tmp_path))).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert [row["text"] for row in csv.DictReader(lines)] == texts


@pytest.mark.parametrize(
    "content",
    [
        pytest.param("id,name\none,a\n", id="wrong type"),
        pytest.param("id,name\n1\n", id="too few fields"),
        pytest.param("id,name\n1,a,b\n", id="too many fields"),
        pytest.param('id,name\n1,"a"b"\n', id="stray quote"),
        pytest.param("name,id\n1,2\n", id="wrong header"),
    ],
)
def test_malformed_file_fails_on_read(spark, tmp_path, content):
    (tmp_path / "extract.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), "id int, name string").collect()


def test_crlf_line_endings_require_opt_in_and_are_normalized(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(b'id,name\r\n1,a\r\n2,"b\r\nc"\r\n3,\r\n')
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), "id int, name string").collect()
    rows = scan_csv(
        spark, str(tmp_path), "id int, name string", any_line_ends=True
    ).collect()
    assert rows == [(1, "a"), (2, "b\nc"), (3, None)]


def test_malformed_field_in_unused_column_fails_on_read(spark, tmp_path):
    # Synthetic malformed integer.
    (tmp_path / "extract.csv").write_text("name,id\na,1\nb,XX\n")
    df = scan_csv(spark, str(tmp_path), "name string, id int")
    for query in (df.select("name"), df.filter("name = 'a'"), df.groupBy().count()):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            query.collect()
