"""Stored results are replaced atomically."""

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tallywell.sources import results
from tallywell.sources.results import WriteMode

SCHEMA = "day int, n int"


def test_rerun_can_overwrite_its_own_input(spark, table, tmp_path):
    initial_df = results.publish(table(SCHEMA, [(1, 1), (2, 2)]), str(tmp_path))
    results.publish(initial_df.filter("day = 2"), str(tmp_path))
    assert results.read_result(spark, str(tmp_path)).collect() == [(2, 2)]
    old_version, _ = results.list_versions(spark, str(tmp_path))
    assert results.superseded_folders(spark, str(tmp_path)) == [old_version]


@pytest.mark.parametrize("mode", WriteMode)
def test_failed_write_leaves_result_unchanged(spark, table, tmp_path, mode):
    results.save_result(table(SCHEMA, [(1, 1)]), str(tmp_path), "day", mode)
    failing_df = spark.range(1).selectExpr(
        "1 AS day", "CAST(raise_error('stop') AS INT) AS n"
    )
    with pytest.raises(PySparkException):
        results.save_result(failing_df, str(tmp_path), "day", mode)
    uncommitted_path = results.next_version(spark, str(tmp_path), mode)
    table("n int", [(2,)]).write.parquet(f"{uncommitted_path}/day=1")
    assert results.read_result(spark, str(tmp_path), SCHEMA).collect() == [(1, 1)]
    assert (
        results.save_result(table(SCHEMA, [(1, 3)]), str(tmp_path), "day", mode)
        > uncommitted_path
    )


def test_write_preserves_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    results.save_result(table(SCHEMA, [(1, 1)]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("mode", "current", "superseded"),
    [
        (
            WriteMode.REPLACE,
            [21, 30],
            ["table_version=000000001", "table_version=000000002"],
        ),
        (
            WriteMode.REPLACE_PARTITIONS,
            [10, 21, 30],
            ["partition_version=000000001/day=2"],
        ),
        (WriteMode.APPEND, [10, 20, 21, 30], []),
    ],
)
def test_write_mode_determines_current_and_superseded_data(
    spark, table, tmp_path, mode, current, superseded
):
    path = str(tmp_path / "a table")
    for rows in ([(1, 10), (2, 20)], [], [(2, 21), (3, 30)]):
        results.save_result(table(SCHEMA, rows), path, "day", mode)
    assert sorted(results.read_result(spark, path).collect()) == [
        (n, n // 10) for n in current
    ]
    superseded_paths = results.superseded_folders(spark, path)
    assert [
        folder.partition(f"{path}/")[2] for folder in superseded_paths
    ] == superseded


def test_selected_partitions_are_read_from_all_versions(spark, table, tmp_path):
    for rows in ([(1, 10), (2, 20)], [(2, 21)]):
        results.save_result(table(SCHEMA, rows), str(tmp_path), "day", WriteMode.APPEND)
    partition_df = results.read_partitions(spark, str(tmp_path), SCHEMA, {"day=2"})
    assert sorted(partition_df.collect()) == [(2, 20), (2, 21)]


def test_changing_table_write_mode_raises(table, tmp_path):
    results.save_result(table(SCHEMA, [(1, 1)]), str(tmp_path), mode=WriteMode.APPEND)
    with pytest.raises(ValueError, match="APPEND"):
        results.save_result(table(SCHEMA, [(2, 2)]), str(tmp_path))


def test_missing_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert results.read_result(spark, f"{tmp_path}/new", SCHEMA).collect() == []
    with pytest.raises(FileNotFoundError):
        results.read_result(spark, f"{tmp_path}/new")


@pytest.mark.parametrize("mode", WriteMode)
def test_glob_characters_in_path_are_treated_as_literals(spark, table, tmp_path, mode):
    path = f"{tmp_path}/[2024] {{a,b}} *?"
    results.save_result(table(SCHEMA, [(9, 9)]), f"{tmp_path}/2 a other", "day", mode)
    results.save_result(table(SCHEMA, [(1, 1)]), path, "day", mode)
    assert results.read_result(spark, path, SCHEMA).collect() == [(1, 1)]
    assert results.publish(table(SCHEMA, [(2, 2)]), f"{path}/copy").collect() == [
        (2, 2)
    ]


def test_append_table_read_checks_only_latest_version_marker(spark, table, tmp_path):
    for day in range(3):
        results.save_result(
            table(SCHEMA, [(day, day)]), str(tmp_path), mode=WriteMode.APPEND
        )
    with patch.object(results, "has_mark", wraps=results.has_mark) as has_mark_spy:
        assert results.read_result(spark, str(tmp_path)).count() == 3
    assert {call.args[1][-3:] for call in has_mark_spy.call_args_list} == {"003"}


def test_read_includes_appended_version_without_manifest(spark, table, tmp_path):
    path = str(tmp_path)
    table(SCHEMA, [(1, 1)]).write.parquet(
        results.next_version(spark, path, WriteMode.APPEND)
    )
    assert results.read_result(spark, path).count() == 1
    results.save_result(table(SCHEMA, [(2, 2)]), path, mode=WriteMode.APPEND)
    assert results.read_result(spark, path).count() == 2
