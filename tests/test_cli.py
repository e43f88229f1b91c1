"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallywell.cli import build_parser, main
from tallywell.sources.results import read_result


def test_help_lists_analyses_and_recurring_jobs():
    help_text = build_parser().format_help()
    assert "ad_payback_report" in help_text
    assert "merge_weekly_delivery" in help_text


def test_infers_option_types_from_function_signature():
    options = ["--months", "2", "--as-of", "2024-03-01"]
    args = build_parser().parse_args(["cohort_ltv", "in", *options])
    assert (args.data_dir, args.months, args.as_of) == ("in", 2, date(2024, 3, 1))
    with pytest.raises(SystemExit):
        build_parser().parse_args(["cohort_ltv", "in", "--as-of", "soon"])


def test_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    main(["top_streets", awkward_dir, "--k", "2", "--save", str(tmp_path)])
    assert "улица мира" in capsys.readouterr().out
    assert read_result(spark, str(tmp_path)).count() == 2


def test_runs_sql_query_and_exports_csv(spark, awkward_dir, tmp_path):
    query = "SELECT count(*) AS books FROM books"
    main(["sql", awkward_dir, query, "books", "--export", str(tmp_path)])
    assert [file.read_text() for file in tmp_path.glob("*/*.csv")] == ["books\n300\n"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ranks_backlog_from_csv(spark, tmp_path, line_end):
    lines = [
        "hypothesis,reach,impact,confidence,effort",
        '"Mail, daily",9,2,2,2',
        "Chat,1,5,5,5",
    ]
    (tmp_path / "backlog.csv").write_text("\n".join(lines), newline=line_end)
    main(
        [
            "prioritize_backlog",
            f"{tmp_path}/backlog.csv",
            "--save",
            f"{tmp_path}/ranked",
        ]
    )
    ranks_df = read_result(spark, f"{tmp_path}/ranked").select(
        "hypothesis", "ice_rank", "rice_rank"
    )
    assert sorted(ranks_df.collect()) == [("Chat", 1, 2), ("Mail, daily", 2, 1)]


def test_accepts_spec_fields_as_separate_options(spark, awkward_dir, tmp_path):
    spec_args = ["--test-name", "checkout", "--steps", "cart", "purchase"]
    main(
        [
            "recommender_ab_evaluation",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            *spec_args,
        ]
    )
    funnel_df = read_result(spark, f"{tmp_path}/funnel").select(
        "test_name", "event_type"
    )
    assert set(funnel_df.collect()) == {("checkout", "cart"), ("checkout", "purchase")}


@pytest.mark.parametrize(
    "arguments",
    [
        ["refresh_daily_counts", "{data}/card_events.parquet"],
        ["refresh_hourly_readers", "{data}/card_events.parquet"],
        ["refresh_active_users", "{data}/visits.parquet"],
        ["refresh_funnels", "{data}/app_log.parquet", "{data}"],
        ["merge_weekly_delivery", "{data}"],
        ["merge_profile_delivery", "{data}"],
    ],
    ids=lambda arguments: arguments[0],
)
def test_recurring_jobs_return_output_table(spark, awkward_dir, tmp_path, arguments):
    cli_args = [argument.format(data=awkward_dir) for argument in arguments]
    main([*cli_args, f"{tmp_path}/output", "--save", f"{tmp_path}/copy", "--show", "0"])
    assert not read_result(spark, f"{tmp_path}/copy").isEmpty()
