"""Test the CLI in-process, using the shared Spark session."""

import re

import pytest

from starkiln import cli
from starkiln.catalogue import folder_queries
from starkiln.sources.versioned import VersionedStore
from tests.support.compare import to_sorted_tuples
from tests.support.tables import make_review, write_rows


@pytest.fixture
def starkiln(spark):
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_check_report_and_sql_run_on_published_warehouse(
    starkiln, spark, clean_dir, tmp_path, capsys
):
    root = tmp_path / "warehouse"
    output = tmp_path / "answer"
    warehouse_args = ("--warehouse", f"versioned:{root}")

    assert starkiln("publish", "--source", clean_dir, "--root", root) == cli.SUCCESS
    assert starkiln("check", *warehouse_args) == cli.SUCCESS
    starkiln(
        "report",
        "report_state_businesses",
        *warehouse_args,
        "--parameter",
        "state",
        "VQ",
        "--output",
        output,
    )
    assert to_sorted_tuples(spark.read.parquet(str(output))) == [(2,)]
    starkiln(
        "sql",
        "SELECT name FROM business WHERE state = :state",
        *warehouse_args,
        "--parameter",
        "state",
        "KZ",
    )
    assert "Joe's" in capsys.readouterr().out


def test_check_reports_invalid_rows_via_exit_code(
    starkiln, awkward_dir, tmp_path, capsys
):
    assert (
        starkiln("load", "--source", awkward_dir, "--target", f"versioned:{tmp_path}")
        == cli.SUCCESS
    )
    assert (
        starkiln("check", "--warehouse", f"versioned:{tmp_path}") == cli.BAD_ROWS_FOUND
    )
    assert "WIDTH_ADDRESS" in capsys.readouterr().out


def test_stream_then_compact_keeps_latest_review(
    starkiln, spark, clean_dir, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    root = tmp_path / "tables"
    for day, stars in ((2, 1.0), (3, 5.0)):
        write_rows(
            inbox,
            "reviews",
            [make_review("r", loaded_at=f"2022-05-0{day}", stars=stars)],
        )
        starkiln(
            "stream", "reviews", "--source", clean_dir, "--inbox", inbox, "--root", root
        )
        starkiln("compact", "--root", root)
    assert to_sorted_tuples(
        VersionedStore(spark, str(root)).read_unmerged("review").select("stars")
    ) == [(5.0,)]
    starkiln("streamed", "reviews", "--root", root)
    assert "2022-05-03" in capsys.readouterr().out


def test_checkins_from_json_lines_get_unique_ids(starkiln, spark, tmp_path):
    (tmp_path / "checkins.json").write_text(
        '{"business_id": "cafe", "date": "2020-01-01 10:00:00"}\n' * 2
    )
    starkiln(
        "checkins",
        "--checkins-json",
        tmp_path / "checkins.json",
        "--output",
        tmp_path / "numbered",
    )
    assert spark.read.parquet(str(tmp_path / "numbered")).distinct().count() == 2


def test_run_passes_parameters_to_query(starkiln, spark, clean_dir, tmp_path):
    starkiln(
        "run", "dim_elite", "--folder", clean_dir, "--parameter", "target_dir", tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "elite.parquet")).count() == 3


def test_every_query_is_listed_on_one_line(starkiln, capsys):
    starkiln("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        folder_queries()
    )


def test_every_query_is_documented(pytestconfig):
    documented = re.findall(
        r"^\| `(\w+)`", (pytestconfig.rootpath / "QUERIES.md").read_text(), re.MULTILINE
    )
    assert documented == list(folder_queries())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run weather --folder raw", "unknown query"),
        ("run dim_elite --folder raw --parameter state VQ", "has no parameter state"),
        ("report report_state_elite --warehouse tables", "needs a value for state"),
        ("load --source raw", "--target"),
        ("load --source raw --target tables --load-id monday", "needs a --journal"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    starkiln, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        starkiln(*arguments.split())
    assert complaint in capsys.readouterr().err
