"""Tests for the command-line interface."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from fleetlake import cli
from fleetlake.sources.tables import ISSUES, LAKE_FILES
from tests.records import make_issue, make_lake_file, store, collect_sorted


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command_line: cli.main(command_line.split())


def test_options_are_parsed_using_parameter_types():
    parse = cli.build_parser().parse_args
    window_args = parse("report_day_window --run-date 2025-01-08 --source in".split())
    assert window_args.run_date == date(2025, 1, 8)
    reload_args = parse(
        "reload_open_issues --source in --table out --board-ids 1 2 --load-no 3".split()
    )
    assert (reload_args.board_ids, reload_args.load_no) == ([1, 2], 3)


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in (*cli.JOBS, *cli.QUERIES.values()):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_documented_commands_match_registered_commands():
    docs_text = (Path(__file__).parents[1] / "docs/commands.md").read_text(
        encoding="utf-8"
    )
    commands = {command.__name__ for command in cli.JOBS} | cli.QUERIES.keys()
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == commands


def test_job_prints_metrics(run, tmp_path, capsys):
    listing_path = store(
        tmp_path, LAKE_FILES, [make_lake_file("inbound", "cars/a.csv")]
    )
    assert (
        run(
            f"emit_backlog_events --listing {listing_path} --output {tmp_path}/out --dry-run"
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["backlog"] == 1


def test_validation_failure_exits_with_status_1(run, tmp_path, capsys):
    source = store(tmp_path, ISSUES, [make_issue(1, 7, summary=None)])
    path_args = (
        f"--source {source} --target {tmp_path}/good --quarantine {tmp_path}/bad"
    )
    assert run(f"validate_issues {path_args} --strict") == 1
    assert "summary" in capsys.readouterr().err


def test_query_saves_results(spark, run, tmp_path):
    store(tmp_path, LAKE_FILES, [make_lake_file("inbound", "cars/a.csv")])
    assert (
        run(
            f"feed_health --data-dir {tmp_path} --save-to {tmp_path}/out --save-as json"
        )
        == 0
    )
    assert collect_sorted(spark.read.json(f"{tmp_path}/out"), "feed", "waiting") == [
        ("cars", 1)
    ]
