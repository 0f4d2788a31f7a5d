"""Tests for the issue tracker marts, jobs and forecasts."""

import json
import random
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from fleetlake.errors import RejectedRowsError
from fleetlake.sources.tables import API_PAGES, BOARDS, ISSUES
from fleetlake.tracker import boards, flow, forecasts, jobs, marts, snapshots
from fleetlake.tracker.board_documents import import_board_documents
from tests.faults import SimulatedCrash, stop_at_move
from tests.records import (
    TODAY,
    make_board,
    read_visible_files,
    make_df,
    make_issue,
    page,
    make_sprint_change,
    make_status_change,
    store,
    collect_sorted,
)

TABLES = (jobs.SPRINT_TABLE, jobs.BRIDGE_TABLE, jobs.ISSUE_TABLE, jobs.HISTORY_TABLE)
CHANGELOG = [
    make_status_change("2024-12-06T10:00", "Backlog", "Doing"),
    make_status_change("2024-12-06T11:00", "Doing", "Doing"),
    make_status_change("2024-12-09T10:00", "Doing", "Review"),
    make_status_change("2024-12-06T12:00", "Review", "Shipped"),
    make_sprint_change("", "34"),
    make_sprint_change("34", "34, 124"),
]


def test_status_history_uses_changelog_order_not_timestamp_order(spark):
    issues = make_df(
        spark,
        ISSUES.schema,
        [make_issue(2, 7, log=CHANGELOG), make_issue(1, 7), make_issue(3, 8)],
    )
    created_at = datetime(2024, 12, 2, 9)
    doing_at = datetime(2024, 12, 6, 10)
    review_at = datetime(2024, 12, 9, 10)
    shipped_at = datetime(2024, 12, 6, 12)
    assert collect_sorted(marts.build_status_history(issues)) == [
        (7, 1, "Backlog", created_at, doing_at, 4, 4),
        (7, 1, "Doing", doing_at, review_at, 3, 1),
        (7, 1, "Review", review_at, shipped_at, -3, -1),
        (7, 1, "Shipped", shipped_at, None, None, None),
    ]


def test_sprint_bridge_has_distinct_sprints_from_latest_issue_version(spark):
    stale_issue = make_issue(1, 7, log=[make_sprint_change(None, "9")])
    issues = make_df(
        spark, ISSUES.schema, [make_issue(2, 7, log=CHANGELOG), stale_issue]
    )
    assert collect_sorted(marts.build_sprint_bridge(issues)) == [
        (1, 7, 34),
        (1, 7, 124),
    ]


def test_issue_dimension_flattens_fields_and_resolves_lookups(spark):
    first_version = make_issue(
        1,
        7,
        labels=["a", "", None, "b"],
        components=[{"name": "App"}, {"name": ""}, None],
        fix_versions=[],
        flagged=True,
        status={"id": "03", "name": "Review"},
        customfield_10005="FLEET-9",
        customfield_10006="Own name",
    )
    removed_from_sprint = make_issue(
        2, 7, log=[make_sprint_change("", "5"), make_sprint_change("5", "")]
    )
    epic = make_issue(3, 9, board_id=2, customfield_10006="Keyless entry")
    dimension_df = marts.build_issue_dimension(
        make_df(spark, ISSUES.schema, [first_version, removed_from_sprint, epic]),
        make_df(
            spark, BOARDS.schema, [make_board(1, {"Early": ["3"], "Late": ["4", "3"]})]
        ),
    )
    expected = {
        "edir_labels": "a,,b",
        "edir_components": "App",
        "edir_fix_versions": "",
        "edir_column_name": "Late",
        "edir_active_sprint_id": 5,
        "edir_epic_name": "Keyless entry",
    }
    assert (len(dimension_df.columns), dimension_df.count()) == (19, 3)
    assert (
        dimension_df.where("edir_flagged = 1").select(*expected).first().asDict()
        == expected
    )


def test_cumulative_flow_counts_issue_once_per_status_and_day(spark):
    changelog = [
        make_status_change("2024-12-04T00:00", "Open", "Doing"),
        make_status_change("2024-12-03T00:00", "Doing", "Open"),
    ]
    issues = make_df(spark, ISSUES.schema, [make_issue(1, 7, log=changelog)])
    daily_counts = flow.compute_cumulative_flow(
        issues, date(2024, 12, 1), date(2024, 12, 5)
    )
    assert collect_sorted(daily_counts) == [
        (1, "Open", date(2024, 12, day), 1) for day in (3, 4, 5)
    ]


@pytest.fixture
def run_marts(spark, tmp_path):
    """Provide a runner for the full marts job on the given boards. Boards 1 and 2 have issues."""
    issues = [
        make_issue(1, 7, log=CHANGELOG, customfield_10005="FLEET-9"),
        make_issue(2, 8, summary=None),
        make_issue(3, 9, issuetype={"name": "Epic"}, customfield_10006="Keyless entry"),
        make_issue(4, 10, created="2023-01-01T00:00:00.0Z"),
        make_issue(5, 11, board_id=2, log=CHANGELOG),
    ]
    sprints = {"values": [{"id": 34, "name": "December"}, {"id": "x", "name": "No id"}]}
    sources = (
        store(tmp_path, ISSUES, issues),
        store(tmp_path, API_PAGES, [page(1, "sprints", sprints, board_id=1)]),
    )

    def run(*board_ids, excluded=("Epic",), strict=False):
        board_configs = [
            {"board_id": str(board_id), "excluded_task_types": excluded}
            for board_id in board_ids
        ]
        config_path = tmp_path / "boards.json"
        config_path.write_text(json.dumps({"boards": board_configs}, indent=2))
        paths = (str(config_path), *sources, f"{tmp_path}/raw", f"{tmp_path}/marts")
        return jobs.run_board_marts(spark, TODAY, *paths, strict=strict)

    return run


def read_mart_tables(spark, output_dir):
    return {
        table: collect_sorted(spark.read.parquet(f"{output_dir}/{table}"))
        for table in TABLES
    }


def test_marts_can_be_rebuilt_from_snapshots(spark, run_marts, tmp_path):
    result = run_marts(1, 3)
    assert collect_sorted(result.rows) == [
        (1, 1, 2, 1, 4, 1, 0, 4, 1),
        (3, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    expected = {
        "issues_read": 5,
        "rejected_issues": 1,
        "rejected_sprints": 1,
        "raw_issues": 1,
    }
    assert result.metrics.items() >= expected.items()

    rebuilt_dir = f"{tmp_path}/rebuilt"
    jobs.rebuild_board_marts(
        spark, f"{tmp_path}/boards.json", f"{tmp_path}/raw", rebuilt_dir
    )
    assert read_mart_tables(spark, rebuilt_dir) == read_mart_tables(
        spark, tmp_path / "marts"
    )


def test_run_overwrites_only_configured_board_partitions_even_when_empty(
    spark, run_marts, tmp_path
):
    run_marts(1, 2)
    history_path = tmp_path / "marts" / jobs.HISTORY_TABLE
    first_board_files = read_visible_files(history_path / "efsc_board_id=1")
    run_marts(2, excluded=["Story"])
    assert read_visible_files(history_path / "efsc_board_id=1") == first_board_files
    assert set(
        collect_sorted(spark.read.parquet(str(history_path)), "efsc_board_id")
    ) == {(1,)}
    for table in ("issues", "sprints"):
        quarantine = spark.read.parquet(f"{tmp_path}/marts/quarantine/{table}")
        assert collect_sorted(quarantine, "board_id") == [(1,)]


def test_sprints_are_cleared_on_empty_response_but_retained_on_failed_fetch(
    spark, tmp_path
):
    response = {"values": [{"id": 34, "name": "December"}]}
    for run_index, bodies in enumerate(([response] * 3, [{"values": []}, "cut off"])):
        pages = [
            page(index, "sprints", body, index, index)
            for index, body in enumerate(bodies)
        ]
        source = store(tmp_path / str(run_index), API_PAGES, pages)
        sprints = jobs.load_sprints(spark, source, f"{tmp_path}/marts").rows
    assert collect_sorted(sprints, "board_id") == [(1,), (2,)]


def test_board_documents_enrich_board_list(spark, tmp_path):
    def make_document(board_id, **columns):
        column_configs = [
            {
                "name": name,
                "statuses": [{"id": status, "self": ""} for status in statuses],
            }
            for name, statuses in columns.items()
        ]
        fields = {
            "id": board_id,
            "filter": {"id": 9},
            "columnConfig": {"columns": column_configs},
            "x": 1,
        }
        return json.dumps(fields, indent=2)

    # The invalid documents are synthetic test data.
    bodies = [
        make_document(1, Early=["7", "07", "3"], Empty=[], Late=[7]),
        make_document(2, Early=["seven"]),
        '{"errorMessages": ["No such board"]}',
        make_document(4)[:-1],
        "",
    ]
    (tmp_path / "documents").mkdir()
    for index, body in enumerate(bodies, start=1):
        (tmp_path / f"documents/{index}.json").write_text(body)
    (tmp_path / "list").write_text('{"boards": [{"board_id": 1}, {"board_id": 2}]}')
    paths = [str(tmp_path / name) for name in ("list", "documents", "config")]
    with pytest.raises(RejectedRowsError):
        import_board_documents(spark, *paths, strict=True)

    statuses = import_board_documents(spark, *paths).rows
    assert collect_sorted(statuses) == [
        (1, 3, "9", 1, "Early", 1),
        (1, 7, "9", 3, "Late", 2),
    ]
    config_df = boards.read_board_config(spark, paths[2])
    config_rows = collect_sorted(
        config_df, "board_id", "filter_id", "board_columns.name"
    )
    assert config_rows == [(1, "9", ["Early", "Empty", "Late"]), (2, None, None)]
    rejected_rows = collect_sorted(
        spark.read.parquet(f"{paths[2]}_quarantine"), "file_name", "reason"
    )
    assert [reason for _, reason in rejected_rows] == [
        "invalid",
        "error",
        "unreadable",
        "unreadable",
    ]


def test_rerun_after_crash_produces_identical_tables(spark, run_marts, tmp_path):
    run_marts(1, 2)
    expected = read_mart_tables(spark, tmp_path / "marts")
    with pytest.raises(SimulatedCrash), stop_at_move(
        into=f"marts/{jobs.ISSUE_TABLE}/", after=1
    ):
        run_marts(1, 2)
    run_marts(1, 2)
    assert read_mart_tables(spark, tmp_path / "marts") == expected


def test_strict_mode_writes_only_the_quarantine(run_marts, tmp_path):
    with pytest.raises(RejectedRowsError):
        run_marts(1, strict=True)
    assert [folder.name for folder in (tmp_path / "marts").iterdir()] == ["quarantine"]
    assert not (tmp_path / "raw").exists()


@pytest.mark.parametrize(
    "config", ['{"boards": [{"board_id": "one"}]}', '{"boards": [']
)
def test_invalid_board_config_raises(spark, tmp_path, config):
    (tmp_path / "boards.json").write_text(config)
    with pytest.raises(Exception, match="board_id|Malformed"):
        boards.read_board_config(spark, f"{tmp_path}/boards.json").collect()


def test_validation_splits_all_issues_into_valid_and_quarantined(spark, tmp_path):
    issue_missing_names = make_issue(
        2, 8, status={"id": "1"}, components=[{"id": "2"}, None]
    )
    source = store(
        tmp_path,
        ISSUES,
        [
            make_issue(1, 7),
            issue_missing_names,
            make_issue(3, 9) | {"issue_fields": None},
        ],
    )
    validate = partial(
        jobs.validate_issues, spark, source, f"{tmp_path}/good", f"{tmp_path}/bad"
    )
    with pytest.raises(RejectedRowsError):
        validate(strict=True)
    assert not (tmp_path / "good").exists()

    result = validate()
    violations = collect_sorted(result.rows, "fetch_seq", "rule_name", "violations")
    assert violations == [(2, "name", 2), (3, "project", 1), (3, "summary", 1)]
    assert result.metrics.items() >= {"valid": 1, "quarantined": 2, "name": 1}.items()


def test_issue_snapshot_round_trip_is_lossless(spark, samples, tmp_path):
    edge_case_issue = make_issue(
        -1, 7, board_id=-5, summary='"\\\n\0', labels=[None, ""], log=[None]
    )
    issues = ISSUES.load(spark, str(samples / "sf0.001")).union(
        make_df(spark, ISSUES.schema, [edge_case_issue])
    )
    snapshots.write_snapshot(issues, str(tmp_path / "raw"))
    restored_df = snapshots.read_issue_snapshot(spark, str(tmp_path / "raw"))
    assert collect_sorted(restored_df, *issues.columns) == collect_sorted(issues)
    assert (
        snapshots.read_issue_snapshot(spark, str(tmp_path / "raw"), board_id=-5).count()
        == 1
    )
    (line,) = read_visible_files(tmp_path / "raw/board_id=-5").values()
    assert json.loads(line).keys() == {"fetch_seq", "id", "key", "fields", "changelog"}


def test_imports_tracker_documents_as_raw_issues(spark, tmp_path):
    change_item = {"field": "status", "fromString": "Open", "toString": "Doing"}
    payload = {
        "id": "7",
        "key": "FLEET-7",
        "fields": {"summary": "Gate", "fixVersions": [{"name": "2.0"}], "unknown": [1]},
        "changelog": {
            "histories": [
                {"created": "2024-12-06T10:00:00.000+0000", "items": [change_item]}
            ]
        },
    }
    document_path = tmp_path / "35.json"
    table_path = str(tmp_path / "issues")
    document_path.write_text(json.dumps({"issues": [payload, payload]}, indent=2))
    issues = jobs.import_issue_documents(spark, str(document_path), table_path).rows
    assert collect_sorted(issues, "issue_fields.fix_versions.name") == [(["2.0"],)] * 2
    history_rows = collect_sorted(
        marts.build_status_history(issues),
        "efsc_board_id",
        "efsc_id",
        "efsc_status_name",
    )
    assert history_rows == [(35, 7, "Doing"), (35, 7, "Open")]

    document_path.write_text(json.dumps({"issues": [payload | {"id": "seven"}]}))
    with pytest.raises(PySparkException):
        jobs.import_issue_documents(spark, str(document_path), table_path)


def test_imports_sprint_documents_as_api_pages_per_board(spark, tmp_path):
    sprint = {
        "id": 34,
        "name": "December",
        "startDate": "2024-12-02T09:00:00.000Z",
        "synced": True,
    }
    (tmp_path / "35.json").write_text(json.dumps({"sprints": [sprint]}))
    jobs.import_sprint_documents(spark, f"{tmp_path}/35.json", f"{tmp_path}/pages")
    sprints = jobs.load_sprints(spark, f"{tmp_path}/pages", f"{tmp_path}/marts").rows
    assert collect_sorted(sprints) == [
        (35, 34, "December", datetime(2024, 12, 2, 9), None, None, None)
    ]


def test_reloading_a_board_keeps_only_its_open_issues(spark, tmp_path):
    resolved_fields = {"resolution": {"name": "Done"}}
    issues = [
        make_issue(1, 7),
        make_issue(2, 7),
        make_issue(3, 8, 2, **resolved_fields),
        make_issue(4, 9, 3, **resolved_fields),
    ]
    source = store(tmp_path, ISSUES, issues)
    table_path = str(tmp_path / "statuses")
    jobs.load_issue_statuses(spark, source, table_path)
    for _ in range(2):
        result = jobs.reload_open_issues(spark, source, table_path, [1, 2], load_no=2)
    assert collect_sorted(result.rows, "fetch_seq", "load_no") == [(2, 2), (4, 1)]


def test_absorption_probabilities_respect_transition_limit(spark):
    transitions = [
        ("Open", "Doing"),
        ("Doing", "Open"),
        ("Doing", "Shipped"),
        ("Doing", "Dropped"),
        ("Doing", "Parked"),
        ("Doing", None),
        ("Shipped", "Open"),
    ]
    changelog = [
        make_status_change("2024-12-06T10:00", *transition)
        for transition in transitions
    ]
    issues = make_df(spark, ISSUES.schema, [make_issue(1, 7, log=changelog)])
    probabilities = forecasts.compute_absorption_probabilities(issues, max_moves=3)
    assert collect_sorted(probabilities.drop("project_key")) == [
        ("Doing", 1 / 4 + 1 / 16, 1 / 4 + 1 / 16),
        ("Dropped", 0, 1),
        ("Open", 1 / 4, 1 / 4),
        ("Parked", 0, 0),
        ("Shipped", 1, 0),
    ]


def test_duration_model_trains_only_on_issues_resolved_before_split(spark):
    split_time = datetime(2024, 9, 1)

    def fit_and_predict(post_split_delay):
        rng, issues = random.Random(6), []
        for issue_id in range(800):
            issue_type, days = rng.choice(
                [("Bug", 1), ("Story", 8), ("Epic", 40), (None, 8)]
            )
            created_at = datetime(2024, 1, 1) + timedelta(days=rng.randrange(330))
            resolved_at = created_at + timedelta(days=days * rng.lognormvariate(0, 0.2))
            resolved_at += post_split_delay * (resolved_at >= split_time)
            timestamps = {"created": created_at, "resolutiondate": resolved_at}
            fields = {
                name: f"{time:%Y-%m-%dT%H:%M:%S.%fZ}"
                for name, time in timestamps.items()
            }
            issues.append(
                make_issue(issue_id, issue_id, issuetype={"name": issue_type}, **fields)
            )
        return forecasts.predict_resolution_days(
            make_df(spark, ISSUES.schema, issues), split_time.date()
        )

    def collect_predictions(result):
        return dict(collect_sorted(result.rows, "issue_id", "predicted_days"))

    result = fit_and_predict(timedelta(0))
    assert result.metrics["model_error"] < 0.3 * result.metrics["baseline_error"]
    assert collect_predictions(fit_and_predict(timedelta(days=99))) == pytest.approx(
        collect_predictions(result)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_outperforms_median_baseline_on_sample_data(
    spark, samples, scale
):
    issues = ISSUES.load(spark, str(samples / scale))
    metrics = forecasts.predict_resolution_days(issues, date(2024, 9, 1)).metrics
    assert metrics["model_error"] <= 0.9 * metrics["baseline_error"]
