"""Entry points that run the tracker jobs and reports on a directory of raw tables.

Jobs write to a new scratch directory; call ``fleetlake.tracker.jobs`` to choose output paths.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.plans.scratch import materialize, create_scratch_dir
from fleetlake.sources.pages import SPRINT_PAGES, classify_pages
from fleetlake.sources.tables import API_PAGES, BOARDS, DEFAULT_RUN_DATE, ISSUES
from fleetlake.tracker import (
    boards,
    burndown,
    epics,
    flow,
    forecasts,
    jobs,
    marts,
    sprints,
)

_DURATION_SPLIT_DATE = date(2024, 9, 1)


def board_marts_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the raw snapshots and the four mart tables, and return row counts per board."""
    return _run_marts_job(
        spark, data_dir, run_date, create_scratch_dir(spark, "tracker")
    )


def board_marts_rebuild(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rebuild the four mart tables from the raw snapshots only, and return row counts per board."""
    work_dir = create_scratch_dir(spark, "tracker")
    _run_marts_job(spark, data_dir, run_date, work_dir)
    rebuilt = jobs.rebuild_board_marts(
        spark, f"{work_dir}/config", f"{work_dir}/raw", f"{work_dir}/rebuilt"
    )
    return rebuilt.rows.drop("rejected_issues")


def _run_marts_job(
    spark: SparkSession, data_dir: str, run_date: date, work: str
) -> DataFrame:
    boards.write_board_config(BOARDS.load(spark, data_dir), f"{work}/config")
    return jobs.run_board_marts(
        spark,
        run_date,
        board_config=f"{work}/config",
        issue_source=ISSUES.location(data_dir),
        page_source=API_PAGES.location(data_dir),
        raw=f"{work}/raw",
        output=f"{work}/marts",
    ).rows


def sprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sprint dimension from landed tracker API pages."""
    output_dir = create_scratch_dir(spark, "tracker")
    return jobs.load_sprints(spark, API_PAGES.location(data_dir), output_dir).rows


def sprint_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sprints across boards to build a lookup for joins with the bridge table."""
    classified_pages = classify_pages(API_PAGES.load(spark, data_dir), SPRINT_PAGES)
    return sprints.build_sprint_lookup(sprints.parse_sprints(classified_pages))


def issue_sprint_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking each issue to all of its current and past sprints."""
    return _write_and_read_back(
        marts.build_sprint_bridge(ISSUES.load(spark, data_dir)), jobs.BRIDGE_TABLE
    )


def issue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested issues into the 19-column issue dimension."""
    issue_dim = marts.build_issue_dimension(
        ISSUES.load(spark, data_dir), BOARDS.load(spark, data_dir)
    )
    return _write_and_read_back(issue_dim, jobs.ISSUE_TABLE)


def issue_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue status interval, with elapsed and working days."""
    return _write_and_read_back(
        marts.build_status_history(ISSUES.load(spark, data_dir)), jobs.HISTORY_TABLE
    )


def _write_and_read_back(rows: DataFrame, table: str) -> DataFrame:
    return jobs.write_mart_table(
        rows, create_scratch_dir(rows.sparkSession, "tracker"), table
    ).read()


def tracker_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all issues as JSON partitioned by board, and report on the records read back."""
    target = f"{create_scratch_dir(spark, 'tracker')}/issues"
    return jobs.archive_issues(spark, ISSUES.location(data_dir), target).rows


def board_partial_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all issue statuses, then reload only the kanban boards with their open issues."""
    source = ISSUES.location(data_dir)
    table = f"{create_scratch_dir(spark, 'tracker')}/statuses"
    jobs.load_issue_statuses(spark, source, table)
    kanban_ids = BOARDS.load(spark, data_dir).where("is_kanban").select("board_id")
    return jobs.reload_boards(
        ISSUES.read(spark, source), kanban_ids, table, load_no=2
    ).rows


def issue_scope(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return issue records in scope for the marts: allowed types, active in the last 365 days."""
    issues = ISSUES.load(spark, data_dir)
    return boards.filter_issues_in_scope(
        issues, BOARDS.load(spark, data_dir), run_date
    ).select(
        "fetch_seq",
        "board_id",
        "issue_id",
        col("issue_fields.issuetype.name").alias("issue_type"),
        boards.last_activity_time().alias("last_touched"),
    )


def issue_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine issues with missing required fields, and return their rule violations."""
    work_dir = create_scratch_dir(spark, "tracker")
    source = ISSUES.location(data_dir)
    return jobs.validate_issues(
        spark, source, f"{work_dir}/valid", f"{work_dir}/quarantine"
    ).rows


def issue_epic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each issue's epic name and its source: the issue, its epic or a dangling link."""
    issues = ISSUES.load(spark, data_dir)
    return epics.with_epic_names(issues, issues).select(
        "fetch_seq", "issue_id", "epic_key", "epic_name", "name_source"
    )


def board_column_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the statuses and issues in each column of each board."""
    return boards.compute_column_load(
        ISSUES.load(spark, data_dir), BOARDS.load(spark, data_dir)
    )


def issue_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly throughput per board, with working days from creation to resolution."""
    return flow.compute_lead_times(ISSUES.load(spark, data_dir))


def status_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit counts and dwell times per board and status to identify bottlenecks."""
    return flow.compute_dwell_stats(ISSUES.load(spark, data_dir))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status transition matrix for each board."""
    return flow.compute_transition_matrix(ISSUES.load(spark, data_dir))


def board_cumulative_flow(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count issues per board and status at the start of each day over the past year."""
    return flow.compute_cumulative_flow(
        ISSUES.load(spark, data_dir), run_date - boards.LOOKBACK_PERIOD, run_date
    )


def sprint_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned, completed and carried-over work per board and sprint."""
    return sprints.compute_velocity(
        _load_sprints(spark, data_dir), ISSUES.load(spark, data_dir)
    )


def sprint_burndown(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each sprint's daily scope and remaining work, with the issues added and removed."""
    return burndown.compute_burndown(
        _load_sprints(spark, data_dir), ISSUES.load(spark, data_dir), run_date
    )


def _load_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    classified_pages = classify_pages(API_PAGES.load(spark, data_dir), SPRINT_PAGES)
    return materialize(sprints.parse_sprints(classified_pages))


def epic_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epic's size and progress across all boards."""
    return epics.compute_epic_progress(ISSUES.load(spark, data_dir))


def status_finish_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an issue is shipped or dropped, per project and status."""
    return forecasts.compute_absorption_probabilities(ISSUES.load(spark, data_dir))


def issue_duration_model(
    spark: SparkSession, data_dir: str, split_date: date = _DURATION_SPLIT_DATE
) -> DataFrame:
    """Predict days to resolution for new issues with a model trained on resolved issues."""
    return forecasts.predict_resolution_days(
        ISSUES.load(spark, data_dir), split_date
    ).rows
