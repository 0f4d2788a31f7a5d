"""Tracker jobs that read from and write to storage.

All tables are partitioned by board. A run overwrites the partitions of the given boards, clearing
those with no new rows, and leaves other partitions untouched.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fleetlake.errors import RejectedRowsError
from fleetlake.filesystem import join_path
from fleetlake.functions.columns import alias_columns, total
from fleetlake.plans.evaluation import run_concurrently
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.sinks.tables import PublishedTable, publish, replace_partitions
from fleetlake.sources.pages import SPRINT_PAGES, failed_fetch_pages, classify_pages
from fleetlake.sources.tables import API_PAGES, ISSUES
from fleetlake.tracker import marts, snapshots, sprints, validation
from fleetlake.tracker.boards import filter_issues_in_scope, read_board_config
from fleetlake.tracker.changelog import BOARD_ISSUE_KEY, get_latest_issues
from fleetlake.tracker.epics import with_epic_names

# Directory names of the four mart tables.
SPRINT_TABLE = "epr_dim_sprint_records"
BRIDGE_TABLE = "epr_dim_issue_sprints"
ISSUE_TABLE = "epr_dim_issue_records"
HISTORY_TABLE = "epr_fct_issue_status_change_history"

_BOARD_COLUMNS = {
    SPRINT_TABLE: "board_id",
    BRIDGE_TABLE: "board_id",
    ISSUE_TABLE: "edir_board_id",
    HISTORY_TABLE: "efsc_board_id",
}

_SUMMARY_METRICS = (
    "sprint_rows",
    "bridge_rows",
    "issue_rows",
    "history_rows",
    "with_epic_name",
    "with_column",
    "working_days",
    "rejected_issues",
)

TableWriters = dict[str, Callable[[], PublishedTable]]


def write_mart_table(
    rows: DataFrame, output: str, table: str, board_ids: Iterable[int] | DataFrame = ()
) -> PublishedTable:
    """Overwrite a mart table's partitions for the boards in ``rows`` or ``board_ids``."""
    return replace_partitions(
        rows, join_path(output, table), _BOARD_COLUMNS[table], board_ids
    )


def run_board_marts(
    spark: SparkSession,
    run_date: date,
    board_config: str,
    issue_source: str,
    page_source: str,
    raw: str,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Build snapshots and marts from the landed sprints and issues of the configured boards.

    Invalid issues, invalid sprints and failed fetches go to ``output/quarantine``; in strict
    mode they fail the run before any snapshot or mart is modified. Returns one row of counts per
    board, computed from the written tables.
    """
    boards = materialize(read_board_config(spark, board_config))
    board_ids = boards.select("board_id")
    all_issues = ISSUES.read(spark, issue_source)
    scoped_issues = with_epic_names(
        filter_issues_in_scope(all_issues, boards, run_date), all_issues
    )
    checked_issues = validation.with_violations(
        scoped_issues.drop("epic_key", "name_source")
    )
    classified_pages = classify_pages(API_PAGES.read(spark, page_source), SPRINT_PAGES)
    inputs = run_concurrently(
        spark,
        {
            "issues": partial(materialize, checked_issues),
            "pages": partial(
                materialize, classified_pages.join(boards, "board_id", "left_semi")
            ),
            "issues_read": all_issues.count,
        },
    )

    invalid_issues = inputs["issues"].where(~validation.is_valid())
    quarantined = run_concurrently(
        spark,
        {
            "rejected_issues": partial(
                _quarantine, invalid_issues, output, "issues", board_ids
            ),
            **_build_sprint_quarantine_writers(inputs["pages"], output, board_ids),
        },
    )
    if strict:
        _raise_if_quarantined(quarantined)

    valid_issues = inputs["issues"].where(validation.is_valid()).drop("violations")
    valid_sprints = sprints.parse_sprints(inputs["pages"]).where(
        sprints.is_valid_sprint()
    )
    archive = partial(snapshots.write_snapshot, board_ids=board_ids)
    written = run_concurrently(
        spark,
        {
            "raw_issues": partial(archive, valid_issues, join_path(raw, "issues")),
            "raw_sprints": partial(archive, valid_sprints, join_path(raw, "sprints")),
            **_build_mart_writers(
                valid_issues, valid_sprints, boards, output, board_ids
            ),
        },
    )
    return finish_job(
        "run_board_marts",
        _build_board_summary(boards, written, invalid_issues),
        issues_read=inputs["issues_read"],
        **_row_counts({**quarantined, **written}),
    )


def rebuild_board_marts(
    spark: SparkSession, board_config: str, raw: str, output: str
) -> JobResult:
    """Rebuild the four mart tables for the configured boards using only their raw snapshots."""
    boards = materialize(read_board_config(spark, board_config))
    board_ids = boards.select("board_id")
    issues = snapshots.read_issue_snapshot(spark, join_path(raw, "issues"))
    issues = materialize(issues.join(board_ids, "board_id", "semi"))
    valid_sprints = snapshots.read_sprint_snapshot(spark, join_path(raw, "sprints"))
    valid_sprints = valid_sprints.join(board_ids, "board_id", "semi")
    written = run_concurrently(
        spark, _build_mart_writers(issues, valid_sprints, boards, output, board_ids)
    )
    summary = _build_board_summary(boards, written, rejected=issues.limit(0))
    return finish_job("rebuild_board_marts", summary, **_row_counts(written))


def load_sprints(
    spark: SparkSession, page_source: str, output: str, strict: bool = False
) -> JobResult:
    """Write only the sprint dimension and its quarantine tables, for boards that have API pages.

    If a board's pages list no sprints, its partition is cleared unless all of its fetches failed.
    """
    classified_pages = classify_pages(API_PAGES.read(spark, page_source), SPRINT_PAGES)
    fetched_board_ids = classified_pages.select("board_id")
    quarantined = run_concurrently(
        spark,
        _build_sprint_quarantine_writers(classified_pages, output, fetched_board_ids),
    )
    if strict:
        _raise_if_quarantined(quarantined)
    sprint_dimension = sprints.build_sprint_dimension(
        sprints.parse_sprints(classified_pages)
    )
    successful_board_ids = classified_pages.where(
        col("fetch_outcome") != "failed"
    ).select("board_id")
    table = write_mart_table(
        sprint_dimension, output, SPRINT_TABLE, successful_board_ids
    )
    return finish_job(
        "load_sprints",
        table.read(),
        rows_written=table.rows_written,
        **_row_counts(quarantined),
    )


def validate_issues(
    spark: SparkSession, source: str, target: str, quarantine: str, strict: bool = False
) -> JobResult:
    """Split issues into valid and quarantined tables, and return the rule violations.

    The metrics count the rows violating each rule. Strict mode fails before anything is written.
    """
    checked_issues = validation.with_violations(ISSUES.read(spark, source))
    invalid_issues, violation_counts = materialize_with_metrics(
        checked_issues.where(~validation.is_valid()),
        **{
            rule: count(col("violations")[rule])
            for rule in validation.rule_violation_counts()
        },
    )
    if strict and any(violation_counts.values()):
        raise RejectedRowsError(f"issues per broken rule: {violation_counts}")
    valid_issues = checked_issues.where(validation.is_valid()).drop("violations")
    written = run_concurrently(
        spark,
        {
            "valid": partial(publish, valid_issues, target),
            "quarantined": partial(publish, invalid_issues, quarantine),
        },
    )
    violations = validation.explode_violations(written["quarantined"].read())
    return finish_job(
        "validate_issues", violations, **_row_counts(written), **violation_counts
    )


def archive_issues(spark: SparkSession, source: str, target: str) -> JobResult:
    """Overwrite the raw JSON snapshot of all issues and read it back for reconciliation metrics."""
    written = snapshots.write_snapshot(ISSUES.read(spark, source), target)
    reconciliation = snapshots.compute_reconciliation_metrics(
        snapshots.read_issue_snapshot(spark, target)
    )
    return finish_job(
        "archive_issues", reconciliation, rows_written=written.rows_written
    )


def import_issue_documents(spark: SparkSession, source: str, target: str) -> JobResult:
    """Build the raw issue table from native tracker JSON, one ``<board id>.json`` per board."""
    written = publish(snapshots.read_issue_documents(spark, source), target)
    return finish_job(
        "import_issue_documents", written.read(), rows_written=written.rows_written
    )


def import_sprint_documents(spark: SparkSession, source: str, target: str) -> JobResult:
    """Build a table of sprint pages from native tracker JSON, one file per board."""
    written = publish(snapshots.read_sprint_documents(spark, source), target)
    return finish_job(
        "import_sprint_documents", written.read(), rows_written=written.rows_written
    )


def load_issue_statuses(
    spark: SparkSession, source: str, table: str, load_no: int = 1
) -> JobResult:
    """Overwrite the issue status table with all fetched records, without deduplicating."""
    statuses = ISSUES.read(spark, source).select(
        "fetch_seq",
        *BOARD_ISSUE_KEY,
        col("issue_fields.status.name").alias("status_name"),
        lit(load_no).alias("load_no"),
    )
    written = publish(statuses, table, ["board_id"])
    return finish_job(
        "load_issue_statuses", written.read(), rows_written=written.rows_written
    )


def reload_open_issues(
    spark: SparkSession, source: str, table: str, board_ids: Sequence[int], load_no: int
) -> JobResult:
    """Overwrite the given boards' issue status partitions with their unresolved issues."""
    board_ids_df = spark.tvf.explode(lit(list(board_ids)).cast("array<bigint>")).toDF(
        "board_id"
    )
    return reload_boards(ISSUES.read(spark, source), board_ids_df, table, load_no)


def reload_boards(
    issues: DataFrame, board_ids: DataFrame, table: str, load_no: int
) -> JobResult:
    """Reload like ``reload_open_issues``, taking a DataFrame with any number of board IDs."""
    latest_issues = get_latest_issues(
        issues.join(board_ids, "board_id", "semi"),
        BOARD_ISSUE_KEY,
        status_name="issue_fields.status.name",
        is_open=col("issue_fields.resolution.name").isNull(),
    )
    open_issues = latest_issues.where("is_open").select(
        "fetch_seq", *BOARD_ISSUE_KEY, "status_name", lit(load_no).alias("load_no")
    )
    written = replace_partitions(open_issues, table, "board_id", board_ids)
    return finish_job(
        "reload_open_issues", written.read(), rows_written=written.rows_written
    )


def _quarantine(
    rows: DataFrame, output: str, name: str, board_ids: DataFrame
) -> PublishedTable:
    return replace_partitions(
        rows, join_path(output, "quarantine", name), "board_id", board_ids
    )


def _build_sprint_quarantine_writers(
    classified_pages: DataFrame, output: str, board_ids: DataFrame
) -> TableWriters:
    invalid_sprints = sprints.parse_sprints(classified_pages).where(
        ~sprints.is_valid_sprint()
    )
    failed_pages = failed_fetch_pages(classified_pages)
    return {
        "rejected_sprints": partial(
            _quarantine, invalid_sprints, output, "sprints", board_ids
        ),
        "failed_pages": partial(
            _quarantine, failed_pages, output, "sprint_pages", board_ids
        ),
    }


def _build_mart_writers(
    issues: DataFrame,
    valid_sprints: DataFrame,
    boards: DataFrame,
    output: str,
    board_ids: DataFrame,
) -> TableWriters:
    tables = {
        SPRINT_TABLE: sprints.build_sprint_dimension(valid_sprints),
        BRIDGE_TABLE: marts.build_sprint_bridge(issues),
        ISSUE_TABLE: marts.build_issue_dimension(issues, boards),
        HISTORY_TABLE: marts.build_status_history(issues),
    }
    return {
        table: partial(write_mart_table, rows, output, table, board_ids)
        for table, rows in tables.items()
    }


def _row_counts(written: dict[str, PublishedTable]) -> dict[str, int]:
    return {name: table.rows_written for name, table in written.items()}


def _raise_if_quarantined(quarantined: dict[str, PublishedTable]) -> None:
    counts = _row_counts(quarantined)
    if any(counts.values()):
        raise RejectedRowsError(f"see the quarantine: {counts}")


def _build_board_summary(
    boards: DataFrame, written: dict[str, PublishedTable], rejected: DataFrame
) -> DataFrame:
    def read_mart(table: str) -> DataFrame:
        return (
            written[table].read().withColumnRenamed(_BOARD_COLUMNS[table], "board_id")
        )

    one = lit(1)
    metric_dfs = [
        read_mart(SPRINT_TABLE).select("board_id", one.alias("sprint_rows")),
        read_mart(BRIDGE_TABLE).select("board_id", one.alias("bridge_rows")),
        read_mart(ISSUE_TABLE).select(
            "board_id",
            one.alias("issue_rows"),
            col("edir_epic_name").isNotNull().cast("int").alias("with_epic_name"),
            col("edir_column_name").isNotNull().cast("int").alias("with_column"),
        ),
        read_mart(HISTORY_TABLE).select(
            "board_id",
            one.alias("history_rows"),
            col("efsc_work_in_days_weekend_excluded").alias("working_days"),
        ),
        rejected.select("board_id", one.alias("rejected_issues")),
    ]
    board_totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("board_id")
        .agg(*alias_columns({metric: total(metric) for metric in _SUMMARY_METRICS}))
    )
    return boards.select("board_id").join(board_totals, "board_id", "left").fillna(0)
