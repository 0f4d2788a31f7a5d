"""Issue tables for the tracker marts: issue dimension, sprint bridge and status history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
)

from fleetlake.functions.columns import ColumnOrName, alias_columns
from fleetlake.functions.times import elapsed_days, tracker_time, working_days
from fleetlake.operators.joins import lookup_join
from fleetlake.tracker.boards import map_statuses_to_columns, status_id
from fleetlake.tracker.changelog import (
    BOARD_ISSUE_KEY,
    active_sprint,
    get_latest_issues,
    sprint_mentions,
    status_intervals,
)
from fleetlake.tracker.epics import with_epic_names
from fleetlake.tracker.fields import ENVIRONMENT, STORY_POINTS


def build_issue_dimension(issues: DataFrame, boards: DataFrame) -> DataFrame:
    """Build the flat issue dimension, looking up ``epic_name`` in ``issues`` if the column is absent.

    Records are not deduplicated, but all records of an issue get the latest one's active sprint.
    """
    fields = col("issue_fields")

    def concat_names(items: Column) -> Column:
        return array_join(F.filter(items["name"], lambda name: name != ""), ",")

    columns = {
        "edir_id": "issue_id",
        "edir_board_id": "board_id",
        "edir_summary": fields["summary"],
        "edir_story_points": STORY_POINTS,
        "edir_labels": array_join(fields["labels"], ","),
        "edir_components": concat_names(fields["components"]),
        "edir_issue_type": fields["issuetype"]["name"],
        "edir_flagged": coalesce(fields["flagged"].cast("int"), lit(0)),
        "edir_resolution_datm": tracker_time(fields["resolutiondate"]),
        "edir_resolution": fields["resolution"]["name"],
        "edir_status": fields["status"]["name"],
        "edir_column_name": "column_name",
        "edir_environment": ENVIRONMENT,
        "edir_created_datm": tracker_time(fields["created"]),
        "edir_active_sprint_id": "active_sprint_id",
        "edir_epic_name": "epic_name",
        "edir_priority_name": fields["priority"]["name"],
        "edir_fix_versions": concat_names(fields["fix_versions"]),
        "edir_project_key": fields["project"]["key"],
    }
    active_sprints = get_latest_issues(
        issues, BOARD_ISSUE_KEY, active_sprint_id=active_sprint(sprint_mentions())
    )
    issues_with_epics = (
        issues if "epic_name" in issues.columns else with_epic_names(issues, issues)
    )
    enriched = lookup_join(
        issues_with_epics.withColumn("status_id", status_id()),
        map_statuses_to_columns(boards),
        ["board_id", "status_id"],
    )
    return lookup_join(
        enriched, active_sprints.drop("fetch_seq"), BOARD_ISSUE_KEY
    ).select(alias_columns(columns))


def build_sprint_bridge(issues: DataFrame) -> DataFrame:
    """Return one row per board, issue and sprint that the issue has ever belonged to."""
    latest_issues = get_latest_issues(
        issues, BOARD_ISSUE_KEY, sprints=array_distinct(sprint_mentions())
    )
    return latest_issues.select(
        "board_id",
        col("issue_id").alias("edir_id"),
        explode("sprints").alias("edsr_id"),
    )


def get_latest_status_intervals(issues: DataFrame) -> DataFrame:
    """Return one row per board and issue, with the latest record's status intervals in ``stays``."""
    return get_latest_issues(issues, BOARD_ISSUE_KEY, stays=status_intervals())


def explode_status_intervals(issue_intervals: DataFrame) -> DataFrame:
    """Explode ``get_latest_status_intervals`` output to one row per interval (1-based ``stay_no``)."""
    exploded = issue_intervals.select(
        *BOARD_ISSUE_KEY, "fetch_seq", posexplode("stays")
    )
    return exploded.select(
        *BOARD_ISSUE_KEY, "fetch_seq", (col("pos") + 1).alias("stay_no"), "col.*"
    )


def history_columns() -> dict[str, ColumnOrName]:
    """Return the status history column mapping for the output of ``explode_status_intervals``."""
    return {
        "efsc_id": "issue_id",
        "efsc_board_id": "board_id",
        "efsc_status_name": "status_name",
        "efsc_from_datm": "stay_from",
        "efsc_to_datm": "stay_to",
        "efsc_work_in_days": elapsed_days("stay_from", "stay_to"),
        "efsc_work_in_days_weekend_excluded": working_days("stay_from", "stay_to"),
    }


def build_status_history(issues: DataFrame) -> DataFrame:
    """Return one row per issue status interval, with its duration in elapsed and working days."""
    return explode_status_intervals(get_latest_status_intervals(issues)).select(
        alias_columns(history_columns())
    )
