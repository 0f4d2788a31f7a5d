"""Daily sprint burndown: scope and remaining work."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from fleetlake.functions.columns import let, alias_columns, total
from fleetlake.functions.times import date_of, tracker_time
from fleetlake.operators.joins import lookup_join
from fleetlake.tracker.changelog import (
    BOARD_ISSUE_KEY,
    get_latest_issues,
    sprint_assignments,
)
from fleetlake.tracker.fields import STORY_POINTS
from fleetlake.tracker.sprints import SPRINT_KEY, get_latest_board_sprints


def compute_burndown(
    sprints: DataFrame, issues: DataFrame, run_date: date
) -> DataFrame:
    """Compute end-of-day burndown metrics per board, sprint and day, up to the run date.

    On each day, an issue belongs to the sprints listed in its latest sprint change as of that day,
    and is open until resolved. ``added`` and ``removed`` are relative to the end of the previous
    day. A sprint runs from its start to its completion, or to its planned end if not completed.

    Membership periods are derived from each issue's own row and exploded only over the days that
    overlap the sprint, which avoids joining issues to sprints they never belonged to.
    """
    start_date = date_of("sprint.start")
    end_date = date_of("sprint.end")
    sprint_ranges = (
        get_latest_board_sprints(sprints)
        .where(start_date.isNotNull() & end_date.isNotNull())
        .select(
            *SPRINT_KEY,
            *alias_columns(
                {"starts": start_date, "ends": least(end_date, lit(run_date))}
            )
        )
    )
    overlap_days = _explode_date_range(
        greatest("starts", "first_day"), least("ends", "last_day")
    )
    issue_days = lookup_join(
        _sprint_membership_periods(issues), sprint_ranges, SPRINT_KEY, "inner"
    ).select("*", overlap_days)
    sprint_days = sprint_ranges.select(
        *SPRINT_KEY, _explode_date_range(col("starts"), col("ends"))
    )

    is_member = col("is_member")
    is_first_day = col("burn_date") == col("first_day")
    is_open = is_member & ~(col("resolved_on") <= col("burn_date")).eqNullSafe(True)
    return (
        issue_days.unionByName(sprint_days, allowMissingColumns=True)
        .groupBy(*SPRINT_KEY, "burn_date")
        .agg(
            count_if(is_member).alias("members"),
            count_if(is_open).alias("open_issues"),
            total(when(is_member, col("points"))).alias("scope_points"),
            total(when(is_open, col("points"))).alias("open_points"),
            count_if(is_first_day & ~col("was_member")).alias("added"),
            count_if(is_first_day & ~is_member).alias("removed"),
        )
    )


def _sprint_membership_periods(issues: DataFrame) -> DataFrame:
    """Return one row per issue, sprint change date, and sprint assigned before or after the change.

    A membership period lasts until the next change; a removal covers only the change date.
    """
    latest_issues = get_latest_issues(
        issues,
        BOARD_ISSUE_KEY,
        changes=let(
            let(sprint_assignments(), _latest_assignment_per_day),
            _with_adjacent_assignments,
        ),
        points=STORY_POINTS,
        resolved_on=date_of(tracker_time("issue_fields.resolutiondate")),
    )
    is_member = array_contains("now", col("sprint_id"))
    return (
        latest_issues.select("board_id", "points", "resolved_on", inline("changes"))
        .withColumn("sprint_id", explode(array_union("now", "before")))
        .withColumns(
            {
                "is_member": is_member,
                "was_member": array_contains("before", col("sprint_id")),
                "last_day": when(is_member, col("last_day")).otherwise(
                    col("first_day")
                ),
            }
        )
        .drop("now", "before")
    )


def _latest_assignment_per_day(assignments: Column) -> Column:
    def is_last_of_day(assignment: Column, index: Column) -> Column:
        return ~date_of(get(assignments, index + 1)["at"]).eqNullSafe(
            date_of(assignment["at"])
        )

    return F.filter(assignments, is_last_of_day)


def _with_adjacent_assignments(assignments: Column) -> Column:
    def build_change(assignment: Column, index: Column) -> Column:
        fields = {
            "first_day": date_of(assignment["at"]),
            "last_day": date_sub(date_of(get(assignments, index + 1)["at"]), 1),
            "now": assignment["sprints"],
            "before": coalesce(get(assignments, index - 1)["sprints"], array()),
        }
        return struct(*alias_columns(fields))

    return transform(assignments, build_change)


def _explode_date_range(start_date: Column, end_date: Column) -> Column:
    return explode(when(start_date <= end_date, sequence(start_date, end_date))).alias(
        "burn_date"
    )
