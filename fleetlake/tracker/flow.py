"""Flow reports per board: lead times, bottlenecks, status transitions and work in progress."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from fleetlake.functions.columns import total
from fleetlake.functions.times import (
    date_of,
    month_start,
    seconds_between,
    tracker_time,
    working_days,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.quantiles import compute_distribution, quantile
from fleetlake.plans.scratch import materialize
from fleetlake.tracker.changelog import (
    BOARD_ISSUE_KEY,
    get_latest_issues,
    status_changes,
)
from fleetlake.tracker.fields import STORY_POINTS
from fleetlake.tracker.marts import (
    get_latest_status_intervals,
    explode_status_intervals,
)

_STATUS_KEY = ["board_id", "status_name"]


def compute_lead_times(issues: DataFrame) -> DataFrame:
    """Compute throughput and lead times per board and resolution month.

    Lead time is the number of working days from creation to resolution. Spark's exact percentile
    is safe here: it keeps one counter per distinct number of days.
    """
    latest_issues = get_latest_issues(
        issues,
        BOARD_ISSUE_KEY,
        points=STORY_POINTS,
        created=tracker_time("issue_fields.created"),
        resolved_at=tracker_time("issue_fields.resolutiondate"),
    )
    return (
        latest_issues.where(col("resolved_at") >= col("created"))
        .withColumn("days", working_days("created", "resolved_at"))
        .groupBy("board_id", month_start("resolved_at").alias("resolved_month"))
        .agg(
            count("*").alias("resolved"),
            total("points").alias("story_points"),
            _days_percentile(0.5).alias("median_days"),
            _days_percentile(0.85).alias("p85_days"),
            F.max("days").alias("max_days"),
        )
    )


def _days_percentile(fraction: float) -> Column:
    return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY days)").cast(
        "bigint"
    )


def compute_dwell_stats(issues: DataFrame) -> DataFrame:
    """Compute visit counts, returning issue counts and dwell times per board and status.

    Dwell times include only intervals with both timestamps and a non-negative duration.
    """
    has_valid_duration = col("stay_to") >= col("stay_from")
    intervals = materialize(
        explode_status_intervals(get_latest_status_intervals(issues)).select(
            *_STATUS_KEY,
            "issue_id",
            when(has_valid_duration, seconds_between("stay_from", "stay_to")).alias(
                "seconds"
            ),
            when(has_valid_duration, working_days("stay_from", "stay_to")).alias(
                "days"
            ),
        )
    )
    visit_counts = (
        intervals.groupBy(*_STATUS_KEY, "issue_id")
        .count()
        .groupBy(*_STATUS_KEY)
        .agg(
            F.sum("count").alias("stays"),
            count("*").alias("issue_count"),
            count_if(col("count") > 1).alias("returning_issues"),
        )
    )
    duration_stats = (
        compute_distribution(intervals, _STATUS_KEY, "seconds", days=F.sum("days"))
        .groupBy(*_STATUS_KEY)
        .agg(
            F.sum("frequency").alias("measured"),
            total("days").alias("working_days"),
            quantile("seconds", 50).alias("median_seconds"),
            quantile("seconds", 90).alias("p90_seconds"),
        )
    )
    return lookup_join(visit_counts, duration_stats, _STATUS_KEY, match_nulls=True)


def compute_transition_matrix(issues: DataFrame) -> DataFrame:
    """Count transitions per board and status pair, with their share of the source status's total."""
    transitions = get_latest_issues(
        issues, BOARD_ISSUE_KEY, changes=status_changes()
    ).select(*BOARD_ISSUE_KEY, inline("changes"))
    transition_counts = transitions.groupBy("board_id", "from_status", "to_status").agg(
        count("*").alias("moves"), count_distinct("issue_id").alias("issue_count")
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("board_id", "from_status"))
    return transition_counts.withColumn("share", col("moves") / outgoing_total)


def compute_cumulative_flow(
    issues: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the issues per board and status at the start of each day.

    To avoid exploding intervals into daily rows, each emits +1 on its first day and -1 after its
    last. A running sum over at most one row per day then gives the count.
    """
    end_exclusive = date_add(lit(end_date), 1)
    intervals = (
        explode_status_intervals(get_latest_status_intervals(issues))
        .where(
            col("stay_from").isNotNull() & (col("is_last") | col("stay_to").isNotNull())
        )
        .withColumn("since", greatest(_ceil_to_date("stay_from"), lit(start_date)))
        .withColumn("until", least(_ceil_to_date("stay_to"), end_exclusive))
        .where(col("since") < col("until"))
    )
    # An unordered changelog can yield overlapping intervals in a status; count the issue only once.
    preceding_window = (
        Window.partitionBy("issue_id", *_STATUS_KEY)
        .orderBy("since", "stay_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = intervals.withColumn(
        "since", greatest("since", F.max("until").over(preceding_window))
    ).where(col("since") < col("until"))

    deltas = stack(lit(2), "since", lit(1), "until", lit(-1)).alias("day", "step")
    daily_deltas = (
        disjoint_intervals.select(*_STATUS_KEY, deltas)
        .groupBy(*_STATUS_KEY, "day")
        .agg(F.sum("step").alias("step"))
    )
    status_window = Window.partitionBy(*_STATUS_KEY).orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "issue_count": F.sum("step").over(status_window),
            "next_change": lead("day").over(status_window),
        }
    )
    date_range = sequence("day", date_sub("next_change", 1))
    return running_counts.where(col("issue_count") > 0).select(
        *_STATUS_KEY, explode(date_range).alias("flow_date"), "issue_count"
    )


def _ceil_to_date(timestamp_col: str) -> Column:
    """Round a timestamp up to a date; a timestamp at exactly midnight keeps its own date."""
    day = date_of(timestamp_col)
    return date_add(day, (col(timestamp_col) > day.cast("timestamp_ntz")).cast("int"))
