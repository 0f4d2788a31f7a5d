"""Parse sprints from landed tracker API pages and compute sprint velocity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from fleetlake.functions.columns import total
from fleetlake.functions.text import whole_number
from fleetlake.functions.times import tracker_time
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.sources.pages import extract_delivered_records, latest_delivery_first
from fleetlake.tracker.changelog import (
    BOARD_ISSUE_KEY,
    active_sprint,
    get_latest_issues,
    sprint_mentions,
)
from fleetlake.tracker.fields import STORY_POINTS

SPRINT_KEY = ("board_id", "sprint_id")
SPRINT_FIELDS = """
    id string, name string, state string, startDate string, endDate string,
    activatedDate string, completeDate string
"""


def parse_sprints(classified_pages: DataFrame) -> DataFrame:
    """Extract the raw sprint records from API pages, including invalid records."""
    return extract_delivered_records(classified_pages, SPRINT_FIELDS)


def is_valid_sprint() -> Column:
    """Check that a sprint has a numeric id and a non-null name."""
    return whole_number("id").isNotNull() & col("name").isNotNull()


def build_sprint_dimension(sprints: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the sprint dimension. A sprint shared across boards appears once per board."""
    return sprints.where(is_valid_sprint()).select(
        "board_id",
        whole_number("id").alias("edsr_id"),
        col("name").alias("edsr_name"),
        tracker_time("startDate").alias("edsr_start_datm"),
        tracker_time("endDate").alias("edsr_end_datm"),
        tracker_time("activatedDate").alias("edsr_activated_datm"),
        tracker_time("completeDate").alias("edsr_complete_datm"),
        *passthrough_columns,
    )


def build_sprint_lookup(sprints: DataFrame) -> DataFrame:
    """Return the latest record for each sprint, with the number of boards it appears on."""
    sprint_dim = build_sprint_dimension(sprints, "page_id", "position")
    attributes = [
        name
        for name in sprint_dim.columns
        if name.startswith("edsr_") and name != "edsr_id"
    ]
    return (
        sprint_dim.groupBy("edsr_id")
        .agg(
            max_by(struct(*attributes), struct("page_id", "position")).alias("latest"),
            count_distinct("board_id").alias("board_count"),
        )
        .select("edsr_id", "latest.*", "board_count")
    )


def get_latest_board_sprints(sprints: DataFrame) -> DataFrame:
    """Return the latest record per board and sprint as a ``sprint`` struct.

    ``sprint.end`` is the completion time, falling back to the planned end.
    """
    sprint_dim = build_sprint_dimension(sprints, "page_id", "position").where(
        col("board_id").isNotNull()
    )
    return top_n_per_key(
        sprint_dim, ["board_id", "edsr_id"], latest_delivery_first()
    ).select(
        "board_id",
        col("edsr_id").alias("sprint_id"),
        struct(
            col("edsr_name").alias("name"),
            col("edsr_start_datm").alias("start"),
            coalesce("edsr_complete_datm", "edsr_end_datm").alias("end"),
        ).alias("sprint"),
    )


def compute_velocity(sprints: DataFrame, issues: DataFrame) -> DataFrame:
    """Aggregate the issues ever assigned, completed and carried over, per board and sprint.

    An issue counts as completed in a sprint if it was resolved between the sprint's start and its
    completion, or its planned end if the sprint is not yet completed.
    """
    latest_sprints = get_latest_board_sprints(sprints)
    latest_issues = get_latest_issues(
        issues,
        BOARD_ISSUE_KEY,
        mentions=sprint_mentions(),
        points=STORY_POINTS,
        resolved_at=tracker_time("issue_fields.resolutiondate"),
    )
    memberships = (
        latest_issues.withColumn("last_sprint_id", active_sprint("mentions"))
        .withColumn("sprint_id", explode(array_distinct("mentions")))
        .drop("mentions")
    )
    sprint_issues = lookup_join(memberships, latest_sprints, SPRINT_KEY, how="inner")
    is_completed = col("resolved_at").between(col("sprint.start"), col("sprint.end"))
    return (
        sprint_issues.unionByName(latest_sprints, allowMissingColumns=True)
        .groupBy(*SPRINT_KEY, col("sprint.name").alias("sprint_name"))
        .agg(
            count("issue_id").alias("members"),
            count_if(is_completed).alias("completed"),
            count_if(col("last_sprint_id") != col("sprint_id")).alias("carried_over"),
            total("points").alias("planned_points"),
            total(when(is_completed, col("points"))).alias("completed_points"),
        )
    )
