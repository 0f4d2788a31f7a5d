"""Board configuration: issue scope filters and status-to-column mappings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    raise_error,
    struct,
    to_json,
    transform,
)

from fleetlake.functions.text import whole_number
from fleetlake.functions.times import midnight, tracker_time
from fleetlake.sinks.tables import TEXT_FILE_PER_ROW, publish
from fleetlake.sources.tables import BOARDS
from fleetlake.tracker.changelog import BOARD_ISSUE_KEY, get_latest_issues

LOOKBACK_PERIOD = timedelta(days=365)
_BOARD_IDS_PER_FILE = 10_000


def read_board_config(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{"boards": [...]}`` files. IDs may be quoted; a malformed file fails the job."""
    board_schema = BOARDS.schema.replace("board_id bigint", "board_id string")
    documents = spark.read.schema(f"boards array<struct<{board_schema}>>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    board_id = coalesce(
        whole_number("board_id"),
        raise_error("a configured board has no numeric board_id"),
    )
    return documents.select(inline("boards")).withColumn("board_id", board_id)


def write_board_config(boards: DataFrame, path: str) -> None:
    """Write boards in the JSON format expected by ``read_board_config``."""
    document = to_json(struct(collect_list(struct(*boards.columns)).alias("boards")))
    boards_by_file = boards.groupBy(
        floor(col("board_id") / _BOARD_IDS_PER_FILE).alias("file_no")
    )
    publish(
        boards_by_file.agg(document).drop("file_no"),
        path,
        file_format=TEXT_FILE_PER_ROW,
    )


def last_activity_time() -> Column:
    """Return the later of an issue's created and updated timestamps, ignoring unparseable ones."""
    return greatest(
        tracker_time("issue_fields.created"), tracker_time("issue_fields.updated")
    )


def filter_issues_in_scope(
    issues: DataFrame, boards: DataFrame, run_date: date
) -> DataFrame:
    """Keep issues on configured boards with an allowed type and activity in the lookback period."""
    issue_type = col("issue_fields.issuetype.name")
    is_excluded = coalesce(
        array_contains("excluded_task_types", issue_type), lit(False)
    )
    return (
        issues.where(
            issue_type.isNotNull()
            & (last_activity_time() >= midnight(run_date - LOOKBACK_PERIOD))
        )
        .join(boards.select("board_id", "excluded_task_types"), "board_id")
        .where(~is_excluded)
        .select(issues.columns)
    )


def status_id() -> Column:
    return whole_number("issue_fields.status.id")


def map_statuses_to_columns(boards: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each board status to the last column that lists it, and count the columns that do."""
    status_ids = array_distinct(
        transform("statuses.id", lambda raw_id: whole_number(raw_id))
    )
    return (
        _explode_board_columns(boards, *passthrough_cols)
        .withColumn("status_id", explode(status_ids))
        .where(col("status_id").isNotNull())
        .groupBy("board_id", "status_id", *passthrough_cols)
        .agg(
            F.max("column_no").alias("column_no"),
            max_by("column_name", "column_no").alias("column_name"),
            count("*").alias("listed_in"),
        )
    )


def compute_column_load(issues: DataFrame, boards: DataFrame) -> DataFrame:
    """Count statuses and issues per board column; column 0 holds issues with unmapped statuses."""
    join_keys = ["board_id", "column_no"]
    status_mapping = map_statuses_to_columns(boards)
    status_counts = (
        get_latest_issues(issues, BOARD_ISSUE_KEY, status_id=status_id())
        .groupBy("board_id", "status_id")
        .agg(count("*").alias("issue_count"))
    )
    column_counts = (
        status_mapping.join(status_counts, ["board_id", "status_id"], "full")
        .groupBy("board_id", coalesce("column_no", lit(0)).alias("column_no"))
        .agg(
            count("column_no").alias("statuses"),
            F.sum("issue_count").alias("issue_count"),
        )
    )
    fallback_columns = boards.select("board_id", lit(0).alias("column_no"))
    board_columns = (
        _explode_board_columns(boards)
        .drop("statuses")
        .unionByName(fallback_columns, allowMissingColumns=True)
    )
    return board_columns.join(column_counts, join_keys, "left").fillna(
        0, ["statuses", "issue_count"]
    )


def _explode_board_columns(boards: DataFrame, *passthrough_cols: str) -> DataFrame:
    return boards.select(
        "board_id", *passthrough_cols, posexplode("board_columns")
    ).select(
        "board_id",
        *passthrough_cols,
        (col("pos") + 1).alias("column_no"),
        col("col.name").alias("column_name"),
        col("col.statuses").alias("statuses"),
    )
