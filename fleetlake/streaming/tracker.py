"""Streaming job for newly fetched issue snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from fleetlake.functions.columns import alias_columns
from fleetlake.operators.changes import anti_join_on_keys
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.sinks.buckets import NUM_BUCKETS, BucketedTable
from fleetlake.sources.tables import ISSUES
from fleetlake.streaming.running import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_now,
)
from fleetlake.tracker.changelog import BOARD_ISSUE_KEY, status_intervals
from fleetlake.tracker.marts import history_columns, explode_status_intervals

_STORED_KEY = ("efsc_board_id", "efsc_id")


def track_status_history(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Maintain the status history from issue snapshots that may arrive out of order.

    The latest snapshot of each issue is held in state. A newer snapshot replaces all of the issue's
    stored status intervals, even if it has none, and older snapshots are ignored.
    """
    latest_issues = (
        read_table_stream(spark, ISSUES, source, files_per_batch)
        .select(*BOARD_ISSUE_KEY, "fetch_seq", status_intervals().alias("stays"))
        .groupBy(*BOARD_ISSUE_KEY)
        .agg(
            F.max("fetch_seq").alias("fetch_seq"),
            max_by("stays", "fetch_seq").alias("stays"),
        )
        .withColumns(dict(zip(_STORED_KEY, map(col, BOARD_ISSUE_KEY))))
    )
    table = BucketedTable(
        spark, target, _build_status_history(latest_issues).schema, _STORED_KEY, buckets
    )
    num_batches = run_available_now(
        latest_issues,
        target,
        lambda updates, _: table.merge(updates, _upsert_status_history),
    )
    return finish_job("track_status_history", table.read(), batches=num_batches)


def _build_status_history(issues: DataFrame) -> DataFrame:
    leading_columns = {name: name for name in (*_STORED_KEY, "stay_no", "fetch_seq")}
    return explode_status_intervals(issues).select(
        alias_columns(leading_columns | history_columns())
    )


def _upsert_status_history(stored: DataFrame, issues: DataFrame) -> DataFrame:
    return anti_join_on_keys(stored, issues, _STORED_KEY).unionByName(
        _build_status_history(issues)
    )
