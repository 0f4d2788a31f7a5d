"""Streaming job for object notifications, where an output may arrive before its input."""

from pyspark.sql import SparkSession

from fleetlake.files.deliveries import (
    select_delivery_files,
    classify_deliveries,
    aggregate_deliveries,
)
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.sinks.buckets import NUM_BUCKETS, BucketedTable
from fleetlake.sources.tables import LAKE_FILES
from fleetlake.streaming.running import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_now,
)

# Columns required in an object notification.
NOTIFICATION_COLUMNS = ("bucket_name", "object_key", "size_bytes", "last_modified")


def track_deliveries(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Upsert the current state of each delivery: waiting, failed or processed.

    Output and error files with no matching input are held in the state store until it arrives.
    """
    objects = read_table_stream(spark, LAKE_FILES, source, files_per_batch)
    notifications = objects.select(*NOTIFICATION_COLUMNS)
    deliveries = classify_deliveries(
        aggregate_deliveries(select_delivery_files(notifications))
    ).drop("input_bytes")
    table = BucketedTable(spark, target, deliveries.schema, ["feed", "stem"], buckets)
    num_batches = run_available_now(
        deliveries, target, lambda updates, _: table.upsert(updates)
    )
    return finish_job("track_deliveries", table.read(), batches=num_batches)
