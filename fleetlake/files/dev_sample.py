"""Refresh the development environment with a sample of recent production files.

Like the relayout job, this maintains a listing and writes a plan for ``copy_planned_files``.
"""

import re
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from fleetlake.filesystem import join_path
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.plans.evaluation import run_concurrently
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.sinks.staging import is_published
from fleetlake.sinks.tables import publish, replace_partitions
from fleetlake.sources.day_folders import window_days
from fleetlake.sources.tables import LAKE_FILES


def refresh_dev_sample(
    spark: SparkSession,
    run_date: date,
    listing: str,
    output: str,
    days: int = 2,
    files_per_day: int = 2,
    dataset: str = "quotes",
    prod_bucket: str = "prices-prod",
    dev_bucket: str = "prices-dev",
) -> JobResult:
    """Replace the last ``days`` dev partitions with each day's first production files by key.

    The plan is written to ``output/removals`` and ``output/copies``. ``output/listing`` stores the
    dev listing, partitioned by day; the first run initializes it from ``listing``. Returns the
    dev listing with each object's ``origin``.
    """
    objects = LAKE_FILES.read(spark, listing).withColumn("day", _partition_day(dataset))

    def filter_by_bucket(bucket: str) -> DataFrame:
        bucket_objects = objects.where(col("bucket_name") == bucket)
        return bucket_objects.select("object_key", "size_bytes", "day")

    dev_listing_location = join_path(output, "listing")
    if not is_published(spark, dev_listing_location):
        publish(filter_by_bucket(dev_bucket), dev_listing_location, ["day"])
    dev_listing = spark.read.schema(filter_by_bucket(dev_bucket).schema).parquet(
        dev_listing_location
    )

    refreshed_days = [day.isoformat() for day in window_days(run_date, days)]
    is_refreshed = col("day").isin(refreshed_days)
    recent_prod_files = filter_by_bucket(prod_bucket).where(is_refreshed)
    sample = top_n_per_key(
        recent_prod_files, ["day"], ["object_key"], files_per_day
    ).withColumns({"source_key": col("object_key"), "target_key": col("object_key")})
    write_results = run_concurrently(
        spark,
        {
            "removed": partial(
                publish, dev_listing.where(is_refreshed), join_path(output, "removals")
            ),
            "copied": partial(publish, sample, join_path(output, "copies")),
        },
    )
    copies = write_results["copied"].read().select(dev_listing.columns)
    refreshed = replace_partitions(copies, dev_listing_location, "day", refreshed_days)
    origin = when(is_refreshed, "copied").otherwise("kept")
    return finish_job(
        "refresh_dev_sample",
        refreshed.read().select("object_key", "size_bytes", origin.alias("origin")),
        **{name: result.rows_written for name, result in write_results.items()},
    )


def _partition_day(dataset: str) -> Column:
    """Return ``yyyy-MM-dd`` for keys in the dataset's zero-padded partitions, else ``other``."""
    pattern = rf"(?s)^{re.escape(dataset)}/year=(\d{{4}})/month=(\d\d)/day=(\d\d)/.*"
    key = col("object_key")
    return when(key.rlike(pattern), regexp_replace(key, pattern, "$1-$2-$3")).otherwise(
        "other"
    )
