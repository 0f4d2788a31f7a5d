"""Entry points that run the file jobs and reports against a directory of raw tables.

Output is written to a new scratch directory; call the jobs directly to choose output locations.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.files import deliveries, dev_sample, dispatch, inventory
from fleetlake.files.relayout import relayout_by_date
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.sources.tables import DEFAULT_RUN_DATE, LAKE_FILES


def file_backlog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 20 unprocessed input files per feed with their reprocessing events."""
    output = create_scratch_dir(spark, "backlog")
    return dispatch.emit_backlog_events(
        spark, LAKE_FILES.location(data_dir), output
    ).rows


def file_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch every feed's full backlog in batches of ten and return the ledger."""
    output = create_scratch_dir(spark, "backlog")
    return dispatch.drain_backlog(spark, LAKE_FILES.location(data_dir), output).rows


def file_backlog_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unprocessed files and their flat events for feeds that use legacy file naming."""
    output = f"{create_scratch_dir(spark, 'backlog')}/events"
    return dispatch.emit_legacy_events(
        spark, LAKE_FILES.location(data_dir), output
    ).rows


def file_date_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves that partition processed files by the date in their file name."""
    source = LAKE_FILES.location(data_dir)
    scratch_dir = create_scratch_dir(spark, "relayout")
    result = relayout_by_date(
        spark, source, f"{scratch_dir}/listing", scratch_dir, bucket="processed"
    )
    return result.rows.where("outcome = 'move'").drop("outcome")


def file_date_relayout_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbound file's outcome when partitioning by its file name date plus one day."""
    scratch_dir = create_scratch_dir(spark, "relayout")
    result = relayout_by_date(
        spark,
        source=LAKE_FILES.location(data_dir),
        target=f"{scratch_dir}/listing",
        reports=scratch_dir,
        bucket="inbound",
        date_pattern=r"\d{4}_\d{2}_\d{2}",
        date_format="yyyy_MM_dd",
        day_shift=1,
        skip_prefix=deliveries.ERROR_PREFIX,
    )
    return result.rows.select("source_key", "outcome", "target_key")


def price_dev_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dev price file listing after resampling the last two days from production."""
    listing = LAKE_FILES.location(data_dir)
    output = create_scratch_dir(spark, "dev-sample")
    return dev_sample.refresh_dev_sample(spark, run_date, listing, output).rows


def file_name_search(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "inbound",
    name_part: str = "_list_",
    modified_from: date = date(2023, 11, 1),
) -> DataFrame:
    """Find files by name substring; add row numbers and running bytes in name order."""
    listing = LAKE_FILES.load(spark, data_dir)
    return inventory.search_file_names(listing, bucket, name_part, modified_from)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's inputs, resent and unprocessed deliveries, and processing delay."""
    return deliveries.summarize_feeds(LAKE_FILES.load(spark, data_dir))


def lake_storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object, byte and small-file counts for every folder in the object store."""
    return inventory.summarize_storage_by_folder(LAKE_FILES.load(spark, data_dir))


def lake_partition_gaps(
    spark: SparkSession, data_dir: str, bucket: str = "lake"
) -> DataFrame:
    """Find ranges of missing date partitions in each dataset."""
    return inventory.find_partition_gaps(LAKE_FILES.load(spark, data_dir), bucket)
