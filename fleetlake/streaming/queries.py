"""Queries that backfill the streaming jobs from a directory of raw tables.

Each query replays a whole table as a file stream over several micro-batches and returns the
resulting target table.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.desk.landing import PAGED_OUTAGES
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.sinks.pages import PAGE_ROWS
from fleetlake.sources.tables import AVAILABILITY, ISSUES, LAKE_FILES, OUTAGES, QUOTES
from fleetlake.streaming import desk, files, prices, tracker
from fleetlake.streaming.replay import backfill, compute_batch_size
from fleetlake.streaming.running import FILES_PER_BATCH

NUM_BATCHES = 3


def stream_best_offer(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Return the best quote per offer, computed from a stream of price files."""
    return backfill(spark, prices.track_best_offers, QUOTES, data_dir, batches)


def stream_quote_windows(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Return quote counts per competitor and hourly event-time window, including late data."""
    columns = prices.MONITORED_COLUMNS
    return backfill(
        spark, prices.monitor_quote_hours, QUOTES, data_dir, batches, columns
    )


def stream_outage_ingest(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Build the outage table from a stream of pages, appending each version exactly once."""
    scratch_dir = create_scratch_dir(spark, "stream")
    outages = OUTAGES.load(spark, data_dir)
    page_size = compute_batch_size(outages.count(), batches, PAGE_ROWS)
    num_pages = PAGED_OUTAGES.land(outages, f"{scratch_dir}/pages", page_size)
    files_per_batch = compute_batch_size(num_pages, batches, FILES_PER_BATCH)
    return desk.append_outages(
        spark, f"{scratch_dir}/pages", f"{scratch_dir}/table", files_per_batch
    ).rows


def stream_availability_upsert(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Build the full availability history by upserting a stream of recalculated records."""
    return backfill(spark, desk.upsert_availability, AVAILABILITY, data_dir, batches)


def stream_outage_bursts(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Detect flapping services: bursts of outages that start within an hour of each other."""
    columns = desk.BURST_COLUMNS
    return backfill(
        spark, desk.detect_outage_bursts, OUTAGES, data_dir, batches, columns
    )


def stream_file_matching(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Derive each delivery's state from unordered input, output and error notifications."""
    columns = files.NOTIFICATION_COLUMNS
    return backfill(
        spark, files.track_deliveries, LAKE_FILES, data_dir, batches, columns
    )


def stream_status_history(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Build the status history from a stream of issue snapshots."""
    return backfill(spark, tracker.track_status_history, ISSUES, data_dir, batches)
