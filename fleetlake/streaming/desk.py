"""Service-desk streaming jobs. Late data is always accepted, so there are no watermarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    sha2,
    struct,
    to_json,
    when,
    window,
)
from pyspark.sql.types import StructType

from fleetlake.desk import availability, outages
from fleetlake.desk.landing import PAGE_COLUMNS, PAGED_OUTAGES
from fleetlake.functions.text import is_filled
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.changes import anti_join_on_keys
from fleetlake.operators.intervals import merge_intervals
from fleetlake.plans.evaluation import cached
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.sinks.buckets import NUM_BUCKETS, BucketedTable
from fleetlake.sinks.tables import get_quarantine_path
from fleetlake.sources.tables import AVAILABILITY, OUTAGES
from fleetlake.streaming.batch_tables import append_batch, read_appended
from fleetlake.streaming.running import (
    FILES_PER_BATCH,
    read_page_stream,
    read_table_stream,
    run_available_now,
    deduplicate_stream,
)

# Outage columns required for burst detection.
BURST_COLUMNS = ("cmdb_ci", "outage_number", "begin_time")
_BURSTS_SCHEMA = "cmdb_ci string, first_begin timestamp_ntz, last_begin timestamp_ntz, event_count bigint"


def append_outages(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Append each outage version in the landed page files to the outage table, exactly once.

    Rows without a version number are deduplicated by content hash. Invalid rows, error pages and
    broken pages go to ``<target>_quarantine`` and never fail the stream.
    """
    kind = col("page_kind")
    raw_outages = (
        PAGED_OUTAGES.rows_of(read_page_stream(spark, source, files_per_batch))
        .where(kind != "empty")
        .withColumn(
            "faulty_page", when(kind != "data", concat_ws(" page ", kind, "page_file"))
        )
        .drop(*PAGE_COLUMNS)
    )
    has_null_key = col("outage_number").isNull() | col("sys_mod_count").isNull()
    content_hash = when(has_null_key, sha2(to_json(struct(*raw_outages.columns)), 256))
    deduplicated = deduplicate_stream(
        raw_outages.withColumn("content", content_hash), *outages.VERSION_KEY, "content"
    )
    validated = outages.check(deduplicated.drop("content"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(outages.flatten(batch_df, "sys_mod_count"), target, batch_id)
            rejected = outages.to_quarantine_rows(
                batch_df.where(outages.should_quarantine())
            )
            append_batch(rejected, get_quarantine_path(target), batch_id)

    num_batches = run_available_now(validated, target, write_batch)
    result = read_appended(
        spark, target, outages.flatten(validated, "sys_mod_count").schema
    )
    return finish_job("append_outages", result, batches=num_batches)


def upsert_availability(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Upsert the latest valid version of each availability record.

    Conflicts are resolved by version number, so the stream is stateless. Malformed rows go to
    ``<target>_quarantine`` and never overwrite existing records.
    """
    version_key = ("sys_id", "sys_mod_count")
    validated = availability.validate(
        read_table_stream(spark, AVAILABILITY, source, files_per_batch)
    )
    schema = availability.flatten(validated, *version_key).schema
    table = BucketedTable(spark, target, schema, ["sys_id"], buckets)

    def keep_latest_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return top_n_per_key(
            stored.unionByName(updates), ["sys_id"], [desc("sys_mod_count")]
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(availability.flatten(batch_df, *version_key), keep_latest_versions)
        append_batch(
            availability.get_malformed_rows(batch_df),
            get_quarantine_path(target),
            batch_id,
        )

    num_batches = run_available_now(validated, target, write_batch)
    return finish_job("upsert_availability", table.read(), batches=num_batches)


def detect_outage_bursts(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_gap_minutes: int = 60,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Detect bursts per service: consecutive outages starting at most ``max_gap_minutes`` apart.

    Outages are deduplicated, pre-aggregated into tumbling windows of that length and appended to
    ``<target>_slots``. This is safe because all outages in a window belong to the same burst. Each
    micro-batch then recomputes the bursts of the affected services from their windows, so a
    late-arriving outage can still merge two bursts.
    """
    outage_starts = (
        read_table_stream(spark, OUTAGES, source, files_per_batch)
        .select(*BURST_COLUMNS, outages.utc_time("begin_time").alias("began"))
        .drop("begin_time")
        .where(is_filled("cmdb_ci") & col("began").isNotNull())
    )

    def aggregate_by_window(events: DataFrame) -> DataFrame:
        return (
            events.groupBy("cmdb_ci", window("began", f"{max_gap_minutes} minutes"))
            .agg(
                F.min("began").alias("begin"),
                F.max("began").alias("end"),
                count("*").alias("members"),
            )
            .drop("window")
        )

    windows_path = f"{target.rstrip('/')}_slots"
    windows_schema = aggregate_by_window(outage_starts).schema
    table = BucketedTable(
        spark, target, StructType.fromDDL(_BURSTS_SCHEMA), ["cmdb_ci"], buckets
    )

    def recompute_bursts(stored: DataFrame, services: DataFrame) -> DataFrame:
        windows = read_appended(spark, windows_path, windows_schema).join(
            services, "cmdb_ci", "semi"
        )
        bursts = merge_intervals(windows, ["cmdb_ci"], max_gap_minutes * 60).where(
            "members > 1"
        )
        unchanged = anti_join_on_keys(stored, services, ["cmdb_ci"])
        return unchanged.union(bursts.select("cmdb_ci", "begin", "end", "members"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_windows = append_batch(
            aggregate_by_window(batch_df), windows_path, batch_id
        )
        table.merge(new_windows.read().select("cmdb_ci").distinct(), recompute_bursts)

    num_batches = run_available_now(
        deduplicate_stream(outage_starts, *outage_starts.columns), target, write_batch
    )
    return finish_job("detect_outage_bursts", table.read(), batches=num_batches)
