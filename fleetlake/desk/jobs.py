"""Service-desk jobs that read from and write to storage locations.

Each load validates its entire input before overwriting the target. Invalid rows are written to
``<target>_quarantine``; in strict mode they fail the run instead, leaving the existing table
unchanged. Missing strings stay null unless a consumer needs a ``null_text`` placeholder such as
``None``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    when,
)

from fleetlake.desk import availability, offerings, outages
from fleetlake.desk.landing import PAGED_AVAILABILITY, PAGED_OUTAGES
from fleetlake.desk.loading import read_all_pages, replace_table
from fleetlake.errors import RejectedRowsError, SourceError
from fleetlake.functions.columns import alias_columns, total
from fleetlake.functions.text import joined_line
from fleetlake.functions.times import midnight, is_yesterday_or_today
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.metrics import JobResult, finish_job, compute_metrics
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.sinks.buckets import NUM_BUCKETS, BucketedTable
from fleetlake.sinks.tables import (
    CSV,
    JSON_LINES,
    publish,
    get_quarantine_path,
    write_files,
)
from fleetlake.sources import pages
from fleetlake.sources.tables import API_PAGES, OUTAGES

CSV_COLUMNS = (
    "outage_number",
    "cmdb_ci",
    "outage_type",
    "begin_time",
    "end_time",
    "short_description",
    "u_affected_services",
)


def alerts_path(target: str) -> str:
    return f"{target.rstrip('/')}_alerts"


def load_outages(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    null_text: str | None = None,
) -> JobResult:
    """Overwrite the outage table with all valid versions in the page files under ``source``."""
    raw = PAGED_OUTAGES.rows_of(pages.read_page_files(spark, source))
    is_dropped = col("reason").eqNullSafe(outages.EMPTY_EXPORT_REASON)
    validated, counts = read_all_pages(
        outages.check(raw),
        needed=~is_dropped,
        rows_dropped=is_dropped,
        rows_quarantined=outages.should_quarantine(),
    )
    if strict and counts["rows_quarantined"]:
        raise RejectedRowsError(
            f"{counts['rows_quarantined']} outage rows cannot be loaded"
        )
    rejected = outages.to_quarantine_rows(validated.where(outages.should_quarantine()))
    flattened = outages.flatten(validated)
    published, rows_written = replace_table(
        flattened, outages.STORED_NAMES, rejected, target, null_text
    )
    return finish_job("load_outages", published, **counts, rows_written=rows_written)


def load_availability(
    spark: SparkSession,
    run_date: date,
    source: str,
    target: str,
    strict: bool = False,
    null_text: str | None = None,
) -> JobResult:
    """Overwrite the availability table with the daily records updated yesterday or today.

    Every input row is counted as quarantined, out of scope or written. If the page files under
    ``source`` cannot be read, an alert is appended to ``<target>_alerts``.
    """
    is_malformed = col("reason").isNotNull()
    in_scope = availability.in_daily_load(run_date)
    with _alert_on_failure(spark, "load_availability", source, alerts_path(target)):
        raw = PAGED_AVAILABILITY.rows_of(pages.read_page_files(spark, source))
        validated, counts = read_all_pages(
            availability.validate(raw),
            needed=is_malformed | in_scope,
            rows_quarantined=is_malformed,
            rows_out_of_scope=~is_malformed & ~in_scope.eqNullSafe(True),
        )
    if strict and counts["rows_quarantined"]:
        raise RejectedRowsError(
            f"{counts['rows_quarantined']} availability rows are malformed"
        )
    flattened = availability.flatten(validated)
    malformed = availability.get_malformed_rows(validated)
    published, rows_written = replace_table(
        flattened, availability.OUTPUT_COLUMN_NAMES, malformed, target, null_text
    )
    return finish_job(
        "load_availability", published, **counts, rows_written=rows_written
    )


def load_offerings(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    null_text: str | None = None,
) -> JobResult:
    """Overwrite the offering table with the records in the page table at ``source``.

    If a fetch ended in an error or a malformed page, all of its pages are quarantined.
    """
    classified_pages = pages.classify_pages(
        API_PAGES.read(spark, source), pages.OFFERING_PAGES
    )
    counts = compute_metrics(
        classified_pages,
        pages_read=count("*"),
        rows_read=total(array_size("elements")),
        pages_quarantined=count_if(col("fetch_outcome") == "failed"),
    )
    if strict and counts["pages_quarantined"]:
        raise SourceError(
            f"{counts['pages_quarantined']} offering pages belong to failed fetches"
        )
    flattened = offerings.flatten(classified_pages)
    failed_pages = pages.failed_fetch_pages(classified_pages)
    published, rows_written = replace_table(
        flattened, offerings.STORED_NAMES, failed_pages, target, null_text
    )
    return finish_job("load_offerings", published, **counts, rows_written=rows_written)


@contextmanager
def _alert_on_failure(
    spark: SparkSession, job: str, source: str, alerts: str
) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        alert = {
            "raised_at": current_timestamp(),
            "job": lit(job),
            "source": lit(source),
            "message": lit(str(error)),
        }
        alert_df = spark.range(1, numPartitions=1).select(alias_columns(alert))
        write_files(alert_df, alerts, file_format=JSON_LINES)
        raise


def store_outages(
    spark: SparkSession,
    run_date: date,
    source: str,
    table: str,
    buckets: int = NUM_BUCKETS,
) -> JobResult:
    """Initialize the current outages table from raw rows that precede the run date's delta."""
    is_before_delta = col("sys_updated_on") < midnight(run_date - timedelta(days=1))
    latest = _get_latest_valid_versions(
        outages.check(OUTAGES.read(spark, source).where(is_before_delta))
    )
    target_table = BucketedTable(
        spark, table, latest.schema, ["outage_number"], buckets
    )
    rows_written = target_table.overwrite(latest)
    return finish_job("store_outages", target_table.read(), rows_written=rows_written)


def merge_outage_delta(
    spark: SparkSession, run_date: date, source: str, table: str
) -> JobResult:
    """Upsert the raw rows updated yesterday or today into the current outages table.

    A stored row is only replaced by a newer version, so replayed or late-arriving deltas are safe.
    Only buckets with changes are rewritten. Returns the full table with each row's
    ``merge_action``.
    """
    merge_key = ["outage_number"]
    raw = OUTAGES.read(spark, source).where(
        is_yesterday_or_today("sys_updated_on", run_date)
    )
    validated = materialize(outages.check(raw))
    rejected = outages.to_quarantine_rows(validated.where(outages.should_quarantine()))
    quarantine_result = publish(
        rejected, f"{get_quarantine_path(table)}/run_date={run_date}"
    )

    delta = _get_latest_valid_versions(validated)
    target_table = BucketedTable(spark, table, delta.schema, merge_key)
    stored_versions = target_table.read().select(
        *merge_key, col("sys_mod_count").alias("stored_version")
    )
    merge_action = when(col("stored_version").isNull(), "inserted").when(
        col("sys_mod_count") > col("stored_version"), "updated"
    )
    classified_delta = lookup_join(delta, stored_versions, merge_key).withColumn(
        "merge_action", merge_action
    )
    changes, counts = materialize_with_metrics(
        classified_delta.where(col("merge_action").isNotNull()),
        inserted=count_if(col("merge_action") == "inserted"),
        updated=count_if(col("merge_action") == "updated"),
    )
    target_table.upsert(changes.select(delta.columns))
    merged = target_table.read().join(
        changes.select(*merge_key, "merge_action"), merge_key, "left"
    )
    result = merged.fillna({"merge_action": "unchanged"})
    return finish_job(
        "merge_outage_delta",
        result,
        **counts,
        rows_quarantined=quarantine_result.rows_written,
    )


def _get_latest_valid_versions(validated: DataFrame) -> DataFrame:
    versions = outages.flatten(validated, "sys_mod_count")
    return top_n_per_key(versions, ["outage_number"], [desc("sys_mod_count")])


def quarantine_outages(spark: SparkSession, source: str, target: str) -> JobResult:
    """Write all raw rows excluded from the outage load, and summarize them by version."""
    excluded = outages.check(OUTAGES.read(spark, source)).where(
        col("reason").isNotNull()
    )
    write_result = publish(outages.to_quarantine_rows(excluded), target)
    versions = (
        write_result.read()
        .withColumnRenamed("u_custom_export_fields", "raw_export")
        .groupBy(*outages.VERSION_KEY, "reason", "raw_export")
        .agg(count("*").alias("copies"))
        .select(*outages.VERSION_KEY, "reason", "copies", "raw_export")
    )
    return finish_job(
        "quarantine_outages", versions, rows_written=write_result.rows_written
    )


def export_outages_csv(spark: SparkSession, source: str, target: str) -> JobResult:
    """Export the raw outage rows as CSV, and read them back with their unquoted ``plain_line``."""
    write_result = publish(
        OUTAGES.read(spark, source).select(*CSV_COLUMNS), target, file_format=CSV
    )
    exported = (
        write_result.read()
        .fillna("")
        .withColumn("plain_line", joined_line(*CSV_COLUMNS))
    )
    return finish_job(
        "export_outages_csv", exported, rows_written=write_result.rows_written
    )
