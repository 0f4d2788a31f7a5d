"""Downtime reports: episodes per service, impact on other services, and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    nullif,
)

from fleetlake.desk.availability import get_daily_records
from fleetlake.desk.outages import affected_services, get_latest_versions, utc_time
from fleetlake.functions.columns import total
from fleetlake.functions.text import is_filled
from fleetlake.functions.times import berlin_to_utc, seconds_between
from fleetlake.operators.intervals import merge_intervals, with_covered_seconds


def merge_outage_episodes(outages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent outages per service, and add the uptime before each episode."""
    intervals = get_latest_versions(
        outages,
        "cmdb_ci",
        begin=utc_time("begin_time"),
        end=utc_time("end_time"),
        members=lit(1),
    ).where(is_filled("cmdb_ci") & (col("end") >= col("begin")))
    return merge_intervals(intervals, ["cmdb_ci"]).select(
        "cmdb_ci",
        col("begin").alias("episode_begin"),
        col("end").alias("episode_end"),
        col("members").alias("outage_count"),
        seconds_between("begin", "end").alias("down_seconds"),
        seconds_between("previous_end", "begin").alias("up_seconds_before"),
    )


def summarize_impact(outages: DataFrame, offerings: DataFrame) -> DataFrame:
    """Return the outage count, cause count, downtime, criticality and owner per affected service."""
    duration_seconds = seconds_between(utc_time("begin_time"), utc_time("end_time"))
    latest = get_latest_versions(
        outages, "cmdb_ci", services=affected_services(), seconds=duration_seconds
    )
    service_stats = (
        latest.withColumn("service_name", explode("services"))
        .groupBy("service_name")
        .agg(
            count("*").alias("outage_count"),
            count_distinct(nullif("cmdb_ci", lit(""))).alias("causes"),
            total(greatest("seconds", lit(0))).alias("down_seconds"),
        )
    )
    service_metadata = offerings.select(
        col("name").alias("service_name"),
        col("parent_service_classification").alias("criticality"),
        "owned_by",
    )
    return service_stats.join(service_metadata, "service_name", "left")


def find_downtime_mismatches(availability: DataFrame, outages: DataFrame) -> DataFrame:
    """Return daily records whose reported downtime differs from their overlap with outages."""
    periods = get_daily_records(availability).select(
        "sys_id",
        "service_offering",
        berlin_to_utc("start_time").alias("begin"),
        berlin_to_utc("end_time").alias("end"),
        col("absolute_downtime").alias("reported_seconds"),
    )
    episodes = merge_outage_episodes(outages).withColumnsRenamed(
        {"cmdb_ci": "service_offering", "episode_begin": "begin", "episode_end": "end"}
    )
    return (
        with_covered_seconds(periods, episodes, ["service_offering"])
        .where(col("reported_seconds") != col("covered_seconds"))
        .withColumnsRenamed(
            {
                "begin": "period_start",
                "end": "period_end",
                "covered_seconds": "outage_seconds",
            }
        )
    )
