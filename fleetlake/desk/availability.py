"""Parse, validate and aggregate availability records (downtime per service offering and period).

Each raw row is one fetched version of a record. Timestamps are strings in Berlin local time, and
durations are encoded as timestamps offset from 1970-01-01 00:00:00.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    split_part,
    struct,
    substring_index,
    when,
)

from fleetlake.functions import text, times
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import with_columns_evaluated_once

# Earliest period start (Berlin time) included in the daily load.
INITIAL_LOAD_START = "2023-11-14 23:59:59"

# Maps flattened column names to their names in the published availability table.
OUTPUT_COLUMN_NAMES = {"start_utc": "start", "end_utc": "end", "period_type": "type"}

_PERCENT_PATTERN = r"^\d++(\.\d++)?\z"


def _parsed_fields() -> dict[str, Column]:
    percent = col("scheduled_availability")
    return {
        "start_time": times.dashed_time("start_time"),
        "end_time": times.dashed_time("end_time"),
        "absolute_downtime": times.epoch_seconds(
            times.dashed_time("absolute_downtime")
        ),
        "scheduled_downtime": times.epoch_seconds(
            times.dashed_time("scheduled_downtime")
        ),
        "scheduled_availability": when(
            percent.rlike(_PERCENT_PATTERN), percent.cast("double")
        ),
    }


def validate(availability: DataFrame) -> DataFrame:
    """Add a typed ``parsed`` struct and a ``reason`` naming the first invalid field, or null."""
    fields = _parsed_fields()
    parsed = struct(*[value.alias(name) for name, value in fields.items()])
    errors = [when(col("parsed")[name].isNull(), f"bad_{name}") for name in fields]
    return with_columns_evaluated_once(availability, parsed=parsed).withColumn(
        "reason", coalesce(*errors)
    )


def get_malformed_rows(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their raw values and rejection ``reason``."""
    return validated.where(col("reason").isNotNull()).drop("parsed")


def summarize_malformed_versions(availability: DataFrame) -> DataFrame:
    """Return one row per malformed version, with its first invalid value and occurrence count."""
    invalid_values = [
        when(col("reason") == f"bad_{name}", col(name)) for name in _parsed_fields()
    ]
    return (
        get_malformed_rows(validate(availability))
        .groupBy(
            "sys_id",
            "sys_mod_count",
            "reason",
            coalesce(*invalid_values).alias("raw_value"),
        )
        .agg(count("*").alias("copies"))
    )


def in_daily_load(run_date: date) -> Column:
    """Return a predicate matching validated daily records updated yesterday or today.

    Rows with a null update time count as updated, because the source query requests only changes.
    """
    start_time = col("parsed.start_time")
    return (
        (
            col("sys_updated_on").isNull()
            | times.is_yesterday_or_today("sys_updated_on", run_date)
        )
        & text.equals_ignore_case("period_type", "daily")
        & (start_time >= lit(INITIAL_LOAD_START).cast("timestamp_ntz"))
        & (start_time < times.midnight(run_date + timedelta(days=1)))
    )


def offering_name() -> Column:
    """Extract the offering from a display name formatted as ``offering | commitment``."""
    return text.strip_end(substring_index("display_name", "|", 1))


def flatten(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten valid rows from ``validate`` into the availability table, with UTC time strings."""
    commitment = split_part("display_name", lit("|"), lit(2))
    return validated.where(col("reason").isNull()).select(
        *passthrough_columns,
        times.format_dotted_time(times.berlin_to_utc("parsed.start_time")).alias(
            "start_utc"
        ),
        times.format_dotted_time(times.berlin_to_utc("parsed.end_time")).alias(
            "end_utc"
        ),
        text.capitalize("period_type").alias("period_type"),
        offering_name().alias("service_offering"),
        text.strip_start(commitment).alias("service_commitment"),
        col("parsed.absolute_downtime").alias("allowed_downtime"),
        "parsed.scheduled_downtime",
        "parsed.scheduled_availability",
    )


def get_daily_records(availability: DataFrame) -> DataFrame:
    """Return each record's latest version with typed values, if that version is daily and valid."""
    is_valid_daily = col("reason").isNull() & text.equals_ignore_case(
        "period_type", "daily"
    )
    versions = validate(availability).select(
        "sys_id",
        "sys_mod_count",
        is_valid_daily.alias("usable"),
        offering_name().alias("service_offering"),
        "parsed.*",
    )
    return (
        top_n_per_key(versions, ["sys_id"], [desc("sys_mod_count")])
        .where("usable")
        .drop("usable")
    )


def build_monthly_report(availability: DataFrame, offerings: DataFrame) -> DataFrame:
    """Aggregate availability and downtime by parent service and month (Berlin time).

    Records are pre-aggregated by offering and month before the join with the offerings table.
    """
    downtime = col("absolute_downtime")
    availability_pct = col("scheduled_availability")
    offering_stats = (
        get_daily_records(availability)
        .groupBy(
            col("service_offering").alias("name"),
            times.month_start("start_time").alias("report_month"),
        )
        .agg(
            count("*").alias("days"),
            count_if(downtime > 0).alias("days_down"),
            F.sum(downtime).alias("seconds"),
            F.sum(availability_pct).alias("percents"),
            F.min(availability_pct).alias("worst"),
        )
    )
    return (
        lookup_join(offering_stats, offerings.select("name", "parent"), ["name"])
        .groupBy("parent", "report_month")
        .agg(
            F.sum("days").alias("records"),
            count("name").alias("offerings"),
            F.sum("days_down").alias("records_down"),
            F.sum("seconds").alias("down_seconds"),
            (F.sum("percents") / F.sum("days")).alias("mean_availability"),
            F.min("worst").alias("worst_availability"),
        )
    )
