"""Validate, flatten, filter and mask outage rows.

Each raw row is one fetched version of an outage. Timestamps are strings in Berlin local time, with
``''`` for values that are not set yet, and some fields are nested in a JSON string.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    json_object_keys,
    lit,
    size,
    split,
    transform,
    when,
)

from fleetlake.functions import text
from fleetlake.functions.columns import ColumnOrName, alias_columns
from fleetlake.functions.json_text import keep_number_text, parse_strict
from fleetlake.functions.times import (
    berlin_to_utc,
    format_dotted_time,
    dotted_time,
    is_yesterday_or_today,
)
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import with_columns_evaluated_once

VERSION_KEY = ("outage_number", "sys_mod_count")

EMPTY_EXPORT_REASON = "empty_object"
"""Reason code for rows that the source marks to be skipped; these are not data quality errors."""

# Flattened column name -> key in the export JSON. The dots are literal, not nested paths.
_EXPORT_KEYS = {
    "task_cmdb_ci": "task_number.cmdb_ci",
    "task_short_description": "task_number.short_description",
    "task_workstation": "task_number.ref_incident.u_workstation",
}

# Flattened column name -> column name in the published outage table.
STORED_NAMES = {
    "outage_number": "number",
    "outage_type": "type",
    "begin_utc": "begin",
    "end_utc": "end",
    **_EXPORT_KEYS,
}


def utc_time(berlin_time: ColumnOrName) -> Column:
    return berlin_to_utc(dotted_time(berlin_time))


def export_fields() -> Column:
    """Parse the export JSON into a struct of strings, or null if it is not a valid JSON object."""
    fields = ", ".join(
        f"`{key}` string" for key in [*_EXPORT_KEYS.values(), "duration_seconds"]
    )
    return parse_strict(keep_number_text("u_custom_export_fields"), f"struct<{fields}>")


def task_description() -> Column:
    return export_fields()[_EXPORT_KEYS["task_short_description"]]


def workstation() -> Column:
    return export_fields()[_EXPORT_KEYS["task_workstation"]]


def duration() -> Column:
    """Return the duration in seconds. Requires the ``export`` column added by ``check``."""
    return text.whole_number("export.duration_seconds")


def is_planned() -> Column:
    return text.equals_ignore_case("outage_type", "planned").eqNullSafe(True)


def affects_services() -> Column:
    return text.is_filled("u_affected_services")


def affected_services() -> Column:
    """Split the ``|``-delimited service list into distinct, trimmed names; null stays null."""
    names = transform(split("u_affected_services", r"\|"), text.strip)
    return array_distinct(array_remove(names, ""))


def get_latest_versions(
    outages: DataFrame, *columns: str, **derived_columns: ColumnOrName
) -> DataFrame:
    """Return the latest version per ``outage_number`` with the selected and derived columns."""
    projected = outages.select(*VERSION_KEY, *columns, *alias_columns(derived_columns))
    return top_n_per_key(projected, ["outage_number"], [desc("sys_mod_count")])


def check(outages: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failed check, or null) and the parsed columns ``flatten`` needs."""
    parsed = with_columns_evaluated_once(
        outages,
        export=export_fields(),
        begin_utc=_utc_text("begin_time"),
        end_utc=_utc_text("end_time"),
    )
    reason = coalesce(
        when(col("export").isNull(), "not_object"),
        _missing_key_reason(),
        when(duration().isNull(), "bad_duration"),
        when(col("begin_utc").isNull(), "bad_begin"),
        when(col("end_utc").isNull(), "bad_end"),
    )
    return with_columns_evaluated_once(parsed, reason=reason)


def _missing_key_reason() -> Column:
    """Return a reason code if the export JSON is empty or lacks a required key.

    Required keys may have null values. The JSON is only parsed again when a value is null.
    """

    def validate_keys(keys: Column) -> Column:
        missing_keys = array_except(lit(list(_EXPORT_KEYS.values())), keys)
        return when(size(keys) == 0, EMPTY_EXPORT_REASON).when(
            size(missing_keys) > 0, "missing_key"
        )

    any_null = concat(*[col("export")[key] for key in _EXPORT_KEYS.values()]).isNull()
    return when(any_null, validate_keys(json_object_keys("u_custom_export_fields")))


def _utc_text(column_name: str) -> Column:
    return when(col(column_name) == "", "").otherwise(
        format_dotted_time(utc_time(column_name))
    )


def should_quarantine() -> Column:
    """Return whether a row from ``check`` should be quarantined."""
    return col("reason") != EMPTY_EXPORT_REASON


def flatten(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the valid rows from ``check`` to the outage schema, with UTC timestamp strings."""
    return validated.where(col("reason").isNull()).select(
        "outage_number",
        "cmdb_ci",
        "outage_type",
        "begin_utc",
        "end_utc",
        "task_number",
        *[col("export")[key].alias(name) for name, key in _EXPORT_KEYS.items()],
        duration().alias("duration"),
        "u_affected_services",
        *passthrough_columns,
    )


def to_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Convert rows from ``check`` to the quarantine schema: the raw columns plus ``reason``."""
    return validated.drop("export", "begin_utc", "end_utc")


def get_load_scope(
    outages: DataFrame, offerings: DataFrame, run_date: date
) -> DataFrame:
    """Return the outages in the full load, with their inclusion reasons and a daily delta flag."""
    latest = get_latest_versions(
        outages,
        "cmdb_ci",
        by_planned=is_planned(),
        by_affected=affects_services(),
        in_delta=is_yesterday_or_today("sys_updated_on", run_date),
    )
    offering_lookup = offerings.select(
        col("name").alias("cmdb_ci"), lit(True).alias("by_offering")
    )
    return (
        lookup_join(latest, offering_lookup, ["cmdb_ci"])
        .fillna({"by_offering": False})
        .where("by_offering OR by_planned OR by_affected")
        .select("outage_number", "by_offering", "by_planned", "by_affected", "in_delta")
    )


def mask_secrets(outages: DataFrame) -> DataFrame:
    """Mask sensitive values in each row's description and task number so they can be shared."""
    return outages.select(
        *VERSION_KEY,
        text.mask_parameters("short_description").alias("masked_description"),
        text.mask_identifier("task_number").alias("masked_task"),
    )
