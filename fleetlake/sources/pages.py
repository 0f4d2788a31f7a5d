"""Parsing of paginated API responses, landed as table rows or as files.

A page is a JSON object with an array of records under one key. Its kind is ``error`` if it has the
source's error key, ``data`` if the array is non-empty, ``empty`` if the array is missing or empty,
and ``broken`` otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    desc,
    json_object_keys,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from fleetlake.functions.columns import let
from fleetlake.functions.json_text import (
    parse_element_struct,
    is_json_array,
    keep_number_text,
    last_value,
    parse_array_elements,
    parse_strict,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import with_columns_evaluated_once
from fleetlake.plans.scratch import materialize


@dataclass(frozen=True)
class Endpoint:
    name: str
    list_key: str
    error_key: str = "error"
    error_fails: bool = True
    """Whether an error page invalidates earlier records, rather than just ending the fetch."""


SPRINT_PAGES = Endpoint("sprints", "values", "errorMessages", error_fails=False)
OFFERING_PAGES = Endpoint("offerings", "result")
CATALOG_PAGES = Endpoint("catalog", "TableList")
ENDPOINTS = (SPRINT_PAGES, OFFERING_PAGES, CATALOG_PAGES)

FAILED_PAGE_KINDS = ("error", "broken")


def latest_delivery_first() -> list[Column]:
    """Return the sort order that puts the most recently delivered record first."""
    return [desc("page_id"), desc("position")]


def audit_pages(pages: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Return the kind, fetch outcome and record counts for each page of the given endpoints."""
    record_count = (
        when(col("page_kind") == "data", size("elements")).otherwise(0).cast("bigint")
    )
    pages_with_counts = (
        _parse_pages(pages, endpoints)
        .withColumn("listed", record_count)
        .drop("body", "elements")
    )
    return _with_fetch_outcome(pages_with_counts, endpoints).select(
        "page_id",
        "endpoint",
        "fetch_id",
        "page_kind",
        "listed",
        "fetch_outcome",
        when(col("delivers"), col("listed")).otherwise(0).alias("delivered"),
    )


def classify_pages(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Filter to the endpoint's pages and classify them.

    Adds ``elements``, ``page_kind``, ``fetch_outcome`` and ``delivers``.
    """
    return _with_fetch_outcome(_parse_pages(pages, [endpoint]), [endpoint])


def extract_delivered_records(classified_pages: DataFrame, fields: str) -> DataFrame:
    """Return one row per delivered record, with ``page_id``, ``position`` and ``board_id``."""
    elements = classified_pages.where("delivers").select(
        "page_id", "board_id", posexplode("elements").alias("position", "element")
    )
    records = with_columns_evaluated_once(
        elements, record=parse_element_struct(col("element"), fields)
    )
    return records.where(col("record").isNotNull()).select(
        "page_id", "position", "board_id", "record.*"
    )


def failed_fetch_pages(classified_pages: DataFrame) -> DataFrame:
    """Return all raw pages from failed fetches, with their ``page_kind``."""
    return classified_pages.where(col("fetch_outcome") == "failed").select(
        "page_id", "fetch_id", "endpoint", "board_id", "body", "page_kind"
    )


def _endpoint_attribute(endpoints: Sequence[Endpoint], name: str) -> Column:
    """Look up the named attribute for each row's endpoint."""
    cases = [
        when(col("endpoint") == endpoint.name, getattr(endpoint, name))
        for endpoint in endpoints
    ]
    return coalesce(*cases)


def _parse_pages(pages: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Parse the endpoints' pages, adding ``page_kind`` and ``elements`` (null without an array)."""
    list_key = _endpoint_attribute(endpoints, "list_key")
    error_key = _endpoint_attribute(endpoints, "error_key")
    members = col("members")
    body = keep_number_text("body")
    endpoint_pages = pages.where(
        col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )
    parsed = with_columns_evaluated_once(
        endpoint_pages, members=parse_strict(body, "map<string, string>")
    )

    def parse_elements(value: Column) -> Column:
        return when(is_json_array("body", list_key, value), parse_array_elements(value))

    with_elements = with_columns_evaluated_once(
        parsed, elements=let(last_value(members, list_key), parse_elements)
    )
    kind = _page_kind(map_keys(members), col("elements"), list_key, error_key)
    return with_elements.withColumn("page_kind", kind).drop("members")


def _page_kind(
    keys: Column, records: Column, list_key: Column | str, error_key: Column | str
) -> Column:
    """Classify a page as ``error``, ``data``, ``empty`` or ``broken``.

    ``keys`` is null if the page is not a JSON object; ``records`` is null if it has no record array.
    """
    return (
        when(array_contains(keys, error_key), "error")
        .when(array_size(records) > 0, "data")
        .when(records.isNotNull() | ~array_contains(keys, list_key), "empty")
        .otherwise("broken")
    )


def _with_fetch_outcome(
    parsed_pages: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Add the ``fetch_outcome`` and ``delivers`` columns.

    A fetch ends at its first non-data page, whose kind determines the outcome. The parsed pages
    are materialized so that finding that page does not parse the JSON again.
    """
    pages = materialize(parsed_pages)
    fetch_key = ["endpoint", "fetch_id"]
    end_pages = (
        pages.where(col("page_kind") != "data")
        .groupBy(*fetch_key)
        .agg(F.min(struct("page_id", "page_kind")).alias("fetch_end"))
    )
    end_page = col("fetch_end")
    outcome = (
        when(end_page["page_kind"] == "broken", "failed")
        .when(
            (end_page["page_kind"] == "error")
            & _endpoint_attribute(endpoints, "error_fails"),
            "failed",
        )
        .when(end_page["page_kind"] == "error", "stopped")
        .otherwise("complete")
    )
    is_delivered = (outcome != "failed") & (
        end_page.isNull() | (col("page_id") < end_page["page_id"])
    )
    return (
        lookup_join(pages, end_pages, fetch_key)
        .withColumns({"fetch_outcome": outcome, "delivers": is_delivered})
        .drop("fetch_end")
    )


def read_page_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each landed page file as one row, for use with ``parse_page_files``."""
    return spark.read.text(location, wholetext=True)


def parse_page_files(files: DataFrame, endpoint: Endpoint, fields: str) -> DataFrame:
    """Return one row per ``record``, with ``page_file``, ``page_kind`` and ``position``.

    A page without records produces one row with a null record, so errors can be detected in the
    same pass. A page whose records do not match the ``fields`` schema is classified as ``broken``.
    """
    body = col("value")
    document = parse_strict(
        body, f"struct<`{endpoint.list_key}` array<struct<{fields}>>>"
    )
    pages = with_columns_evaluated_once(
        files.select(body, col("_metadata.file_path").alias("page_file")),
        document=document,
    )
    records = col("document")[endpoint.list_key]
    kind = let(
        when(col("document").isNotNull(), json_object_keys(body)),
        lambda keys: _page_kind(keys, records, endpoint.list_key, endpoint.error_key),
    )
    exploded_records = posexplode_outer(when(col("page_kind") == "data", records))
    return (
        with_columns_evaluated_once(pages, page_kind=kind)
        .select("page_file", "page_kind", exploded_records.alias("position", "record"))
        .fillna({"position": 0})
    )
