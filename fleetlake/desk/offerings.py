"""Parse service offerings from landed API response pages."""

from pyspark.sql import DataFrame

from fleetlake.functions.columns import alias_columns
from fleetlake.functions.text import is_filled
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.sources.pages import (
    OFFERING_PAGES,
    extract_delivered_records,
    classify_pages,
    latest_delivery_first,
)

# Flattened column name -> source field name, preserving the source's spelling.
SOURCE_FIELDS = {
    "name": "name",
    "parent_service_classification": "busines_criticality",
    "parent": "parent",
    "portfolio_status": "used_for",
    "service_status": "operational_status",
    "owned_by": "owned_by",
    "delivery_manager": "managed_by",
    "support_group": "support_group",
    "cost_center": "cost_center",
}

# Flattened column name -> column name in the published offering table.
STORED_NAMES = {"parent_service_classification": "parent.service_classification"}


def flatten(classified_pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten delivered records to the offering schema, keeping duplicates and unnamed records."""
    schema = ", ".join(f"{field} string" for field in SOURCE_FIELDS.values())
    return extract_delivered_records(classified_pages, schema).select(
        *alias_columns(SOURCE_FIELDS), *passthrough_columns
    )


def get_latest_offerings(pages: DataFrame) -> DataFrame:
    """Return flattened offerings deduplicated by name, keeping the latest delivered record."""
    records = flatten(classify_pages(pages, OFFERING_PAGES), "page_id", "position")
    latest = top_n_per_key(
        records.where(is_filled("name")), ["name"], latest_delivery_first()
    )
    return latest.drop("page_id", "position")
