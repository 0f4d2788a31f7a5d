"""Raw data lake tables and their schemas. All timestamps are UTC."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.filesystem import join_path

DEFAULT_RUN_DATE = date(2025, 1, 8)
"""The date that queries treat as today when no run date is given."""


@dataclass(frozen=True)
class RawTable:
    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the Parquet files at ``location`` with this table's schema."""
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``, the directory containing all raw tables."""
        return self.read(spark, self.location(data_dir))


QUOTES = RawTable(
    "competitor_prices",
    """
    pickup_station string, return_station string, length_of_rent string, competitor string,
    broker string, protection string, shop_detail string, original_vehicle_category string,
    original_crs string, original_sample_vehicle string, mapped_scrs string, mapped_fmod string,
    mapped_crs string, tariff_type string, payment_type string, customer_no string,
    point_of_sales string, rate_level string, own_plan string, original_mileage string,
    mapped_mileage string, original_currency string, converted_currency string,
    pickup_date_time timestamp_ntz, return_date_time timestamp_ntz, shop_date_time timestamp_ntz,
    created_at timestamp_ntz, original_price double, converted_price double, folder_date date
    """,
)

BRANCHES = RawTable(
    "branches",
    """
    brnc_code int, brnc_name string, brnc_country_code_iso string, brnc_region_code int,
    brnc_region string, brnc_pool_code int, brnc_pool_name string, sys_deleted_flg int
    """,
)

VEHICLE_GROUPS = RawTable(
    "vehicle_groups", "vhgr_crs string, vhgr_type_code string, sys_deleted_flg int"
)

PRICE_MONITORING = RawTable(
    "price_monitoring",
    "list_name string, ycpr_country string, ycpr_lor int, ycpr_crs string",
)

BOARDS = RawTable(
    "boards",
    """
    board_id bigint, board_name string, is_kanban boolean, page_limit int,
    excluded_task_types array<string>, filter_id string,
    board_columns array<struct<name string, statuses array<struct<id string, self string>>>>
    """,
)

_ID_NAME_STRUCT = "struct<id string, name string>"

ISSUES = RawTable(
    "issues",
    f"""
    fetch_seq bigint, issue_id bigint, board_id bigint, issue_key string,
    issue_fields struct<
        summary string, customfield_10002 double, labels array<string>,
        components array<{_ID_NAME_STRUCT}>, issuetype {_ID_NAME_STRUCT}, flagged boolean, resolutiondate string,
        resolution {_ID_NAME_STRUCT}, status {_ID_NAME_STRUCT}, customfield_11115 struct<value string>,
        created string, updated string, project struct<key string>, customfield_10005 string,
        customfield_10006 string, priority {_ID_NAME_STRUCT}, fix_versions array<{_ID_NAME_STRUCT}>>,
    changelog struct<histories array<struct<
        created string, author struct<display_name string>,
        items array<struct<
            field string, from_string string, to_string string, from_value string,
            to_value string>>>>>
    """,
)

OUTAGES = RawTable(
    "outages",
    """
    outage_number string, sys_mod_count int, sys_updated_on timestamp_ntz, cmdb_ci string,
    outage_type string, begin_time string, end_time string, duration string, task_number string,
    short_description string, u_affected_services string, u_custom_export_fields string
    """,
)

SITE_OUTAGES = RawTable(
    "site_outages", OUTAGES.schema.replace("outage_number string", "outage_id bigint")
)

AVAILABILITY = RawTable(
    "availability",
    """
    sys_id string, sys_mod_count int, sys_updated_on timestamp_ntz, start_time string,
    end_time string, period_type string, display_name string, absolute_downtime string,
    scheduled_downtime string, scheduled_availability string,
    service_offering struct<link string, value string>,
    service_commitment struct<link string, value string>
    """,
)

API_PAGES = RawTable(
    "api_pages",
    "page_id bigint, fetch_id bigint, endpoint string, board_id bigint, body string",
)

LAKE_FILES = RawTable(
    "lake_files",
    """
    object_key string, bucket_name string, size_bytes bigint, last_modified timestamp_ntz,
    footer array<struct<name string, type string>>
    """,
)

CRAWL_RUNS = RawTable(
    "crawl_runs",
    """
    crawl_id bigint, crawler string, run_state string, start_time timestamp_ntz,
    end_time timestamp_ntz
    """,
)

ROLE_LINES = RawTable("role_lines", "line_no bigint, line_text string")

RAW_TABLES = (
    QUOTES,
    BRANCHES,
    VEHICLE_GROUPS,
    PRICE_MONITORING,
    BOARDS,
    ISSUES,
    OUTAGES,
    SITE_OUTAGES,
    AVAILABILITY,
    API_PAGES,
    LAKE_FILES,
    CRAWL_RUNS,
    ROLE_LINES,
)
