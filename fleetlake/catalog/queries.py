"""Run catalog jobs and reports on a directory of raw tables.

Any output goes to a new scratch directory; use ``fleetlake.catalog.jobs`` to choose locations.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.catalog import crawlers, file_schemas, jobs, roles, tables
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.sources.tables import API_PAGES, CRAWL_RUNS, LAKE_FILES, ROLE_LINES


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose type changes between consecutive files of a dataset."""
    target = f"{create_scratch_dir(spark, 'catalog')}/drift"
    return jobs.report_schema_drift(spark, LAKE_FILES.location(data_dir), target).rows


def schema_repair_plan(
    spark: SparkSession, data_dir: str, bucket: str = "lake"
) -> DataFrame:
    """List the files that must be rewritten to resolve each dataset's column type conflicts."""
    objects = file_schemas.select_dataset_objects(
        LAKE_FILES.load(spark, data_dir), bucket
    )
    return file_schemas.build_repair_plan(objects)


def latest_file_schema(
    spark: SparkSession, data_dir: str, bucket: str = "lake"
) -> DataFrame:
    """Return each dataset's most recently modified file and its schema."""
    objects = file_schemas.select_dataset_objects(
        LAKE_FILES.load(spark, data_dir), bucket
    )
    return file_schemas.get_latest_schemas(objects)


def catalog_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each dataset's new and changed columns to the catalog and return all schema changes."""
    listing_path = LAKE_FILES.location(data_dir)
    pages_path = API_PAGES.location(data_dir)
    return jobs.refresh_catalog(
        spark, listing_path, pages_path, create_scratch_dir(spark, "catalog")
    ).rows


def ingestion_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog table's schema as an ingestion config of indexed fields."""
    target = f"{create_scratch_dir(spark, 'catalog')}/configs"
    return jobs.write_ingestion_configs(
        spark, API_PAGES.location(data_dir), target
    ).rows


def crawler_duration_pivot(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 5
) -> DataFrame:
    """Return the duration of each crawler's longest completed run, pivoted by day of the month."""
    source = CRAWL_RUNS.location(data_dir)
    target = f"{create_scratch_dir(spark, 'catalog')}/crawlers"
    return jobs.report_crawler_durations(spark, source, target, year, month).rows


def crawler_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawler runs exceeding three times the mean duration of the previous ten runs."""
    return crawlers.find_slow_runs(CRAWL_RUNS.load(spark, data_dir))


def role_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet of business areas, databases and roles with empty cells forward-filled."""
    target = f"{create_scratch_dir(spark, 'catalog')}/roles"
    return jobs.convert_role_sheet(spark, ROLE_LINES.location(data_dir), target).rows


def role_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog tables each role can access according to the forward-filled role sheet."""
    grants = roles.forward_fill_roles(ROLE_LINES.load(spark, data_dir))
    return roles.resolve_table_access(
        grants, tables.parse_table_records(API_PAGES.load(spark, data_dir))
    )
