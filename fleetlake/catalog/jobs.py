"""Catalog jobs that read from and write to storage locations."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, posexplode, to_json

from fleetlake.catalog import crawlers, file_schemas, roles, tables
from fleetlake.filesystem import join_path
from fleetlake.functions.object_keys import day_folder_digits
from fleetlake.plans.evaluation import run_concurrently
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.sinks.documents import document_path, publish_documents
from fleetlake.sinks.staging import is_published
from fleetlake.sinks.tables import CSV, publish, get_quarantine_path
from fleetlake.sources.lines import read_numbered_lines
from fleetlake.sources.manifest import read_footers
from fleetlake.sources.tables import API_PAGES, CRAWL_RUNS, LAKE_FILES, ROLE_LINES


def report_schema_drift(
    spark: SparkSession,
    listing: str,
    target: str,
    bucket: str = "lake",
    prefix: str = "",
) -> JobResult:
    """Write a report of column type changes between consecutive files of each dataset."""
    objects = file_schemas.select_dataset_objects(
        LAKE_FILES.read(spark, listing), bucket, prefix
    )
    report = publish(
        file_schemas.detect_type_drift(file_schemas.filter_readable_objects(objects)),
        target,
    )
    return finish_job(
        "report_schema_drift", report.read(), type_changes=report.rows_written
    )


def report_folder_drift(spark: SparkSession, source: str, target: str) -> JobResult:
    """Write a type drift report for the single dataset under ``source``, using its file footers."""
    files = read_footers(spark, source).select(
        lit(source).alias("dataset"), col("relative_path").alias("object_key"), "footer"
    )
    report = publish(file_schemas.detect_type_drift(files), target)
    return finish_job(
        "report_folder_drift", report.read(), type_changes=report.rows_written
    )


def list_footer_columns(spark: SparkSession, source: str, target: str) -> JobResult:
    """Write one row per Parquet file and column under ``source``, and summarize by date partition.

    Only footers are read, so this also works on files with incompatible schemas.
    """
    footers = read_footers(spark, source)
    columns = footers.select("relative_path", "row_count", posexplode("footer"))
    listing = columns.select(
        "relative_path",
        day_folder_digits("relative_path").alias("date_text"),
        (col("pos") + 1).alias("column_no"),
        col("col.name").alias("column_name"),
        col("col.type").alias("column_type"),
        "row_count",
    )
    published = publish(listing, target)
    daily_summary = (
        published.read()
        .groupBy("date_text", "column_no", "column_name", "column_type")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("file_count"))
    )
    return finish_job(
        "list_footer_columns", daily_summary, rows_written=published.rows_written
    )


def refresh_catalog(
    spark: SparkSession,
    listing: str,
    page_source: str,
    output: str,
    bucket: str = "lake",
) -> JobResult:
    """Sync ``output/catalog`` with each dataset's latest file and return the schema changes.

    The first run bootstraps the catalog from the landed API pages. Columns missing from the latest
    file are retained in the catalog and logged to ``output/removed_columns``.
    """
    catalog_path = join_path(output, "catalog")
    if is_published(spark, catalog_path):
        catalog = spark.read.parquet(catalog_path)
    else:
        catalog = tables.build_landed_catalog(API_PAGES.read(spark, page_source))
    objects = file_schemas.select_dataset_objects(
        LAKE_FILES.read(spark, listing), bucket
    )
    comparison = materialize(tables.compare_with_files(catalog, objects))
    changes = tables.get_schema_changes(comparison)
    removed = changes.where(col("change_kind") == "log")
    published = run_concurrently(
        spark,
        {
            "tables": partial(
                publish, tables.apply_schema_changes(comparison), catalog_path
            ),
            "removed_columns": partial(
                publish, removed, join_path(output, "removed_columns")
            ),
        },
    )
    row_counts = {name: table.rows_written for name, table in published.items()}
    return finish_job("refresh_catalog", changes, **row_counts)


def write_ingestion_configs(
    spark: SparkSession, page_source: str, target: str
) -> JobResult:
    """Write each catalog table's indexed fields as a JSON array to ``<database>/<table>.json``."""
    key_columns = ("database_name", "table_name")
    latest_tables = tables.get_latest_tables(
        API_PAGES.read(spark, page_source), *key_columns
    )
    configs = materialize(
        latest_tables.select(*key_columns, tables.ingestion_fields().alias("fields"))
    )
    document = to_json("fields", {"ignoreNullFields": "false", "pretty": "true"})
    table_count = publish_documents(
        configs, target, document_path(*key_columns), document
    )
    fields = inline("fields").alias("field_index", "field_name", "field_type")
    return finish_job(
        "write_ingestion_configs",
        configs.select(*key_columns, fields),
        tables=table_count,
    )


def report_crawler_durations(
    spark: SparkSession, source: str, target: str, year: int, month: int
) -> JobResult:
    """Write each crawler's longest run per day of a month as CSV, omitting days without data."""
    report, non_null_counts = materialize_with_metrics(
        crawlers.pivot_longest_runs_by_day(CRAWL_RUNS.read(spark, source), year, month),
        **{name: count(name) for name in crawlers.DAY_COLUMNS.values()},
    )
    day_columns = [
        col(name).alias(str(day))
        for day, name in crawlers.DAY_COLUMNS.items()
        if non_null_counts[name]
    ]
    published = publish(
        report.select("crawler", *day_columns).orderBy("crawler"),
        target,
        file_format=CSV,
    )
    return finish_job(
        "report_crawler_durations",
        report,
        crawlers=published.rows_written,
        days=len(day_columns),
    )


def convert_role_sheet(spark: SparkSession, source: str, target: str) -> JobResult:
    """Overwrite the role table with the forward-filled sheet and quarantine malformed lines.

    The source is either the ``.csv`` file or a Parquet table of its numbered lines. Malformed
    lines are written to ``<target>_quarantine``.
    """
    read_lines = (
        read_numbered_lines if source.lower().endswith(".csv") else ROLE_LINES.read
    )
    lines = read_lines(spark, source)
    published = run_concurrently(
        spark,
        {
            "rows_written": partial(publish, roles.forward_fill_roles(lines), target),
            "lines_rejected": partial(
                publish, roles.find_rejected_lines(lines), get_quarantine_path(target)
            ),
        },
    )
    row_counts = {name: table.rows_written for name, table in published.items()}
    return finish_job(
        "convert_role_sheet", published["rows_written"].read(), **row_counts
    )
