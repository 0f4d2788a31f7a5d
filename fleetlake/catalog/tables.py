"""Parse catalog tables from landed API pages and compare their schemas with their data files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from fleetlake.catalog.file_schemas import (
    compare_column_types,
    get_latest_object_per_dataset,
    filter_readable_objects,
)
from fleetlake.functions.json_text import parse_element_struct, parse_array_elements
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.sources.pages import (
    CATALOG_PAGES,
    extract_delivered_records,
    classify_pages,
    latest_delivery_first,
)

_COLUMN_LIST_SCHEMA = "array<struct<name string, type string>>"


def parse_table_records(pages: DataFrame) -> DataFrame:
    """Parse delivered catalog records into ``database_name``, ``table_name`` and ``columns``."""
    records = extract_delivered_records(
        classify_pages(pages, CATALOG_PAGES),
        "DatabaseName string, Name string, Columns string",
    )
    columns = transform(
        parse_array_elements(col("Columns")),
        lambda element: parse_element_struct(element, "Name string, Type string"),
    )
    return records.select(
        "page_id",
        "position",
        col("DatabaseName").alias("database_name"),
        col("Name").alias("table_name"),
        coalesce(columns.cast(_COLUMN_LIST_SCHEMA), array()).alias("columns"),
    )


def get_latest_tables(pages: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest delivered record per key, dropping records with any null key column."""
    records = parse_table_records(pages).dropna(subset=list(key_columns))
    return top_n_per_key(records, key_columns, latest_delivery_first()).drop(
        "page_id", "position"
    )


def build_landed_catalog(pages: DataFrame) -> DataFrame:
    """Return the latest record per database and table, with a ``describes_files`` flag.

    If several tables share a name, the one delivered last is matched to the dataset of that name.
    """
    records = parse_table_records(pages).where(col("table_name").isNotNull())
    tables = top_n_per_key(
        records, ["database_name", "table_name"], latest_delivery_first()
    )
    delivery_order = struct("page_id", "position")
    latest_deliveries = tables.groupBy("table_name").agg(
        F.max(delivery_order).alias("last_delivery")
    )
    describes_files = (delivery_order == col("last_delivery")).alias("describes_files")
    return lookup_join(tables, latest_deliveries, ["table_name"]).select(
        "database_name", "table_name", "columns", describes_files
    )


def ingestion_fields() -> Column:
    """Convert a table's columns to the ingestion service format: index, name and field_type."""

    def to_indexed_field(column: Column, position: Column) -> Column:
        return struct(
            (position + 1).alias("index"),
            column["name"].alias("name"),
            column["type"].alias("field_type"),
        )

    return transform("columns", to_indexed_field)


def compare_with_files(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per catalog table or dataset, with catalog and file types in ``compared``.

    File types come from the dataset's latest readable file; ``compared`` is null if there is none.
    Column names are compared in lowercase to match the catalog's behavior.
    """

    def lowercase_names(columns: Column) -> Column:
        return transform(
            columns, lambda entry: entry.withField("name", lower(entry["name"]))
        )

    latest_schemas = get_latest_object_per_dataset(
        filter_readable_objects(objects)
    ).select(
        col("dataset").alias("table_name"), lit(True).alias("describes_files"), "footer"
    )
    type_comparison = compare_column_types(
        lowercase_names(coalesce("columns", array())), lowercase_names(col("footer"))
    )
    joined = catalog.join(latest_schemas, ["table_name", "describes_files"], "full")
    return joined.withColumn("compared", type_comparison).drop("footer")


def get_schema_changes(comparison: DataFrame) -> DataFrame:
    """Return one row per differing column, classified as create, add, change or log (removed)."""
    change_kind = (
        when(col("is_new"), "create")
        .when(col("old_type").isNull(), "add")
        .when(col("new_type").isNull(), "log")
        .otherwise("change")
    )
    return (
        comparison.withColumn("is_new", col("columns").isNull())
        .select("table_name", "is_new", inline("compared"))
        .where(~col("old_type").eqNullSafe(col("new_type")))
        .select(
            col("table_name").alias("dataset"),
            "column_name",
            change_kind.alias("change_kind"),
            "old_type",
            "new_type",
        )
    )


def apply_schema_changes(comparison: DataFrame) -> DataFrame:
    """Apply new and changed columns to the catalog, retaining removed columns for older files."""

    def update_column(column: Column) -> Column:
        latest_type = coalesce(column["new_type"], column["old_type"])
        return struct(column["column_name"].alias("name"), latest_type.alias("type"))

    columns = coalesce(transform("compared", update_column), "columns")
    return comparison.select(
        "database_name", "table_name", columns.alias("columns"), "describes_files"
    )
