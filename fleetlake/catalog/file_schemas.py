"""Derive each dataset's schema drift, type conflicts and latest schema from file footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from fleetlake.functions.columns import ColumnOrName, let, alias_columns
from fleetlake.functions.object_keys import day_folder_digits, top_folder
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, previous


def select_dataset_objects(
    listing: DataFrame, bucket: str, prefix: str = ""
) -> DataFrame:
    """Filter the listing by bucket and key prefix, and add each object's ``dataset``."""
    in_scope = (col("bucket_name") == bucket) & col("object_key").startswith(prefix)
    return listing.where(in_scope).withColumn("dataset", top_folder("object_key"))


def filter_readable_objects(objects: DataFrame) -> DataFrame:
    return objects.where((col("size_bytes") > 0) & col("footer").isNotNull())


def get_latest_object_per_dataset(objects: DataFrame) -> DataFrame:
    """Return each dataset's most recently modified object, breaking ties by smallest key."""
    return top_n_per_key(objects, ["dataset"], [desc("last_modified"), "object_key"])


def filter_complete_entries(columns: ColumnOrName) -> Column:
    """Keep the array entries whose ``name`` and ``type`` are both non-null."""
    return F.filter(
        columns, lambda entry: entry["name"].isNotNull() & entry["type"].isNotNull()
    )


def column_type_map(columns: ColumnOrName) -> Column:
    """Build an ordered map of ``name`` to ``type``, keeping the last entry for duplicate names."""

    def get_last_positions(sorted_entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~get(sorted_entries, index + 1)["name"].eqNullSafe(entry["name"])

        return sort_array(F.filter(sorted_entries, is_last_occurrence)["place"])

    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["name"]
        indexed = transform(
            names, lambda name, i: struct(*alias_columns({"name": name, "place": i}))
        )
        last_positions = let(sort_array(indexed), get_last_positions)
        all_distinct = size(array_distinct(names)) == size(entries)
        return when(all_distinct, entries).otherwise(
            transform(last_positions, lambda i: entries[i])
        )

    return map_from_entries(let(filter_complete_entries(columns), deduplicate_by_name))


def compare_column_types(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return an array of ``(column_name, old_type, new_type)`` for columns in either schema."""

    def build_comparison(name: Column, old_type: Column, new_type: Column) -> Column:
        return struct(
            name.alias("column_name"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )

    return map_values(
        map_zip_with(column_type_map(old), column_type_map(new), build_comparison)
    )


def detect_type_drift(files: DataFrame) -> DataFrame:
    """Return the columns whose type changes between consecutive files of a dataset.

    Files are ordered lexicographically by their date partition digits, then by key. Whole footers
    are compared first, so only the few that differ are exploded.
    """
    date_text = day_folder_digits("object_key").alias("date_text")
    dated_files = files.select("dataset", date_text, "object_key", "footer")
    ordered = OrderedGroups.of(dated_files, ["dataset"], ["date_text", "object_key"])
    return (
        ordered.scan(footer_before=previous("footer"))
        .rows.where(col("footer_before") != col("footer"))
        .select("*", inline(compare_column_types("footer_before", "footer")))
        .where(col("old_type") != col("new_type"))
        .select(
            "object_key", "column_name", "dataset", "date_text", "old_type", "new_type"
        )
    )


def build_repair_plan(objects: DataFrame) -> DataFrame:
    """List the files to rewrite so that a dataset's columns with conflicting types become strings.

    A dataset has many files but few schemas, so conflicts are detected on the distinct footers.
    """
    files = filter_readable_objects(objects)
    digest = sha2(to_json("footer"), 256).alias("footer_digest")
    schema_keys = ["dataset", "footer_digest"]
    columns = (
        files.select("dataset", "footer")
        .distinct()
        .select("dataset", digest, "footer")
        .select(*schema_keys, explode(column_type_map("footer")).alias("name", "type"))
    )
    conflicts = (
        columns.groupBy("dataset", "name")
        .agg(count_distinct("type").alias("types"))
        .where(col("types") > 1)
    )
    repairs = (
        lookup_join(
            columns.where("type != 'string'"),
            conflicts,
            ["dataset", "name"],
            "left_semi",
        )
        .groupBy(*schema_keys)
        .agg(
            array_join(sort_array(collect_list("name")), ",").alias("repair_columns"),
            count("*").alias("column_count"),
        )
    )
    return lookup_join(
        files.select("*", digest), repairs, schema_keys, how="inner"
    ).select("object_key", "dataset", "repair_columns", "column_count", "size_bytes")


def get_latest_schemas(objects: DataFrame) -> DataFrame:
    """Return each dataset's latest object, even if unreadable, with its schema as a string."""
    formatted_columns = transform(
        filter_complete_entries("footer"),
        lambda entry: concat(entry["name"], lit(":"), entry["type"]),
    )
    return get_latest_object_per_dataset(objects).select(
        "dataset",
        "object_key",
        "last_modified",
        "size_bytes",
        array_size("footer").alias("column_count"),
        array_join(formatted_columns, "; ").alias("schema_text"),
    )
