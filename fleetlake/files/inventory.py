"""Reports on the object listing: file name search, storage usage and missing date partitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lit,
    regexp_count,
    sequence,
)

from fleetlake.functions.columns import alias_columns
from fleetlake.functions.object_keys import (
    day_folder_date,
    file_name,
    parent_folder,
    top_folder,
)
from fleetlake.functions.text import contains_ignore_case
from fleetlake.functions.times import midnight
from fleetlake.operators.ordered import OrderedGroups, row_number, running_sum
from fleetlake.plans.evaluation import with_columns_evaluated_once

SMALL_FILE_BYTES = 1024 * 1024


def search_file_names(
    listing: DataFrame, bucket: str, name_part: str, modified_from: date
) -> DataFrame:
    """Find non-empty files by name substring; add row numbers and running bytes in name order."""
    matches = listing.where(
        (col("bucket_name") == bucket)
        & (col("size_bytes") > 0)
        & (col("last_modified") >= midnight(modified_from))
        & contains_ignore_case(file_name("object_key"), name_part)
    ).withColumn("file_name", file_name("object_key"))
    numbered = OrderedGroups.of(matches, [], ["file_name", "object_key"]).scan(
        list_no=row_number(), running_bytes=running_sum("size_bytes")
    )
    return numbered.rows.select(
        "object_key", "file_name", "list_no", "size_bytes", "running_bytes"
    )


def summarize_storage_by_folder(listing: DataFrame) -> DataFrame:
    """Roll up object, byte and small-file counts recursively for every folder in every bucket.

    Objects are pre-aggregated by parent folder, so only the subtotals are exploded to ancestors.
    """
    size = col("size_bytes")
    aggregations = {
        "object_count": count("*"),
        "total_bytes": F.sum(size),
        "empty_objects": count_if(size == 0),
        "small_objects": count_if((size > 0) & (size < SMALL_FILE_BYTES)),
    }
    leaf_totals = listing.groupBy(
        "bucket_name", parent_folder("object_key").alias("leaf")
    ).agg(*alias_columns(aggregations), F.max("last_modified").alias("newest"))
    depths = sequence(lit(0), regexp_count("leaf", lit("/")))
    ancestor = expr("if(depth = 0, '', concat(substring_index(leaf, '/', depth), '/'))")
    return (
        leaf_totals.withColumn("depth", explode(depths))
        .groupBy("bucket_name", ancestor.alias("folder"), "depth")
        .agg(
            *alias_columns({name: F.sum(name) for name in aggregations}),
            F.max("newest").alias("newest")
        )
    )


def find_partition_gaps(listing: DataFrame, bucket: str) -> DataFrame:
    """Find date ranges with no data between each dataset's first and last date partition.

    Rows are deduplicated by dataset and day before the window function is applied.
    """
    files = listing.where((col("bucket_name") == bucket) & (col("size_bytes") > 0))
    partitions = (
        with_columns_evaluated_once(files, day=day_folder_date("object_key"))
        .select(top_folder("object_key").alias("dataset"), "day")
        .dropna()
        .distinct()
    )
    previous_day = lag("day").over(Window.partitionBy("dataset").orderBy("day"))
    return partitions.select(
        "dataset",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("missing_days"),
    ).where(col("missing_days") > 0)
