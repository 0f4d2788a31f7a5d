"""Find unprocessed input files and build the events that trigger their processing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substring_index,
    to_json,
)

from fleetlake.files.deliveries import DeliveryScope, select_delivery_files, has_role
from fleetlake.functions.columns import alias_columns
from fleetlake.functions.object_keys import file_name, top_folder
from fleetlake.functions.times import midnight
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, group_sum, row_number


def find_pending_files(
    listing: DataFrame, scope: DeliveryScope = DeliveryScope()
) -> DataFrame:
    """Return ``object_key``, ``feed`` and ``size_bytes`` for each feed's pending input files.

    An input is pending if its feed has no output with the same stem and its key is not on
    hold. If a feed has error copies, only inputs with an error copy are included: the others are
    assumed to be still in flight.
    """
    files = select_delivery_files(listing, scope)
    inputs = files.where(has_role("input")).select(
        "object_key", "feed", "stem", "size_bytes"
    )
    stem_status = (
        files.where(~has_role("input"))
        .groupBy("feed", "stem")
        .agg(bool_or(has_role("output")).alias("has_output"))
    )
    feeds_with_errors = (
        files.where(has_role("error"))
        .select("feed", lit(True).alias("keeps_errors"))
        .distinct()
    )
    held_keys = listing.where(col("bucket_name") == scope.hold).select("object_key")

    inputs_with_status = lookup_join(inputs, stem_status, ["feed", "stem"])
    unprocessed = inputs_with_status.where(~col("has_output").eqNullSafe(True))
    has_error_copy = col("has_output").isNotNull()
    return (
        lookup_join(unprocessed, feeds_with_errors, ["feed"])
        .where(has_error_copy | col("keeps_errors").isNull())
        .join(held_keys, "object_key", "left_anti")
        .select("object_key", "feed", "size_bytes")
    )


def build_backlog_queue(
    listing: DataFrame, scope: DeliveryScope = DeliveryScope()
) -> DataFrame:
    """Return pending files with a per-feed ``queue_no`` (by key) and ``backlog_files`` count."""
    queue = OrderedGroups.of(
        find_pending_files(listing, scope), ["feed"], ["object_key"]
    )
    return queue.scan(queue_no=row_number(), backlog_files=group_sum(lit(1))).rows


def get_queue_head(listing: DataFrame, scope: DeliveryScope, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per feed of ``build_backlog_queue`` without a full sort.

    Spark pushes the limit down to each task, and the remaining rows are only counted.
    """
    pending = find_pending_files(listing, scope)
    queue_no = F.row_number().over(Window.partitionBy("feed").orderBy("object_key"))
    head = pending.withColumn("queue_no", queue_no).where(col("queue_no") <= limit)
    counts = pending.groupBy("feed").agg(count("*").alias("backlog_files"))
    return lookup_join(head, counts, ["feed"]).withColumn(
        "queue_no", col("queue_no").cast("bigint")
    )


def build_legacy_queue(
    listing: DataFrame, input_bucket: str, output_bucket: str, modified_from: date
) -> DataFrame:
    """Build the numbered backlog for feeds that use the legacy file naming convention.

    In that convention, the base name ends at the key's first dot, and an output has its input's
    name plus a ``-suffix``.
    """
    objects = listing.withColumns(
        {
            "feed": top_folder("object_key"),
            "base_name": file_name(substring_index("object_key", ".", 1)),
        }
    )
    candidates = objects.where(
        (col("bucket_name") == input_bucket)
        & (col("size_bytes") > 0)
        & (col("last_modified") >= midnight(modified_from))
    ).select("object_key", "feed", "base_name", "size_bytes")
    suffix = regexp_extract("base_name", r"-[^-]*+\z", 0)
    processed = (
        objects.where(col("bucket_name") == output_bucket)
        .select("feed", replace("base_name", suffix).alias("base_name"))
        .distinct()
    )
    backlog = lookup_join(candidates, processed, ["feed", "base_name"], how="left_anti")
    queue = OrderedGroups.of(backlog, ["feed"], ["object_key"])
    return queue.scan(queue_no=row_number()).rows


def event_document(records: Column) -> Column:
    """Serialize ``records`` to the JSON string ``{"Records": [...]}``."""
    return to_json(struct(records.alias("Records")))


def object_event(bucket: str | Column) -> Column:
    """Build an S3-style object-created notification for the row's object."""
    s3_entity = struct(
        struct(lit(bucket).alias("name")).alias("bucket"),
        struct(*alias_columns({"key": "object_key", "size": "size_bytes"})).alias(
            "object"
        ),
    )
    return event_document(array(struct(s3_entity.alias("s3"))))


def queue_message(bucket: str | Column) -> Column:
    """Build a queue message with the ``object_event`` JSON as its ``body``."""
    return struct(object_event(bucket).alias("body"))


def assign_batches(queue: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no`` within the feed and ``slot_no`` within the batch, both 1-based."""
    return queue.withColumns(
        {
            "batch_no": expr(f"(queue_no - 1) div {batch_size:d} + 1"),
            "slot_no": ((col("queue_no") - 1) % batch_size + 1).cast("int"),
        }
    )


def build_batch_events(
    batched: DataFrame, bucket: str | Column, queue_key: Sequence[str] = ("feed",)
) -> DataFrame:
    """Return one row per queue and batch with its ordered ``files`` and their ``event`` JSON."""
    file_entry = struct("slot_no", "object_key", "size_bytes")
    sorted_entries = sort_array(
        collect_list(
            struct(file_entry.alias("file"), queue_message(bucket).alias("message"))
        )
    )
    return batched.groupBy(*queue_key, "batch_no").agg(
        sorted_entries["file"].alias("files"),
        event_document(sorted_entries["message"]).alias("event"),
    )
