"""Ingestion of the tracker's board configuration documents, which map statuses to board columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    desc,
    exists,
    json_object_keys,
    lit,
    struct,
    when,
)

from fleetlake.errors import RejectedRowsError
from fleetlake.functions.json_text import keep_number_text, parse_strict
from fleetlake.functions.text import whole_number
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import with_columns_evaluated_once
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.tables import publish, get_quarantine_path
from fleetlake.sources.manifest import list_files
from fleetlake.sources.pages import SPRINT_PAGES, read_page_files
from fleetlake.tracker.boards import (
    read_board_config,
    map_statuses_to_columns,
    write_board_config,
)

_DOCUMENT_SCHEMA = """struct<
    id string, filter struct<id string>,
    columnConfig struct<
        columns array<struct<name string, statuses array<struct<id string, self string>>>>>>"""
_IMPORTED_COLUMNS = ("filter_id", "board_columns")


def import_board_documents(
    spark: SparkSession, board_list: str, source: str, target: str, strict: bool = False
) -> JobResult:
    """Enrich a board list with filter IDs and board columns from one JSON document per board.

    ``target`` is the configuration read by ``run_board_marts``. Documents that report an error,
    cannot be parsed or lack a required value go to ``<target>_quarantine`` and leave their boards
    unchanged; strict mode raises instead. Documents are deduplicated per board, keeping the last
    by file name.

    Returns the statuses in the valid documents, each mapped to the last board column that lists it.
    """
    documents, counts = materialize_with_metrics(
        validate_documents(_read_documents(spark, source)),
        documents_read=count("*"),
        documents_quarantined=count("reason"),
    )
    if strict and counts["documents_quarantined"]:
        raise RejectedRowsError(
            f"{counts['documents_quarantined']} board documents are unusable"
        )
    rejected = documents.where("reason IS NOT NULL").select(
        "file_name", "body", "reason"
    )
    publish(rejected, get_quarantine_path(target))

    valid = top_n_per_key(
        documents.where("reason IS NULL"), ["board_id"], [desc("file_name")]
    )
    imported = valid.select("board_id", struct(*_IMPORTED_COLUMNS).alias("imported"))
    boards = lookup_join(read_board_config(spark, board_list), imported, ["board_id"])
    merged_columns = {
        name: coalesce(col("imported")[name], name) for name in _IMPORTED_COLUMNS
    }
    write_board_config(boards.withColumns(merged_columns).drop("imported"), target)
    statuses = map_statuses_to_columns(valid, "filter_id")
    return finish_job("import_board_documents", statuses, **counts)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse and validate each document's ``body``.

    Adds ``board_id``, ``filter_id``, ``board_columns`` and a rejection ``reason`` (null if valid).
    """

    def is_invalid_column(board_column: Column) -> Column:
        def is_invalid_status(status: Column) -> Column:
            return whole_number(status["id"]).isNull() | status["self"].isNull()

        all_statuses_valid = exists(
            board_column["statuses"], is_invalid_status
        ).eqNullSafe(False)
        return board_column["name"].isNull() | ~all_statuses_valid

    parsed = with_columns_evaluated_once(
        documents, document=parse_strict(keep_number_text("body"), _DOCUMENT_SCHEMA)
    )
    is_valid = (
        col("board_id").isNotNull()
        & col("filter_id").isNotNull()
        & exists("board_columns", is_invalid_column).eqNullSafe(False)
    )
    reason = (
        when(array_contains(json_object_keys("body"), SPRINT_PAGES.error_key), "error")
        .when(col("document").isNull(), "unreadable")
        .when(~is_valid, "invalid")
    )
    extracted_columns = {
        "board_id": whole_number("document.id"),
        "filter_id": col("document.filter.id"),
        "board_columns": col("document.columnConfig.columns"),
    }
    return (
        parsed.withColumns(extracted_columns)
        .withColumn("reason", reason)
        .drop("document")
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per document. Spark skips empty files, so they are added from a file listing."""
    files = read_page_files(spark, source).selectExpr(
        "_metadata.file_name", "value AS body"
    )
    empty_files = list_files(spark, source, min_size=0, name_pattern="^[^._]").where(
        "size_bytes = 0"
    )
    return files.unionByName(empty_files.select("file_name", lit("").alias("body")))
