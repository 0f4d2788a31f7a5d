"""Shared steps of service-desk loads: validate all pages, then overwrite the target table."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from fleetlake.desk.landing import PAGE_COLUMNS
from fleetlake.errors import SourceError
from fleetlake.functions.columns import alias_columns
from fleetlake.plans.evaluation import run_concurrently
from fleetlake.plans.scratch import materialize
from fleetlake.sinks.tables import publish, get_quarantine_path
from fleetlake.sources import pages


def read_all_pages(
    checked: DataFrame, needed: Column | bool = True, **conditions: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows matching ``needed`` and count input rows per condition in one pass.

    Raises ``SourceError`` on an error page, a malformed page or an empty file.
    """
    is_data_row = col("page_kind") == "data"
    is_failed_page = col("page_kind").isin(*pages.FAILED_PAGE_KINDS)
    metrics = {
        "first_fault": F.min(
            when(is_failed_page, concat_ws(" page ", "page_kind", "page_file"))
        ),
        "pages_read": count_if(col("position") == 0),
        "rows_read": count_if(is_data_row),
        **{
            name: count_if(is_data_row & condition)
            for name, condition in conditions.items()
        },
    }
    observation = Observation()
    observed = checked.observe(observation, *alias_columns(metrics))
    materialized = materialize(observed.where(is_data_row & needed).drop(*PAGE_COLUMNS))
    counts = dict(observation.get)
    if first_error := counts.pop("first_fault"):
        raise SourceError(first_error)
    if empty_file_count := len(checked.inputFiles()) - counts["pages_read"]:
        raise SourceError(f"{empty_file_count} page files have no content")
    return materialized, counts


def replace_table(
    df: DataFrame,
    output_column_names: Mapping[str, str],
    rejected: DataFrame,
    target: str,
    null_text: str | None = None,
) -> tuple[DataFrame, int]:
    """Publish a table with its output column names, and quarantine the rejected rows.

    Returns the table read back with its original column names, and the number of rows written.
    """
    if null_text is not None:
        df = df.fillna(null_text)
    write_result = run_concurrently(
        df.sparkSession,
        {
            "table": partial(
                publish, df.withColumnsRenamed(output_column_names), target
            ),
            "quarantine": partial(publish, rejected, get_quarantine_path(target)),
        },
    )["table"]
    return write_result.read().toDF(*df.columns), write_result.rows_written
