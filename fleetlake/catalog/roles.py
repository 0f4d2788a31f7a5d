"""Parse and forward-fill the manually maintained CSV of business areas, databases and roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    get,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from fleetlake.functions.columns import alias_columns
from fleetlake.functions.text import is_filled, strip
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, forward_fill
from fleetlake.plans.evaluation import with_columns_evaluated_once

ROLE_COLUMNS = ("business_area", "database_name", "role_name")

# Spark's CSV parser silently repairs misplaced quotes, but malformed lines must not grant access.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})?(?:,{_CELL_PATTERN})?\z"


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with more than three cells or with misplaced quotes."""
    return _parse_data_lines(lines).where(col("cells").isNull()).drop("cells")


def forward_fill_roles(lines: DataFrame) -> DataFrame:
    """Return one row per valid line with a non-empty cell, forward-filling each column.

    Only zero-length cells count as empty; a whitespace-only cell is propagated as ``''``.
    """
    cells = {
        name: strip(nullif(get("cells", index), lit("")))
        for index, name in enumerate(ROLE_COLUMNS)
    }
    parsed_rows = (
        _parse_data_lines(lines)
        .where(concat_ws("", "cells") != "")
        .select("line_no", *alias_columns(cells))
        .withColumn("database_name", lower("database_name"))
    )
    ordered = OrderedGroups.of(parsed_rows, [], ["line_no"])
    return ordered.scan(**{name: forward_fill(name) for name in ROLE_COLUMNS}).rows


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Skip the header and parse each line into unquoted ``cells`` (null if malformed)."""
    line = col("line_text")

    def extract_cell(group_index: int) -> Column:
        cell = regexp_extract(line, _LINE_PATTERN, group_index)
        return replace(regexp_replace(cell, r'^"|"\z', ""), lit('""'), lit('"'))

    plain_cells = split(line, ",")
    quoted_cells = array(
        *[extract_cell(index + 1) for index in range(len(ROLE_COLUMNS))]
    )
    cells = when(
        line.contains('"'), when(line.rlike(_LINE_PATTERN), quoted_cells)
    ).when(size(plain_cells) <= len(ROLE_COLUMNS), plain_cells)
    header_line_no = lines.select(F.min("line_no")).scalar()
    return with_columns_evaluated_once(
        lines.where(col("line_no") > header_line_no), cells=cells
    )


def resolve_table_access(roles: DataFrame, catalog_records: DataFrame) -> DataFrame:
    """Expand each role's database grants to tables, with each grant's line count and first line."""
    grants = (
        roles.where(is_filled("role_name") & is_filled("database_name"))
        .groupBy("role_name", "database_name")
        .agg(
            count("*").alias("grant_lines"),
            F.min("line_no").alias("first_line"),
            min_by("business_area", "line_no").alias("business_area"),
        )
    )
    tables = (
        catalog_records.select(
            lower("database_name").alias("database_name"), "table_name"
        )
        .dropna()
        .distinct()
    )
    return lookup_join(grants, tables, ["database_name"], how="inner").select(
        "role_name",
        "database_name",
        "table_name",
        "grant_lines",
        "first_line",
        "business_area",
    )
