"""Required-field validation for issues before they are loaded into the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    size,
)

from fleetlake.plans.evaluation import with_columns_evaluated_once


def rule_violation_counts() -> dict[str, Column]:
    """Count an issue's violations per rule. Empty strings and malformed timestamps are allowed."""
    fields = col("issue_fields")
    changelog = col("changelog")

    def is_field_missing(parent: Column, field_name: str) -> Column:
        return parent.isNotNull() & parent[field_name].isNull()

    def count_missing_names(structs: Column) -> Column:
        unnamed = F.filter(structs, lambda element: is_field_missing(element, "name"))
        return coalesce(array_size(unnamed), lit(0))

    single_valued_fields = array(
        *[fields[name] for name in ("issuetype", "resolution", "status", "priority")]
    )
    undated_histories = F.filter(
        changelog["histories"], lambda history: history["created"].isNull()
    )
    return {
        "summary": fields["summary"].isNull().cast("int"),
        "project": fields["project"]["key"].isNull().cast("int"),
        "name": sum(
            map(
                count_missing_names,
                [single_valued_fields, fields["components"], fields["fix_versions"]],
            )
        ),
        "priority_id": is_field_missing(fields["priority"], "id").cast("int"),
        "environment": is_field_missing(fields["customfield_11115"], "value").cast(
            "int"
        ),
        "histories": is_field_missing(changelog, "histories").cast("int"),
        "history_created": array_size(undated_histories),
    }


def with_violations(issues: DataFrame) -> DataFrame:
    """Add ``violations``, a map from each violated rule to its count (empty for valid rows)."""
    counts_by_rule = rule_violation_counts()
    counts_map = map_from_arrays(
        lit(list(counts_by_rule)), array(*counts_by_rule.values())
    )
    return with_columns_evaluated_once(
        issues, violations=map_filter(counts_map, lambda _, count: count > 0)
    )


def is_valid() -> Column:
    return size("violations") == 0


def explode_violations(validated_issues: DataFrame) -> DataFrame:
    """Return one row per issue record and violated rule."""
    exploded = validated_issues.select(
        "fetch_seq", "board_id", "issue_id", explode("violations")
    )
    return exploded.select(
        "fetch_seq",
        col("key").alias("rule_name"),
        "board_id",
        "issue_id",
        col("value").cast("bigint").alias("violations"),
    )
