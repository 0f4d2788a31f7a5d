"""Checks for null, orphan and ambiguous foreign keys in one-to-many relations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fleetlake.functions.columns import total
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize
from fleetlake.sinks.tables import publish


@dataclass(frozen=True)
class ForeignKeyRelation:
    """A relation in which each ``child`` row should reference exactly one ``parent`` row."""

    name: str
    child: DataFrame
    child_key: str
    parent: DataFrame
    parent_key: str
    convert: Callable[[str], Column] = col
    """Converts the stored child key to the parent key's data type."""


def key_usage(relation: ForeignKeyRelation) -> DataFrame:
    """Count the ``child_rows`` and matching ``parent_rows`` for each stored child key.

    Both sides are aggregated before the join, so hot keys and duplicate parent keys cannot cause
    fan-out.
    """
    child_counts = (
        relation.child.groupBy(relation.child_key)
        .agg(count("*").alias("child_rows"))
        .withColumn("key", relation.convert(relation.child_key))
    )
    parent_counts = relation.parent.groupBy(
        col(relation.parent_key).alias("key")
    ).count()
    return lookup_join(child_counts, parent_counts, ["key"]).select(
        lit(relation.name).alias("relation_name"),
        col(relation.child_key).cast("string").alias("stored_key"),
        "child_rows",
        coalesce("count", lit(0)).alias("parent_rows"),
    )


def check_referential_integrity(
    relations: Sequence[ForeignKeyRelation], target: str
) -> JobResult:
    """Write the orphan keys with their row counts, and return one summary row per relation."""
    key_counts = materialize(reduce(DataFrame.unionByName, map(key_usage, relations)))
    is_null_key = col("stored_key").isNull()
    is_orphan = ~is_null_key & (col("parent_rows") == 0)
    orphan_table = publish(key_counts.where(is_orphan).drop("parent_rows"), target)

    def count_child_rows(condition: Column) -> Column:
        return total(when(condition, col("child_rows")))

    relation_names = key_counts.sparkSession.tvf.explode(
        lit([relation.name for relation in relations])
    )
    summary = (
        key_counts.unionByName(
            relation_names.toDF("relation_name"), allowMissingColumns=True
        )
        .groupBy("relation_name")
        .agg(
            total("child_rows").alias("child_rows"),
            count_child_rows(is_null_key).alias("null_keys"),
            count_child_rows(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            count_child_rows(col("parent_rows") > 1).alias("ambiguous_rows"),
        )
    )
    return finish_job(
        "check_relations", summary, dangling_keys=orphan_table.rows_written
    )
