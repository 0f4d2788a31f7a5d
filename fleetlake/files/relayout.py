"""Reorganize files into date partitions based on the date in their file name.

The job operates on the listing only. It writes a move plan for ``copy_planned_files`` and the
listing that results from those moves; it does not modify the objects themselves.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    date_add,
    desc,
    lit,
    regexp_substr,
    try_to_date,
    when,
    year,
)

from fleetlake.filesystem import join_path
from fleetlake.functions.object_keys import day_partition, file_name, top_folder
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.evaluation import run_concurrently, with_columns_evaluated_once
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.staging import Staging
from fleetlake.sinks.tables import publish
from fleetlake.sources.tables import LAKE_FILES

OUTCOMES = ("move", "exists", "no_date", "bad_date")


@dataclass(frozen=True)
class LayoutRule:
    """Settings for selecting a bucket's files, parsing their dates and building target keys."""

    bucket: str
    date_pattern: str = r"\d{4}-\d{2}-\d{2}"
    """Regular expression for the date; only the first match in the file name is parsed."""
    date_format: str = "yyyy-MM-dd"
    day_shift: int = 0
    source_prefix: str = ""
    skip_prefix: str | None = None
    target_prefix: str | None = None
    """Root folder of the date partitions; defaults to each file's top-level folder."""

    def covers(self) -> Column:
        key = col("object_key")
        in_scope = (col("size_bytes") > 0) & key.startswith(self.source_prefix)
        return (
            in_scope
            if self.skip_prefix is None
            else in_scope & ~key.startswith(self.skip_prefix)
        )


def plan_moves(listing: DataFrame, rule: LayoutRule) -> DataFrame:
    """Return the rows matching ``rule`` with ``outcome``, ``target_key`` and ``target_date``."""
    objects = listing.where(col("bucket_name") == rule.bucket)
    name = file_name("object_key")
    candidates = objects.where(rule.covers()).withColumn(
        "date_text", regexp_substr(name, lit(rule.date_pattern))
    )
    parsed = with_columns_evaluated_once(
        candidates, named_date=try_to_date("date_text", rule.date_format)
    )

    shifted_date = date_add("named_date", rule.day_shift)
    target_date = when(
        _is_valid_date(col("named_date")) & _is_valid_date(shifted_date), shifted_date
    )
    root = (
        top_folder("object_key")
        if rule.target_prefix is None
        else lit(rule.target_prefix)
    )
    slash = lit("/")
    with_targets = parsed.withColumn("target_date", target_date).withColumn(
        "target_key",
        concat(root, slash, day_partition("target_date", year_digits=1), slash, name),
    )
    existing_keys = objects.select(
        col("object_key").alias("target_key"), lit(True).alias("is_taken")
    )
    outcome = (
        when(col("date_text").isNull(), "no_date")
        .when(col("target_key").isNull(), "bad_date")
        .when(col("is_taken"), "exists")
        .otherwise("move")
    )
    return lookup_join(with_targets, existing_keys, ["target_key"]).select(
        *listing.columns, outcome.alias("outcome"), "target_key", "target_date"
    )


def _is_valid_date(day: Column) -> Column:
    return year(day).between(date.min.year, date.max.year)


def apply_moves_to_listing(
    listing: DataFrame, bucket: str, moves: DataFrame
) -> DataFrame:
    """Apply the moves to the listing, keeping the greatest source key when targets collide."""
    in_bucket = col("bucket_name") == bucket
    unmoved = listing.where(in_bucket).join(moves, "object_key", "left_anti")
    deduplicated_moves = top_n_per_key(moves, ["target_key"], [desc("object_key")])
    moved = deduplicated_moves.withColumn("object_key", col("target_key")).select(
        listing.columns
    )
    return moved.unionByName(unmoved).unionByName(listing.where(~in_bucket))


def relayout_by_date(
    spark: SparkSession,
    source: str,
    target: str,
    reports: str,
    bucket: str,
    date_pattern: str = LayoutRule.date_pattern,
    date_format: str = LayoutRule.date_format,
    day_shift: int = 0,
    source_prefix: str = "",
    skip_prefix: str | None = None,
    target_prefix: str | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Plan the moves for the listing at ``source`` and write the resulting listing to ``target``.

    The plan is written to ``reports/plan`` and rows with invalid dates to ``reports/quarantine``;
    a dry run writes only these reports. If source and target are the same location, the listing is
    updated in place and a rerun plans only the files whose target is still missing. See
    ``LayoutRule`` for the remaining parameters.
    """
    rule = LayoutRule(
        bucket,
        date_pattern,
        date_format,
        day_shift,
        source_prefix,
        skip_prefix,
        target_prefix,
    )
    Staging(spark, target).settle()
    listing = LAKE_FILES.read(spark, source)
    outcome = col("outcome")
    plan, outcome_counts = materialize_with_metrics(
        plan_moves(listing, rule),
        **{name: count_if(outcome == name) for name in OUTCOMES}
    )
    report = plan.select(
        col("object_key").alias("source_key"),
        "outcome",
        "target_key",
        "target_date",
        "size_bytes",
    )
    outputs = {
        join_path(reports, "plan"): report.where(outcome == "move"),
        join_path(reports, "quarantine"): report.where(outcome == "bad_date"),
    }
    if not dry_run:
        outputs[target] = apply_moves_to_listing(
            listing, bucket, plan.where(outcome == "move")
        )
    run_concurrently(
        spark, {path: partial(publish, df, path) for path, df in outputs.items()}
    )
    return finish_job("relayout_by_date", report, **outcome_counts)
