"""Epic name lookups and progress metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from fleetlake.functions.columns import total
from fleetlake.functions.times import tracker_time
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize
from fleetlake.tracker.changelog import GLOBAL_ISSUE_KEY, get_latest_issues
from fleetlake.tracker.fields import EPIC_KEY, EPIC_NAME, STORY_POINTS


def with_epic_names(issues: DataFrame, all_issues: DataFrame) -> DataFrame:
    """Add ``epic_key``, ``epic_name`` and ``name_source`` (own, epic or missing).

    An issue linked to an epic gets the name from that epic's latest record in ``all_issues``.
    Unlinked issues keep their own epic name and bypass the join. Links are not followed
    recursively.
    """
    keyed = issues.withColumn("epic_key", col(EPIC_KEY))
    unlinked = keyed.where("epic_key IS NULL").withColumns(
        {"epic_name": col(EPIC_NAME), "name_source": lit("own")}
    )
    name_source = when(col("epic").isNull(), "missing").otherwise("epic")
    linked = lookup_join(
        keyed.where("epic_key IS NOT NULL"), _get_linked_epics(all_issues), ["epic_key"]
    )
    enriched = linked.withColumns(
        {"epic_name": col("epic.name"), "name_source": name_source}
    )
    return unlinked.unionByName(enriched.drop("epic"))


def compute_epic_progress(issues: DataFrame) -> DataFrame:
    """Aggregate total and resolved counts and points of each epic's direct children, across boards."""
    latest_issues = get_latest_issues(
        issues,
        GLOBAL_ISSUE_KEY,
        epic_key=EPIC_KEY,
        points=STORY_POINTS,
        is_resolved=col("issue_fields.resolution.name").isNotNull(),
        created=tracker_time("issue_fields.created"),
        resolved_at=tracker_time("issue_fields.resolutiondate"),
    )
    epic_metrics = (
        latest_issues.where(col("epic_key").isNotNull())
        .groupBy("epic_key")
        .agg(
            count("*").alias("children"),
            count_if("is_resolved").alias("resolved"),
            total("points").alias("total_points"),
            total(when(col("is_resolved"), col("points"))).alias("resolved_points"),
            F.min("created").alias("first_created"),
            F.max("resolved_at").alias("last_resolved"),
        )
    )
    return lookup_join(epic_metrics, _get_linked_epics(issues), ["epic_key"]).select(
        "epic_key", col("epic.name").alias("epic_name"), *epic_metrics.columns[1:]
    )


def _get_linked_epics(issues: DataFrame) -> DataFrame:
    """Return a lookup table of the issues referenced as epics.

    The struct distinguishes an epic with a null name from an unmatched key. The result is
    materialized so Spark knows it is small and can broadcast it instead of shuffling the issues.
    """
    epic_keys = issues.select(col(EPIC_KEY).alias("issue_key")).distinct()
    latest_epics = get_latest_issues(
        issues.join(epic_keys, "issue_key", "semi"), ["issue_key"], name=EPIC_NAME
    )
    return materialize(
        latest_epics.selectExpr("issue_key AS epic_key", "struct(name) AS epic")
    )
