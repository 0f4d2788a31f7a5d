"""Referential integrity checks over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.desk import offerings
from fleetlake.functions.text import whole_number
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.pricing.quotes import exclude_deleted
from fleetlake.quality.relations import ForeignKeyRelation, check_referential_integrity
from fleetlake.sources import tables
from fleetlake.sources.pages import OFFERING_PAGES, classify_pages
from fleetlake.tracker.fields import EPIC_KEY


def _mart_relations(spark: SparkSession, data_dir: str) -> list[ForeignKeyRelation]:
    """Return the foreign key relations that the price, tracker and service-desk marts join on."""
    quotes = tables.QUOTES.load(spark, data_dir)
    issues = tables.ISSUES.load(spark, data_dir)
    branches = exclude_deleted(tables.BRANCHES.load(spark, data_dir))
    vehicle_groups = exclude_deleted(tables.VEHICLE_GROUPS.load(spark, data_dir))
    boards = tables.BOARDS.load(spark, data_dir)
    outages = tables.OUTAGES.load(spark, data_dir)
    epic_links = issues.selectExpr(f"{EPIC_KEY} AS epic_key")
    service_offerings = offerings.flatten(
        classify_pages(tables.API_PAGES.load(spark, data_dir), OFFERING_PAGES)
    )
    return [
        ForeignKeyRelation(
            "quote_branch",
            quotes,
            "pickup_station",
            branches,
            "brnc_code",
            whole_number,
        ),
        ForeignKeyRelation(
            "quote_group", quotes, "mapped_crs", vehicle_groups, "vhgr_crs"
        ),
        ForeignKeyRelation("issue_board", issues, "board_id", boards, "board_id"),
        ForeignKeyRelation("issue_epic", epic_links, "epic_key", issues, "issue_key"),
        ForeignKeyRelation(
            "outage_offering", outages, "cmdb_ci", service_offerings, "name"
        ),
    ]


def relation_orphans(
    spark: SparkSession, data_dir: str, dangling: str | None = None
) -> DataFrame:
    """Summarize null, orphan and ambiguous foreign keys in the marts' input tables.

    The orphan keys are written to the ``dangling`` path, which defaults to a scratch directory.
    """
    target = dangling or f"{create_scratch_dir(spark, 'relations')}/dangling"
    return check_referential_integrity(_mart_relations(spark, data_dir), target).rows
