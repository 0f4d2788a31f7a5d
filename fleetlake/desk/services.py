"""Service graph analysis: parent hierarchies and groups of services linked by shared outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    stack,
)

from fleetlake.desk.outages import affected_services, get_latest_versions
from fleetlake.functions.text import is_filled, strip
from fleetlake.operators.graphs import (
    connected_components,
    compute_subtree_totals,
    resolve_roots,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize


def _build_parent_edges(offerings: DataFrame) -> DataFrame:
    parent = nullif("parent", lit(""))
    return offerings.select(col("name").alias("node"), parent.alias("parent"))


def resolve_hierarchy(offerings: DataFrame) -> DataFrame:
    """Return each offering's root and depth; ``cyclic`` flags a cycle in its parent chain."""
    roots = resolve_roots(_build_parent_edges(offerings))
    return roots.select(
        col("node").alias("name"),
        col("root").alias("root_name"),
        col("depth").cast("int"),
        "cyclic",
    )


def roll_up_outages(offerings: DataFrame, outages: DataFrame) -> DataFrame:
    """Count outages per service, including those of all its descendant offerings."""
    node_and_parent = stack(lit(2), "node", "parent", "parent", lit(None))
    services = (
        _build_parent_edges(offerings)
        .select(node_and_parent.alias("node", "parent"))
        .where(col("node").isNotNull())
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    outage_counts = (
        get_latest_versions(outages, node="cmdb_ci", is_open=col("end_time") == "")
        .groupBy("node")
        .agg(count("*").alias("outages"), count_if("is_open").alias("open_outages"))
    )
    node_size = lit(1).cast("bigint")
    node_metrics = (
        services.join(outage_counts, "node", "left")
        .fillna(0)
        .withColumn("size", node_size)
    )
    return compute_subtree_totals(
        node_metrics, ["size", "outages", "open_outages"]
    ).select(
        col("node").alias("service_name"),
        col("size").alias("family_size"),
        col("own.outages").alias("own_outages"),
        col("outages").alias("family_outages"),
        "open_outages",
    )


def find_impact_groups(outages: DataFrame) -> DataFrame:
    """Group services into connected components, linked directly or transitively by shared outages.

    Each service in an outage is linked to the one with the smallest name. This connects them all
    with one edge per service instead of one per pair.
    """
    outage_services = array_prepend(
        coalesce(affected_services(), array()), strip("cmdb_ci")
    )
    latest = get_latest_versions(outages, services=F.filter(outage_services, is_filled))
    with_min_service = latest.withColumn("b", array_min("services"))
    edges = materialize(
        with_min_service.select(explode("services").alias("a"), "b").distinct()
    )
    members = (
        edges.select(col("a").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS service_name", "coalesce(component, node) AS group_name")
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_name"])
