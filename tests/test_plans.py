"""Tests for physical query plans: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from fleetlake.catalog import file_schemas
from fleetlake.cli import QUERIES
from fleetlake.desk import outages
from fleetlake.files import backlog
from fleetlake.files.deliveries import DeliveryScope
from fleetlake.operators.joins import lookup_join
from fleetlake.pricing import mart
from fleetlake.sources import pages
from fleetlake.sources.tables import (
    BRANCHES,
    ISSUES,
    LAKE_FILES,
    OUTAGES,
    QUOTES,
    VEHICLE_GROUPS,
)
from fleetlake.streaming.running import read_table_stream, deduplicate_stream
from fleetlake.tracker import marts
from tests.records import TODAY


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_mart_shuffles_once_after_map_side_group_limit(spark, data_dir, plan_of):
    input_dfs = [
        table.load(spark, data_dir) for table in (QUOTES, BRANCHES, VEHICLE_GROUPS)
    ]
    plan = plan_of(mart.build_full_mart(*input_dfs, TODAY, run_time=TODAY))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 2
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(pickup_date_time", plan)


def test_dimensions_above_size_threshold_are_not_broadcast(
    crowded_spark, data_dir, plan_of
):
    assert "Broadcast" not in plan_of(
        QUERIES["price_branch_enrich"](crowded_spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["price_labels", "price_calendar_fields", "secret_masking"]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert count_plan_nodes(plan, "Exchange") == 0
    assert "Python" not in plan


def test_status_history_prunes_unused_nested_fields(spark, data_dir, plan_of):
    plan = plan_of(marts.build_status_history(ISSUES.load(spark, data_dir)))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "issue_fields:struct<created:string>" in plan


def test_cumulative_flow_reuses_partitioning_by_issue(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["board_cumulative_flow"](spark, data_dir))
    assert len(re.findall(r"hashpartitioning\(.*issue_id", plan)) == 1


def test_export_json_is_parsed_once_per_row(spark, data_dir, plan_of):
    plan = plan_of(outages.flatten(outages.check(OUTAGES.load(spark, data_dir))))
    assert plan.count("from_json") == 1


def test_page_audit_scans_and_parses_bodies_once(spark, data_dir, plan_of, monkeypatch):
    captured_dfs, materialize = [], pages.materialize
    monkeypatch.setattr(
        pages, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    downstream_plan = plan_of(QUERIES["page_envelope_audit"](spark, data_dir))
    (parse_plan,) = map(plan_of, captured_dfs)
    assert (
        count_plan_nodes(parse_plan, "Scan") == 1
        and "json_object_keys" not in parse_plan
    )
    assert "from_json" not in downstream_plan and "api_pages" not in downstream_plan


def test_small_epic_lookup_avoids_shuffling_issues(spark, data_dir, plan_of):
    assert (
        count_plan_nodes(
            plan_of(QUERIES["issue_epic_names"](spark, data_dir)), "Exchange"
        )
        == 0
    )


def test_backlog_queue_head_is_limited_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        backlog.get_queue_head(LAKE_FILES.load(spark, data_dir), DeliveryScope(), 20)
    )
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_type_drift_does_not_force_broadcast_of_footers(
    crowded_spark, data_dir, plan_of
):
    files_df = file_schemas.select_dataset_objects(
        LAKE_FILES.load(crowded_spark, data_dir), "lake"
    )
    plan = plan_of(file_schemas.detect_type_drift(files_df))
    assert "Join" in plan and "Broadcast" not in plan


def test_stream_deduplication_uses_one_shuffle_and_one_stateful_operator(
    spark, data_dir, plan_of
):
    plan = plan_of(
        deduplicate_stream(
            read_table_stream(spark, OUTAGES, data_dir, 1), "outage_number"
        )
    )
    assert (
        count_plan_nodes(plan, "Exchange")
        == count_plan_nodes(plan, "StreamingDeduplicate")
        == 1
    )


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, plan_of):
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(count("*").alias("copies")), ["key"]
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
