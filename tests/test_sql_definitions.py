"""Test each query against its reference SQL definition on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlake.cli import QUERIES
from fleetlake.plans.sql_definitions import load_definition, has_definition
from fleetlake.sources.tables import RAW_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.records import store
from tests.sql_comparison import assert_matches_sql

# The marts include a run timestamp, so only their other columns are compared with the SQL.
MARTS = {"price_mart_full": "full_mart_rows", "price_mart_limited": "limited_mart_rows"}

# Approximate queries and ML models have no exact SQL definition, so they are only smoke-tested here.
APPROXIMATE_QUERIES = {
    "price_quantiles_approx",
    "offer_counts_approx",
    "busy_stations_approx",
    "price_model",
    "vehicle_class_model",
    "issue_duration_model",
    "outage_cause_groups",
    "site_outage_cause_groups",
}


def check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in APPROXIMATE_QUERIES:
        result_df.collect()
    elif name in MARTS:
        result_df = result_df.drop("ycpr_current_timestamp")
        reference_sql = f"SELECT {', '.join(result_df.columns)} FROM ({load_definition(MARTS[name])})"
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        assert_matches_sql(result_df, load_definition(name), data_dir)


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    crowded_spark: SparkSession,
    samples: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a query on small tables uses only one core."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in RAW_TABLES:
        store(empty_dir, table, [])
    inputs = {
        "sample": (spark, str(samples / "sf0.01")),
        "awkward": (
            crowded_spark,
            write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (spark, str(empty_dir)),
    }
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(
            check_query, inputs[tables][0], name, inputs[tables][1]
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(checks, name, tables):
    checks[name, tables].result()


def test_every_exact_query_has_sql_definition():
    assert {
        name for name in QUERIES if not has_definition(name)
    } == APPROXIMATE_QUERIES | set(MARTS)
