"""Tests for schema drift and repair, catalog maintenance, crawler reports and the role sheet."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow
import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException

from fleetlake.catalog import file_schemas, jobs
from fleetlake.catalog.repair import repair_as_text
from fleetlake.sinks.tables import get_quarantine_path
from fleetlake.sources.manifest import read_footers
from fleetlake.sources.tables import API_PAGES, CRAWL_RUNS, LAKE_FILES
from tests.records import (
    read_visible_files,
    make_df,
    make_lake_file,
    page,
    store,
    collect_sorted,
)


def test_drift_compares_only_consecutive_files(spark, tmp_path):
    duplicate_columns = [("km", "double"), ("km", "string")]
    footers = [[("km", "int")], [("id", "int")], [("km", "double")], duplicate_columns]
    objects = [
        make_lake_file(
            "lake", f"{dataset}/year=2024/month=01/day=0{day}/file", footer=footer
        )
        for dataset in ("trips", "cars")
        for day, footer in enumerate(footers, start=1)
    ]
    listing_path = store(tmp_path, LAKE_FILES, objects)
    report_df = jobs.report_schema_drift(
        spark, listing_path, f"{tmp_path}/drift", prefix="trips/"
    ).rows
    assert collect_sorted(report_df.drop("object_key")) == [
        ("km", "trips", "20240104", "double", "string")
    ]


def test_wide_footers_with_duplicate_columns_are_fully_compared(spark):
    wide_footer = [(f"c{i}", "int") for i in range(20_000)]
    objects = [
        make_lake_file("lake", "trips/1", footer=wide_footer * 2),
        make_lake_file(
            "lake", "trips/2", footer=[("c5", "string"), *wide_footer, ("c7", "string")]
        ),
    ]
    files_df = file_schemas.select_dataset_objects(
        make_df(spark, LAKE_FILES.schema, objects), "lake"
    )
    assert collect_sorted(file_schemas.detect_type_drift(files_df), "column_name") == [
        ("c7",)
    ]
    repair_plan = collect_sorted(
        file_schemas.build_repair_plan(files_df), "object_key", "repair_columns"
    )
    assert repair_plan == [("trips/1", "c7")]


@pytest.fixture
def dataset(tmp_path):
    """Write daily partitions: integers (day 1), strings (day 2), both (day 3), no rows (day 4)."""
    values_by_file = {
        "day=01/a": [7, None],
        "day=02/a": ["007"],
        "day=03/a [1]": [2**40],
        "day=03/b": ["x"],
        "day=04/a": pyarrow.array([], "int32"),
    }
    for name, values in values_by_file.items():
        file = tmp_path / "dataset/site=a+b %25" / f"{name}.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        distances = pyarrow.repeat(1.5, len(values))
        parquet.write_table(pyarrow.table({"plate no": values, "km": distances}), file)
    return tmp_path / "dataset"


REPAIRED_ROWS = [(1, None), (1, "7"), (2, "007"), (3, "1099511627776"), (3, "x")]


def test_detects_drift_from_footers_without_common_schema(spark, tmp_path, dataset):
    drift_df = jobs.report_folder_drift(spark, str(dataset), f"{tmp_path}/drift").rows
    changes = collect_sorted(
        drift_df.where("column_name = 'plate no'"), "object_key", "new_type"
    )
    assert [new_type for _, new_type in changes] == [
        "string",
        "bigint",
        "string",
        "int",
    ]
    result = jobs.list_footer_columns(spark, str(dataset), f"{tmp_path}/columns")
    assert result.metrics == {"rows_written": 10}


def test_repair_rewrites_only_affected_files(spark, dataset):
    partition_dirs = sorted(dataset.glob("*/*"))
    valid_files = read_visible_files(partition_dirs[1])
    result = repair_as_text(spark, str(dataset), ["plate no", "absent"])
    assert result.metrics == {"files": 5, "files_repaired": 3, "rows_rewritten": 3}
    assert collect_sorted(result.rows, "day", "plate no") == REPAIRED_ROWS
    assert (sorted(dataset.glob("*/*")), read_visible_files(partition_dirs[1])) == (
        partition_dirs,
        valid_files,
    )
    assert (
        repair_as_text(spark, str(dataset), ["plate no"]).metrics["files_repaired"] == 0
    )


@pytest.mark.parametrize("failing", ["day=01/a.parquet", "day=03/a [1].parquet"])
def test_repair_resumes_after_failure_and_backs_up_originals(spark, dataset, failing):
    file = next(dataset.iterdir()) / failing
    original = file.read_bytes()
    # Corrupt the first page, leaving the footer valid, so the run fails at this file.
    file.write_bytes(original[:4] + b"\xff" * 16 + original[20:])
    with pytest.raises(PySparkException):
        repair_as_text(spark, str(dataset), ["plate no"])
    assert len(read_visible_files(dataset)) == 5
    file.write_bytes(original)
    repaired_df = repair_as_text(spark, str(dataset), ["plate no"]).rows
    assert collect_sorted(repaired_df, "day", "plate no") == REPAIRED_ROWS
    assert original in read_visible_files(dataset.parent / "_versions").values()


def test_repair_formats_numbers_as_plain_decimal_strings(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    doubles = [12345678901.0, 7.0, 1e22, 1.5e-7, -0.0, None]
    decimals = ["100.00", "2.50"]
    for name, values in {
        "doubles": doubles,
        "decimals": list(map(Decimal, decimals)),
    }.items():
        parquet.write_table(pyarrow.table({"id": values}), tmp_path / "ids" / name)
    expected = [
        None,
        "0",
        "0.00000015",
        "100",
        "1" + "0" * 22,
        "12345678901",
        "2.5",
        "7",
    ]
    assert collect_sorted(
        repair_as_text(spark, f"{tmp_path}/ids", ["id"]).rows
    ) == list(zip(expected))


def test_repair_preserves_other_column_types(spark, tmp_path):
    other_columns = [
        "timestamp'9999-01-02' AS at",
        "timestamp_ntz'2024-01-02' AS clock",
        "1.50 AS fee",
    ]
    df = spark.range(1, numPartitions=1).selectExpr(
        "id", *other_columns, "array(at) AS stops"
    )
    df.write.parquet(f"{tmp_path}/trips")
    repaired_df = repair_as_text(spark, f"{tmp_path}/trips", ["id"]).rows
    expected_df = df.withColumn("id", df.id.cast("string"))
    assert (repaired_df.dtypes, collect_sorted(repaired_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )
    assert collect_sorted(read_footers(spark, f"{tmp_path}/trips"), "footer") == [
        (expected_df.dtypes,)
    ]


def test_repair_handles_empty_dataset(spark, tmp_path):
    assert repair_as_text(spark, str(tmp_path), ["id"]).rows.count() == 0


def test_repair_handles_unpartitioned_dataset(spark, dataset):
    (mixed_partition,) = dataset.glob("*/day=03")
    repaired_df = repair_as_text(spark, str(mixed_partition), ["plate no"]).rows
    assert collect_sorted(repaired_df) == [("1099511627776", 1.5), ("x", 1.5)]


def test_repair_fails_on_unreadable_file_without_modifying_dataset(spark, dataset):
    (next(dataset.glob("*/day=02")) / "damaged.parquet").write_text("not Parquet")
    original_files = read_visible_files(dataset)
    with pytest.raises(PySparkException, match="damaged.parquet"):
        repair_as_text(spark, str(dataset), ["plate no"])
    assert read_visible_files(dataset) == original_files


def write_catalog_page(tmp_path, **columns):
    column_defs = [
        {"Name": name, "Type": data_type} for name, data_type in columns.items()
    ]
    table = {"DatabaseName": "Fleet", "Name": "trips", "Columns": column_defs}
    return store(tmp_path, API_PAGES, [page(1, "catalog", {"TableList": [table]})])


def test_second_catalog_refresh_reports_only_removed_columns(spark, tmp_path):
    objects = [
        make_lake_file("lake", "trips/new", footer=[("KM", "double"), ("fuel", "int")]),
        make_lake_file(
            "lake", "trips/old", modified=datetime(2020, 1, 1), footer=[("x", "int")]
        ),
        make_lake_file("lake", "cars/new", footer=[("plate", "string")]),
    ]
    sources = store(tmp_path, LAKE_FILES, objects), write_catalog_page(
        tmp_path, km="int", toll="int"
    )
    refresh = partial(jobs.refresh_catalog, spark, *sources, f"{tmp_path}/out")
    removed_column = ("trips", "toll", "log", "int", None)
    assert collect_sorted(refresh().rows) == [
        ("cars", "plate", "create", None, "string"),
        ("trips", "fuel", "add", None, "int"),
        ("trips", "km", "change", "int", "double"),
        removed_column,
    ]
    assert collect_sorted(refresh().rows) == [removed_column]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/removed_columns")) == [
        removed_column
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/catalog"), "table_name", "columns"
    ) == [
        ("cars", [("plate", "string")]),
        ("trips", [("km", "double"), ("toll", "int"), ("fuel", "int")]),
    ]


def test_catalog_refresh_preserves_same_named_tables_in_other_databases(
    spark, tmp_path
):
    columns = [{"Name": "km", "Type": "int"}]
    tables = [
        {"DatabaseName": name, "Name": "trips", "Columns": columns} for name in "ab"
    ]
    pages_path = store(tmp_path, API_PAGES, [page(1, "catalog", {"TableList": tables})])
    listing_path = store(
        tmp_path,
        LAKE_FILES,
        [make_lake_file("lake", "trips/1", footer=[("km", "double")])],
    )
    refresh = partial(
        jobs.refresh_catalog, spark, listing_path, pages_path, f"{tmp_path}/out"
    )
    assert [refresh().rows.count() for _ in range(2)] == [1, 0]
    actual = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/catalog"), "database_name", "columns"
    )
    assert actual == [("a", [("km", "int")]), ("b", [("km", "double")])]


def test_ingestion_config_is_json_list_of_indexed_fields(spark, tmp_path):
    pages_path = write_catalog_page(tmp_path, stops="array<struct<a:int>>", km=None)
    jobs.write_ingestion_configs(spark, pages_path, f"{tmp_path}/configs")
    assert json.loads((tmp_path / "configs/Fleet/trips.json").read_text()) == [
        {"index": 1, "name": "stops", "field_type": "array<struct<a:int>>"},
        {"index": 2, "name": "km", "field_type": None},
    ]


def test_crawler_report_includes_only_days_with_completed_runs(spark, tmp_path):
    def make_run(crawler, start, seconds, state="COMPLETED"):
        return 1, crawler, state, start, start + timedelta(seconds=seconds)

    runs = [
        make_run("trips", datetime(2024, 12, 10), 5),
        make_run("trips", datetime(2024, 12, 10, 23, 59, 59), 60.9),
        make_run("cars", datetime(2024, 12, 2), -3),
        make_run("cars", datetime(2024, 12, 3), 9, state="FAILED"),
        make_run("cars", datetime(2025, 1, 1), 9),
    ]
    source = store(tmp_path, CRAWL_RUNS, runs)
    jobs.report_crawler_durations(
        spark, source, f"{tmp_path}/report", year=2024, month=12
    )
    (content,) = read_visible_files(tmp_path / "report").values()
    assert content == b"crawler,2,10\ncars,-3,\ntrips,,60\n"


def test_role_sheet_is_forward_filled_per_column(crowded_spark, tmp_path):
    lines = [
        "Area,Database,Role",
        ",,visitor",
        '"Sales, North", FLEET ,reader',
        "",
        ',"",',
        "Rejected,too,many,cells",
        ',,"the ""admin"""',
        'Rejected,st"ray',
        " ,Tolls",
    ]
    (tmp_path / "roles.csv").write_text("\r\n".join(lines))
    target = f"{tmp_path}/roles"
    roles_df = jobs.convert_role_sheet(
        crowded_spark, f"{tmp_path}/roles.csv", target
    ).rows
    assert [row[1:] for row in collect_sorted(roles_df)] == [
        (None, None, "visitor"),
        ("Sales, North", "fleet", "reader"),
        ("Sales, North", "fleet", 'the "admin"'),
        ("", "tolls", 'the "admin"'),
    ]
    quarantine_df = crowded_spark.read.parquet(get_quarantine_path(target))
    assert [line for _, line in collect_sorted(quarantine_df)] == [lines[5], lines[7]]
    assert all(name.endswith(".snappy.parquet") for name in read_visible_files(target))
