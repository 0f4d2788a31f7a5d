"""Test readers for day partitions, numbered lines, API pages, file listings and Parquet footers."""

import json
import os
import random
from datetime import date, datetime, timezone

import pyarrow
import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from fleetlake.sinks.tables import publish, publish_day_folders
from fleetlake.sources import manifest, pages
from fleetlake.sources.day_folders import read_day_window
from fleetlake.sources.lines import read_numbered_lines
from fleetlake.sources.tables import API_PAGES, RAW_TABLES
from fleetlake.sources.views import temporary_view
from tests.records import make_df, page, collect_sorted


@pytest.mark.parametrize("table", RAW_TABLES, ids=lambda table: table.name)
def test_declared_schema_matches_sample_data(spark, samples, table):
    location = table.location(str(samples / "sf0.001"))
    assert table.read(spark, location).dtypes == spark.read.parquet(location).dtypes


def test_read_day_window_prunes_partitions(spark, tmp_path):
    schema = "seen date, folder_date date"
    rows = [
        (day, day) for day in (date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 2))
    ]
    partitioned = publish_day_folders(
        make_df(spark, schema, rows), f"{tmp_path}/days", col("seen")
    )
    window_df = read_day_window(
        spark, partitioned.location, schema, date(2025, 1, 2), days=3
    )
    assert collect_sorted(window_df) == rows[1:]
    assert len(window_df.inputFiles()) == 2
    empty_df = read_day_window(
        spark, partitioned.location, schema, date(2030, 1, 1), days=3
    )
    assert (empty_df.dtypes, empty_df.count()) == (window_df.dtypes, 0)

    unpartitioned = publish(make_df(spark, schema, rows), f"{tmp_path}/flat")
    assert (
        collect_sorted(
            read_day_window(spark, unpartitioned.location, schema, date(2025, 1, 2), 3)
        )
        == rows[1:]
    )


def test_line_order_is_preserved_across_partitions(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    lines_df = read_numbered_lines(session, str(tmp_path / "sheet.csv"))
    assert lines_df.select(spark_partition_id()).distinct().count() > 5
    assert [line for _, line in collect_sorted(lines_df)] == lines


def test_temporary_view_is_dropped_on_exit(spark):
    with temporary_view(spark.range(2), "numbers") as view_name:
        assert spark.table(view_name).count() == 2
    assert not spark.catalog.tableExists(view_name)


@pytest.mark.parametrize(
    ("endpoint", "outcome_of_error"),
    [(pages.SPRINT_PAGES, "stopped"), (pages.OFFERING_PAGES, "failed")],
    ids=["sprints", "offerings"],
)
def test_fetch_ends_at_first_page_without_data(spark, endpoint, outcome_of_error):
    # The malformed response bodies are synthetic.
    terminal_cases = [
        ({}, "empty", "complete"),
        ({endpoint.list_key: []}, "empty", "complete"),
        (f'{{"{endpoint.list_key}" : [\n ]}}', "empty", "complete"),
        (
            {endpoint.list_key: [{}], endpoint.error_key: None},
            "error",
            outcome_of_error,
        ),
        ({endpoint.list_key: {"name": "x"}}, "broken", "failed"),
        ({endpoint.list_key: None}, "broken", "failed"),
        (f'{{"{endpoint.list_key}": [{{}}, ', "broken", "failed"),
        (None, "broken", "failed"),
    ]
    data_body = {endpoint.list_key: [{"name": "x"}, "no record"]}
    raw_pages = [
        page(3 * fetch_id + offset, endpoint.name, body, fetch_id)
        for fetch_id, (terminal_body, _, _) in enumerate(terminal_cases)
        for offset, body in enumerate([data_body, terminal_body, data_body])
    ]
    audit_df = pages.audit_pages(make_df(spark, API_PAGES.schema, raw_pages), endpoint)
    actual = collect_sorted(
        audit_df, "page_id", "page_kind", "fetch_outcome", "delivered"
    )
    assert [row[1:] for row in actual] == [
        row
        for _, kind, outcome in terminal_cases
        for row in [
            ("data", outcome, 0 if outcome == "failed" else 2),
            (kind, outcome, 0),
            ("data", outcome, 0),
        ]
    ]


def reference_page_kind(body: str) -> str:
    try:
        document = json.loads(body)
    except ValueError:
        return "broken"
    if isinstance(document, dict) and "error" in document:
        return "error"
    records = document.get("result", []) if isinstance(document, dict) else None
    return "broken" if not isinstance(records, list) else "data" if records else "empty"


def test_page_classification_matches_python_parser_on_fuzzed_json(spark):
    # These response bodies and their mutations are synthetic.
    bodies = [
        '{"result":[{"name":"x"}]}],"more":[1',
        '{"result":[{"name":"x"}],"result":"[1]"}',
        '{"result":"[1]","result":[{"name":"[x"}]}',
        '{"result":"\\u005b1]","other":{"result":[]}}',
        '{"r\\u0065sult":[{"name":1.50}, "{", null]}',
        '{"result":"none","error":null}',
        '{"result" : [ ], "count":-0.5e3}',
    ]
    rng = random.Random(5)
    for body in rng.choices(bodies, k=1500):
        position = rng.randrange(len(body) + 1)
        token = rng.choice([*'{}[],:"\\ 1.e', "", "],", '"result":'])
        bodies.append(body[:position] + token + body[position + rng.randrange(3) :])
    raw_pages = [
        page(page_id, "offerings", body, page_id) for page_id, body in enumerate(bodies)
    ]
    audit_df = pages.audit_pages(
        make_df(spark, API_PAGES.schema, raw_pages), pages.OFFERING_PAGES
    )
    actual = {
        bodies[page_id]: kind
        for page_id, kind in collect_sorted(audit_df, "page_id", "page_kind")
    }
    assert actual == {body: reference_page_kind(body) for body in bodies}


def test_record_extraction_skips_non_objects_and_preserves_raw_values(spark):
    body = r"""{"result": [
        {"name": 1.50}, "{\"name\": \"text\"}", null, 7, {"name": "{x", "other": [1]},
        {"name": "a", "name": "b,"}, {"NAME": "x"}, {"name": ",\"{"}
    ]}"""
    raw_pages_df = make_df(spark, API_PAGES.schema, [page(1, "offerings", body)])
    classified_pages = pages.classify_pages(raw_pages_df, pages.OFFERING_PAGES)
    records_df = pages.extract_delivered_records(classified_pages, "name string")
    assert collect_sorted(records_df, "position", "name") == [
        (0, "1.50"),
        (4, "{x"),
        (5, "b,"),
        (6, None),
        (7, ',"{'),
    ]


@pytest.fixture
def tree(tmp_path):
    contents = {
        "a/1.json": "é",
        "a/b/c/2.json": "22",
        "a/empty": "",
        "ab/_3 %20:.csv": "333",
    }
    for path, content in {**contents, "a/.1.json.crc": "x"}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content, encoding="utf-8")
    old_mtime = datetime(2020, 1, 1, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "a/1.json", (old_mtime, old_mtime))
    return str(tmp_path)


def test_list_files_distributes_sibling_directories_across_tasks(spark, tmp_path):
    for day in range(200):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}/file").write_text("x")
    manifest_df = manifest.list_files(spark, str(tmp_path))
    files_per_task = collect_sorted(
        manifest_df.groupBy(input_file_name().alias("task")).count(), "count"
    )
    assert len(files_per_task) > 1 and sum(count for (count,) in files_per_task) == 200


def test_list_files_is_recursive(crowded_spark, tree):
    first, *others = collect_sorted(manifest.list_files(crowded_spark, tree))
    assert first == ("a/1.json", "1.json", 2, datetime(2020, 1, 1))
    assert [file[0] for file in others] == ["a/b/c/2.json", "ab/_3 %20:.csv"]


@pytest.mark.parametrize(
    ("options", "names"),
    [
        ({"prefix": "a/", "min_size": 0}, ["1.json", "2.json", "empty"]),
        ({"prefix": "a/b"}, ["2.json"]),
        ({"prefix": "missing/"}, []),
        (
            {"name_pattern": r"\.json$", "modified_from": datetime(2021, 1, 1)},
            ["2.json"],
        ),
    ],
)
def test_list_files_applies_filters(spark, tree, options, names):
    assert collect_sorted(
        manifest.list_files(spark, tree, **options), "file_name"
    ) == list(zip(names))


def test_read_footers_handles_files_with_different_schemas(spark, tmp_path):
    parquet.write_table(pyarrow.table({"plate no": ["a", "b"]}), tmp_path / "1.parquet")
    parquet.write_table(
        pyarrow.table({"plate no": [1], "km": [1.5]}), tmp_path / "2.parquet"
    )
    (tmp_path / "_SUCCESS").write_text("done")
    assert collect_sorted(manifest.read_footers(spark, str(tmp_path))) == [
        ("1.parquet", 2, [("plate no", "string")]),
        ("2.parquet", 1, [("plate no", "bigint"), ("km", "double")]),
    ]
    (tmp_path / "3.parquet").write_text("not Parquet")
    with pytest.raises(PySparkException, match="unreadable Parquet file 3.parquet"):
        manifest.read_footers(spark, str(tmp_path)).count()


def test_footer_types_match_spark_parquet_reader(spark, tmp_path):
    arrow_types = {
        f"u{bits}": pyarrow.type_for_alias(f"uint{bits}") for bits in (8, 16, 32, 64)
    }
    arrow_types["nested"] = pyarrow.list_(pyarrow.struct({"km": pyarrow.uint32()}))
    parquet.write_table(pyarrow.schema(arrow_types).empty_table(), tmp_path / "a")
    timestamps_df = spark.range(1, numPartitions=1).selectExpr(
        "now() AS at", "localtimestamp() AS clock"
    )
    timestamps_df.write.parquet(f"{tmp_path}/b")
    footers = [
        footer
        for _, _, footer in collect_sorted(manifest.read_footers(spark, str(tmp_path)))
    ]
    assert footers == [spark.read.parquet(f"{tmp_path}/{name}").dtypes for name in "ab"]
