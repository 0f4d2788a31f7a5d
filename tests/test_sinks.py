"""Test that sinks publish without data loss, even when a run is interrupted."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, input_file_name, lit, raise_error, repeat
from pyspark.sql.types import StructType

from fleetlake.errors import JobError
from fleetlake.plans.evaluation import cached
from fleetlake.plans.scratch import materialize, get_checkpoint_dir
from fleetlake.sinks.buckets import BucketedTable
from fleetlake.sinks.documents import document_path, publish_documents
from fleetlake.sinks.pages import PAGE_BYTES, write_pages
from fleetlake.sinks.retention import list_expired_versions
from fleetlake.sinks.staging import Staging, is_published
from fleetlake.sinks.tables import (
    CSV,
    DAY_PARTITION_COLUMNS,
    with_day_partition_columns,
    publish,
    publish_day_folders,
    replace_partitions,
)
from tests.faults import SimulatedCrash, fail_first_task_attempt, stop_at_move
from tests.records import read_visible_files, make_df, collect_sorted
from tests.task_memory import measure_peak_write_memory

SCHEMA = "value string, part int"


def test_column_names_with_special_characters_round_trip(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", 1)]).toDF("task.name", "back`tick")
    result_df = publish(df, str(tmp_path / "table")).read()
    assert (result_df.columns, collect_sorted(result_df)) == (df.columns, [("a", 1)])


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    target = str(tmp_path / "table")
    first = publish(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]), target)
    second = publish(first.read().where("part = 2"), target)
    assert (second.rows_written, collect_sorted(second.read())) == (1, [("b", 2)])


def test_publish_retains_previous_version(spark, tmp_path):
    publish(make_df(spark, SCHEMA, [("old", 1)]), str(tmp_path / "table"))
    publish(make_df(spark, SCHEMA, [("new", 1)]), str(tmp_path / "table"))
    (previous_version_dir,) = tmp_path.glob("_versions/table/*/old")
    assert collect_sorted(spark.read.parquet(str(previous_version_dir))) == [("old", 1)]


def test_failed_write_leaves_table_intact(spark, tmp_path):
    target = str(tmp_path / "table")
    published = publish(spark.range(3), target)
    with pytest.raises(PySparkException, match="disk full"):
        publish(spark.range(3).where(raise_error("disk full").isNull()), target)
    assert collect_sorted(published.read()) == [(0,), (1,), (2,)]


def test_stale_staging_files_are_not_published(spark, tmp_path):
    target = str(tmp_path / "table")
    staging = Staging.begin(spark, target)
    spark.range(5).write.parquet(staging.folder)
    assert collect_sorted(publish(spark.range(1), target).read()) == [(0,)]
    assert not staging.store.exists(staging.folder)


@pytest.mark.parametrize("moves_done", range(6))
def test_interrupted_partition_swap_is_all_or_nothing(spark, tmp_path, moves_done):
    target = str(tmp_path / "table")
    old_rows = [("old", 1), ("old", 2)]
    new_rows = [("new", 1), ("new", 2)]
    published = publish(make_df(spark, SCHEMA, old_rows), target, ["part"])
    with pytest.raises(SimulatedCrash), stop_at_move(after=moves_done):
        replace_partitions(make_df(spark, SCHEMA, new_rows), target, "part")
    assert is_published(spark, target)
    assert collect_sorted(published.read()) == (new_rows if moves_done else old_rows)


def test_replace_partitions_clears_listed_partitions_and_preserves_others(
    spark, tmp_path
):
    target = tmp_path / "table"
    publish(
        make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), str(target), ["part"]
    )
    files_before = read_visible_files(target / "part=3")
    published = replace_partitions(
        make_df(spark, SCHEMA, [("d", 1)]), str(target), "part", [2]
    )
    assert collect_sorted(published.read()) == [("c", 3), ("d", 1)]
    assert read_visible_files(target / "part=3") == files_before


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    target = tmp_path / "table"
    make_table = partial(
        BucketedTable, spark, str(target), StructType.fromDDL(SCHEMA), ["part"]
    )
    old_rows = [("old", key) for key in (None, *range(40))]
    make_table(buckets=5).upsert(make_df(spark, SCHEMA, old_rows))
    files_before = read_visible_files(target)
    make_table().upsert(make_df(spark, SCHEMA, [("new", None)]))
    assert collect_sorted(spark.read.parquet(str(target)), "value", "part") == [
        ("new", None),
        *old_rows[1:],
    ]
    assert (
        len(files_before),
        len(files_before.items() & read_visible_files(target).items()),
    ) == (5, 4)


def test_old_versions_and_stale_staging_files_are_listed_as_expired(spark, tmp_path):
    target = str(tmp_path / "table")
    for version in range(5):
        publish(spark.range(version, version + 1), target)
    spark.range(-1, 0).write.parquet(Staging.begin(spark, target).folder)
    publish(spark.range(5, 6), target)
    expired = collect_sorted(
        list_expired_versions(spark, target, keep=2).rows, "location"
    )
    expired_df = spark.read.parquet(*[f"{location}/[on]*" for (location,) in expired])
    assert collect_sorted(expired_df) == [(-1,), (0,), (1,), (2,)]


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    publish(make_df(spark, SCHEMA, []), str(tmp_path / "table"), ["part"])
    assert spark.read.parquet(str(tmp_path / "table")).columns == ["value", "part"]


@pytest.mark.parametrize("rebalance", [False, True])
def test_day_partition_paths_are_zero_padded(spark, tmp_path, rebalance):
    day = lit("2025-01-02").cast("date")
    publish_day_folders(spark.range(9), str(tmp_path / "days"), day, rebalance)
    assert len(read_visible_files(tmp_path / "days/year=2025/month=01/day=02")) == (
        1 if rebalance else 2
    )


def test_day_partitions_are_written_without_buffering_rows(spark, tmp_path):
    target = str(tmp_path / "days")
    day = expr("make_date(2025, 1, int(id % 20) + 1)")
    write = partial(publish_day_folders, spark.range(1000), target, day)
    assert measure_peak_write_memory(spark, write, tmp_path / "log") == 0
    actual = collect_sorted(spark.read.parquet(target), "id", "day")
    assert sorted(actual) == [(row_id, row_id % 20 + 1) for row_id in range(1000)]


def test_skewed_day_among_many_partitions_is_split_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = session.range(20_000, numPartitions=1).selectExpr("id", "map('a', id) AS tags")
    day = expr("date_add(DATE'2025-01-01', int(least(id, 70)))")
    result_df = publish_day_folders(df, str(tmp_path / "days"), day).read()
    assert sorted(collect_sorted(result_df, "id")) == [
        (row_id,) for row_id in range(20_000)
    ]
    assert max(
        collect_sorted(result_df.groupBy(input_file_name()).count(), "count")
    ) < (7000,)


def test_day_partition_write_respects_config_and_preserves_session_state(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.executor.memory", "2g")
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    original_conf = session.conf.getAll
    day = lit("2025-01-02").cast("date")
    with cached(
        with_day_partition_columns(session.range(6, numPartitions=1), day)
    ) as df:
        publish(df, str(tmp_path / "days"), DAY_PARTITION_COLUMNS, rebalance=False)
        assert df.storageLevel.useMemory
    assert len(read_visible_files(tmp_path / "days/year=2025/month=01/day=02")) == 3
    assert session.conf.getAll == original_conf
    assert not session.catalog.listTables("global_temp")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "value",
        "\0",
    ]
    df = make_df(
        spark, "value string, other string", [(value, value) for value in values]
    )
    published = publish(df, str(tmp_path / "csv"), file_format=CSV)
    assert collect_sorted(published.read()) == collect_sorted(df)


def test_publish_documents_derives_paths_from_columns_and_overwrites_output(
    spark, tmp_path
):
    def write_documents(*rows):
        documents_df = make_df(spark, "folder string, name string, text string", rows)
        path = document_path("folder", "name")
        return publish_documents(documents_df, str(tmp_path / "out"), path, "text")

    assert (
        write_documents(("..", "..", "escaping"))
        == len(read_visible_files(tmp_path / "out"))
        == 1
    )
    assert write_documents(("fleet", "cars", "é"), ("fleet", "trips", None)) == 2
    expected = {"fleet/cars.json": "é".encode(), "fleet/trips.json": b""}
    assert read_visible_files(tmp_path / "out") == expected
    assert write_documents() == len(read_visible_files(tmp_path / "out")) == 0


def test_write_pages_respects_row_limit(spark, tmp_path):
    write_pages(spark.range(25), str(tmp_path / "pages"), "result", page_rows=10)
    pages = [
        json.loads(body)["result"]
        for body in read_visible_files(tmp_path / "pages").values()
    ]
    assert max(map(len, pages)) == 10
    assert sorted(record["id"] for records in pages for record in records) == list(
        range(25)
    )


def test_large_records_reduce_rows_per_page(spark, tmp_path):
    large_records_df = spark.range(30, numPartitions=1).select(
        repeat(lit("x"), PAGE_BYTES // 10)
    )
    assert write_pages(large_records_df, str(tmp_path / "pages"), "result") == 3


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, tmp_path):
    published = publish(
        fail_first_task_attempt(spark.range(50_000)), str(tmp_path / "table")
    )
    assert published.rows_written == published.read().count() == 50_000


def test_materialize_writes_to_checkpoint_dir(spark):
    file_uri, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file_uri


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
