"""Tests for object store backlog dispatch, date partitioning and dev sampling."""

import json
from functools import partial

import pyarrow
import pytest
from pyarrow import parquet

from fleetlake.errors import JobError
from fleetlake.files import backlog, dispatch, storage
from fleetlake.files.dev_sample import refresh_dev_sample
from fleetlake.files.relayout import relayout_by_date
from fleetlake.files.routes import ROUTES, reconcile_routes
from fleetlake.sources.tables import LAKE_FILES
from tests.faults import SimulatedCrash, stop_at_move
from tests.records import (
    TODAY,
    read_visible_files,
    make_df,
    make_lake_file,
    store,
    collect_sorted,
)


def announced_key(object_event: str) -> str:
    (record,) = json.loads(object_event)["Records"]
    return record["s3"]["object"]["key"]


def announced_keys(event: str | bytes) -> list[str]:
    return [announced_key(message["body"]) for message in json.loads(event)["Records"]]


def test_backlog_excludes_processed_held_and_in_progress_files(spark):
    listing = [
        make_lake_file("inbound", "cars/done_timestamp=1.csv"),
        make_lake_file("processed", "cars/year=2024/done_timestamp=2.parquet", size=0),
        make_lake_file("inbound", "cars/held.csv"),
        make_lake_file("hold", "cars/held.csv"),
        make_lake_file("inbound", "cars/empty.csv", size=0),
        make_lake_file("inbound", "cars/twice_timestamp=2.csv"),
        make_lake_file("inbound", "cars/twice_timestamp=1.csv"),
        make_lake_file("inbound", "trips/done_timestamp=1.csv"),
        make_lake_file("inbound", "ERROR/trips/done_timestamp=3.csv", size=0),
        make_lake_file("inbound", "trips/running.csv"),
    ]
    queue_df = backlog.build_backlog_queue(make_df(spark, LAKE_FILES.schema, listing))
    assert collect_sorted(queue_df, "object_key", "queue_no", "backlog_files") == [
        ("cars/twice_timestamp=1.csv", 1, 2),
        ("cars/twice_timestamp=2.csv", 2, 2),
        ("trips/done_timestamp=1.csv", 1, 1),
    ]


PENDING_FILES = ['cars/"é".csv'] + [f"trips/{number}.csv" for number in range(7)]


@pytest.fixture
def listing(spark, tmp_path):
    return store(
        tmp_path,
        LAKE_FILES,
        [make_lake_file("inbound", key) for key in reversed(PENDING_FILES)],
    )


def test_dry_run_writes_events_without_marking_files_dispatched(
    spark, tmp_path, listing
):
    emit = partial(
        dispatch.emit_backlog_events, spark, listing, str(tmp_path / "out"), limit=3
    )
    expected_metrics = {
        "inputs": 8,
        "outputs": 0,
        "error_copies": 0,
        "backlog": 8,
        "emitted": 4,
    }
    assert emit(dry_run=True).metrics == expected_metrics
    events = read_visible_files(tmp_path / "out/events")
    assert announced_keys(events["trips.json"]) == PENDING_FILES[1:4]
    (message,) = json.loads(events["cars.json"])["Records"]
    expected_s3 = {
        "bucket": {"name": "inbound"},
        "object": {"key": PENDING_FILES[0], "size": 10},
    }
    assert json.loads(message["body"]) == {"Records": [{"s3": expected_s3}]}
    assert not (tmp_path / "out/dispatched").exists()
    emit(feeds=["cars"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/dispatched"), "object_key"
    ) == [(PENDING_FILES[0],)]


@pytest.mark.parametrize(
    "stop_before", ["outbox/first_batch=3", "ledger/first_batch=3"]
)
def test_drain_dispatches_exactly_once_across_restarts(
    spark, tmp_path, listing, stop_before
):
    output_dir = tmp_path / "out"
    drain = partial(
        dispatch.drain_backlog,
        spark,
        listing,
        str(output_dir),
        batch_size=2,
        batches_per_wave=1,
    )
    assert drain(max_waves=1).metrics == {"waves": 1, "dispatched": 3, "done": False}
    store(tmp_path, LAKE_FILES, [make_lake_file("inbound", "trips/0-came-later.csv")])
    with pytest.raises(SimulatedCrash), stop_at_move(into=stop_before):
        drain()
    outbox_snapshot = {
        wave: read_visible_files(wave)
        for wave in output_dir.glob("outbox/first_batch=*")
    }

    batch_slots = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1)]
    ledger = collect_sorted(drain().rows, "object_key", "batch_no", "slot_no")
    assert ledger == [
        (key, *batch_slot) for key, batch_slot in zip(PENDING_FILES, batch_slots)
    ]
    assert {
        wave: read_visible_files(wave) for wave in outbox_snapshot
    } == outbox_snapshot
    events = collect_sorted(spark.read.json(str(output_dir / "outbox")), "event")
    assert (
        sorted(key for (event,) in events for key in announced_keys(event))
        == PENDING_FILES
    )
    assert drain().metrics == {"waves": 0, "dispatched": 0, "done": True}


def test_reconciliation_uses_per_route_output_and_error_prefixes(spark, tmp_path):
    objects = [
        make_lake_file("in", f"cars/{name}") for name in ("a", "b", "c", "d", "e")
    ]
    objects += [make_lake_file("in", f"failed/cars-2/{name}", size=0) for name in "acd"]
    objects += [
        make_lake_file("out", "loaded/a_timestamp=1"),
        make_lake_file("hold", "cars/c"),
    ]
    routes = [
        ("cars", "all", "in", "", "out", "load", None),
        ("cars", "retry", "in", "cars/", "out", "loaded/", "failed/cars"),
        ("vans", "idle", "in", "vans/", "out", "vans/", None),
    ]
    source_paths = store(tmp_path, LAKE_FILES, objects), store(tmp_path, ROUTES, routes)
    states_df = reconcile_routes(
        spark, *source_paths, f"{tmp_path}/out", events_per_file=2
    ).rows
    assert [row[3:] for row in collect_sorted(states_df)] == [
        *[("done", None), ("due", 1), ("held", None), ("due", 2), ("due", 3)],
        *[
            ("done", None),
            ("not_failed", None),
            ("held", None),
            ("due", 1),
            ("not_failed", None),
        ],
    ]
    events = read_visible_files(tmp_path / "out/events/cars/all").values()
    assert list(map(announced_keys, events)) == [["cars/b", "cars/d"], ["cars/e"]]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/counts")) == [
        ("cars", "all", 5, 1, 0, 3),
        ("cars", "retry", 5, 1, 3, 1),
        ("vans", "idle", 0, 0, 0, 0),
    ]


def test_legacy_events_are_written_in_queue_order(spark, tmp_path):
    pending_keys = [f"tolls/{number:02d}.csv.gz" for number in range(11)]
    objects = [
        make_lake_file("legacy-in", key) for key in [*pending_keys, "tolls/ab.csv"]
    ]
    listing = store(
        tmp_path,
        LAKE_FILES,
        [*objects, make_lake_file("legacy-out", "tolls/a-1b-1.json")],
    )
    result = dispatch.emit_legacy_events(
        spark, listing, str(tmp_path / "out"), events_per_file=4
    )
    assert result.metrics == {"backlog": 11, "files_written": 3}
    lines = b"".join(read_visible_files(tmp_path / "out/tolls").values()).splitlines()
    assert list(map(announced_key, lines)) == pending_keys


def test_in_place_relayout_plans_each_move_once(spark, tmp_path):
    keys = [
        "cars/a_2024-12-31.csv",
        "cars/b_2024-02-30_2024-03-01.csv",
        "cars/undated.csv",
    ]
    target_key = "cars/year=2025/month=01/day=01/a_2024-12-31.csv"
    listing = store(
        tmp_path, LAKE_FILES, [make_lake_file("processed", key) for key in keys]
    )
    reports_dir = str(tmp_path / "reports")
    relayout = partial(
        relayout_by_date, spark, listing, listing, reports_dir, "processed", day_shift=1
    )

    listing_snapshot = read_visible_files(listing)
    assert relayout(dry_run=True).metrics == {
        "move": 1,
        "exists": 0,
        "no_date": 1,
        "bad_date": 1,
    }
    assert read_visible_files(listing) == listing_snapshot
    plan_df = spark.read.parquet(f"{reports_dir}/plan")
    assert collect_sorted(plan_df, "source_key", "target_key") == [
        (keys[0], target_key)
    ]
    assert collect_sorted(
        spark.read.parquet(f"{reports_dir}/quarantine"), "source_key"
    ) == [(keys[1],)]

    with pytest.raises(SimulatedCrash), stop_at_move(into=listing):
        relayout()
    assert relayout().metrics == {"move": 0, "exists": 1, "no_date": 1, "bad_date": 1}
    assert collect_sorted(LAKE_FILES.read(spark, listing), "object_key") == list(
        zip([*keys[1:], target_key])
    )


def test_dev_sample_overwrites_only_refreshed_partitions(spark, tmp_path):
    def make_key(day, name):
        return f"quotes/year=2025/month=01/day={day:02d}/{name}"

    objects = [
        make_lake_file("prices-prod", make_key(day, name))
        for day in (6, 8)
        for name in "cab"
    ]
    objects += [make_lake_file("prices-dev", make_key(day, "old")) for day in (6, 7, 8)]
    listing = store(tmp_path, LAKE_FILES, objects)
    output_dir = tmp_path / "dev"
    expected = [
        (make_key(6, "old"), "kept"),
        (make_key(8, "a"), "copied"),
        (make_key(8, "b"), "copied"),
    ]

    first_run = refresh_dev_sample(spark, TODAY, listing, str(output_dir))
    assert first_run.metrics == {"removed": 2, "copied": 2}
    assert collect_sorted(first_run.rows, "object_key", "origin") == expected
    older_partition = read_visible_files(output_dir / "listing/day=2025-01-06")
    second_run = refresh_dev_sample(spark, TODAY, listing, str(output_dir))
    assert collect_sorted(second_run.rows, "object_key", "origin") == expected
    assert (
        older_partition
        and read_visible_files(output_dir / "listing/day=2025-01-06") == older_partition
    )


def test_lists_plans_and_copies_files_end_to_end(spark, tmp_path):
    bucket = tmp_path / "bucket"
    listing = str(tmp_path / "listing")
    source_files = {
        "cars/a/é 2024-03-09.csv": b"first",
        "cars/b/é 2024-03-09.csv": b"second",
    }
    for key, content in source_files.items():
        (bucket / key).parent.mkdir(parents=True)
        (bucket / key).write_bytes(content)
    assert storage.list_bucket(spark, str(bucket), "processed", listing).metrics == {
        "objects": 2
    }
    relayout_by_date(spark, listing, listing, str(tmp_path), "processed", dry_run=True)

    copy_files = partial(
        storage.copy_planned_files, spark, f"{tmp_path}/plan", str(bucket), str(bucket)
    )
    assert copy_files().metrics == {"planned": 1, "copied": 1}
    assert copy_files().metrics == {"planned": 1, "copied": 0}
    copied_files = {"cars/year=2024/month=03/day=09/é 2024-03-09.csv": b"second"}
    assert read_visible_files(bucket) == source_files | copied_files


def test_listing_accumulates_buckets_and_includes_readable_footers(spark, tmp_path):
    bucket = tmp_path / "bucket"
    listing = str(tmp_path / "listing")
    bucket.mkdir()
    parquet.write_table(pyarrow.table({"km": [1]}), bucket / "good")
    (bucket / "damaged").write_text("not Parquet")
    storage.list_bucket(spark, str(bucket), "inbound", listing)
    relayout_by_date(spark, listing, listing, str(tmp_path), "inbound")
    objects_df = storage.list_bucket(
        spark, str(bucket), "lake", listing, with_footers=True
    ).rows
    assert collect_sorted(objects_df, "bucket_name", "object_key", "footer") == [
        ("inbound", "damaged", None),
        ("inbound", "good", None),
        ("lake", "damaged", None),
        ("lake", "good", [("km", "bigint")]),
    ]


def test_copy_rejects_path_traversal_outside_bucket(spark, tmp_path):
    plan_df = make_df(spark, "source_key string, target_key string", [("a", "../a")])
    plan_df.write.parquet(f"{tmp_path}/plan")
    with pytest.raises(JobError, match="leave its bucket"):
        storage.copy_planned_files(
            spark, f"{tmp_path}/plan", str(tmp_path), str(tmp_path)
        )
