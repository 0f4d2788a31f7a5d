"""Tests for streaming jobs, covering mid-batch failures, restarts and late-arriving data."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake.desk.landing import PAGED_OUTAGES
from fleetlake.plans.metrics import finish_job
from fleetlake.sinks.tables import get_quarantine_path
from fleetlake.sources.tables import AVAILABILITY, ISSUES, LAKE_FILES, OUTAGES, QUOTES
from fleetlake.streaming import desk, files, prices, tracker
from fleetlake.streaming.replay import backfill
from tests.faults import stop_at_move
from tests.records import (
    make_availability,
    read_visible_files,
    make_df,
    make_issue,
    make_lake_file,
    outage,
    make_quote,
    make_status_change,
    store,
    collect_sorted,
)
from tests.task_memory import measure_peak_write_memory


@pytest.fixture
def interrupted(spark, tmp_path):
    """Provide a runner that streams three inputs, one micro-batch each, and returns the table.

    The second batch fails once before its output is published. After a successful retry it is
    replayed, simulating a crash before the checkpoint commit. The third input arrives after the
    query has terminated. The runner also checks that a plain Parquet read matches the job's rows.
    """
    target = tmp_path / "table"

    def matches_target(df):
        return collect_sorted(
            spark.read.parquet(str(target)), *df.columns
        ) == collect_sorted(df)

    def run(job, write_input, first, second, late):
        run_stream = partial(
            job, spark, write_input(first), str(target), files_per_batch=1
        )
        before_failure_df = run_stream().rows
        write_input(second)
        with pytest.raises(StreamingQueryException), stop_at_move():
            run_stream()
        assert matches_target(before_failure_df)
        run_stream()
        for commit_file in target.glob("_checkpoint/commits/*1*"):
            commit_file.unlink()
        write_input(late)
        assert run_stream().metrics == {"batches": 2}
        idle_result = run_stream()
        assert idle_result.metrics == {"batches": 0} and matches_target(
            idle_result.rows
        )
        return idle_result.rows

    return run


def test_late_older_quote_is_counted_but_does_not_replace_best_offer(
    interrupted, tmp_path
):
    newer_quote = make_quote(created_at=datetime(2025, 1, 8), converted_price=120.0)
    offers = interrupted(
        prices.track_best_offers,
        partial(store, tmp_path, QUOTES),
        first=[make_quote(), make_quote(broker="Other")],
        second=[newer_quote, newer_quote],
        late=[make_quote(converted_price=1.0)],
    )
    actual = collect_sorted(offers, "broker", "final_price", "quotes_seen")
    assert actual == [(None, 120.0, 4), ("Other", 100.0, 1)]


def test_late_quote_updates_its_hourly_aggregate(interrupted, tmp_path):
    later_timestamp = datetime(2025, 6, 1)
    hourly_stats = interrupted(
        prices.monitor_quote_hours,
        partial(store, tmp_path, QUOTES),
        first=[make_quote(), make_quote(shop_date_time=None)],
        second=[
            make_quote(converted_price=0.0),
            make_quote(shop_date_time=later_timestamp, created_at=None),
        ],
        late=[
            make_quote(
                shop_date_time=datetime(2025, 1, 7, 6, 59), created_at=later_timestamp
            )
        ],
    )
    assert collect_sorted(hourly_stats.drop("competitor")) == [
        (datetime(2025, 1, 7, 6), 3, 1, 1, later_timestamp),
        (later_timestamp, 1, 0, 0, None),
    ]


def test_each_outage_version_is_appended_once(spark, interrupted, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()

    def write_pages(rows):
        PAGED_OUTAGES.land(
            make_df(spark, OUTAGES.schema, rows).coalesce(1), f"{tmp_path}/landed"
        )
        for name, body in read_visible_files(tmp_path / "landed").items():
            (pages_dir / name).write_bytes(body)
        return str(pages_dir)

    outages = interrupted(
        desk.append_outages,
        write_pages,
        first=[
            outage("OUT1"),
            outage("OUT1"),
            outage("OUT2", u_custom_export_fields="{}"),
        ],
        second=[outage("OUT1"), outage("OUT1", 1), outage("OUT3", end_time="soon")],
        late=[outage("OUT1", 1), outage("OUT4")],
    )
    versions = collect_sorted(outages, "outage_number", "sys_mod_count")
    assert versions == [("OUT1", 0), ("OUT1", 1), ("OUT4", 0)]

    (pages_dir / "cut-off.json").write_text('{"result": [')
    assert (
        desk.append_outages(spark, str(pages_dir), f"{tmp_path}/table").rows.count()
        == 3
    )
    quarantine = spark.read.parquet(get_quarantine_path(f"{tmp_path}/table"))
    (_, malformed_page), invalid_row = collect_sorted(
        quarantine, "outage_number", "faulty_page"
    )
    assert "cut-off.json" in malformed_page and invalid_row == ("OUT3", None)


def test_availability_upsert_skips_stale_and_malformed_records(
    spark, interrupted, tmp_path
):
    history = interrupted(
        desk.upsert_availability,
        partial(store, tmp_path, AVAILABILITY),
        first=[make_availability("a", 1), make_availability("b", 1)],
        second=[
            make_availability("a", 3, period_type="last 7 DAYS"),
            make_availability("b", 2, end_time=""),
        ],
        late=[make_availability("a", 2)],
    )
    actual = collect_sorted(history, "sys_id", "sys_mod_count", "period_type")
    assert actual == [("a", 3, "Last 7 days"), ("b", 1, "Daily")]
    quarantine = spark.read.parquet(get_quarantine_path(f"{tmp_path}/table"))
    assert collect_sorted(quarantine, "sys_id", "reason") == [("b", "bad_end_time")]


def test_late_outage_merges_two_bursts(interrupted, tmp_path):
    def make_outages(*start_times):
        return [
            outage(f"OUT{time}", begin_time=f"07.11.2024 {time}")
            for time in start_times
        ]

    bursts = interrupted(
        desk.detect_outage_bursts,
        partial(store, tmp_path, OUTAGES),
        first=make_outages("09:00:00", "09:30:00", "11:30:00"),
        second=make_outages("09:30:00", "12:00:00", "13:00:01"),
        late=make_outages("10:30:00", "12:00:00"),
    )
    assert collect_sorted(bursts) == [
        ("Counter", datetime(2024, 11, 7, 8), datetime(2024, 11, 7, 11), 5)
    ]


def test_delivery_tracking_handles_output_file_arriving_before_input(
    interrupted, tmp_path
):
    states = interrupted(
        files.track_deliveries,
        partial(store, tmp_path, LAKE_FILES),
        first=[
            make_lake_file("processed", "cars/a"),
            make_lake_file("inbound", "cars/b"),
        ],
        second=[
            make_lake_file("inbound", "ERROR/cars/b"),
            make_lake_file("processed", "cars/no input"),
        ],
        late=[make_lake_file("inbound", "cars/a"), make_lake_file("inbound", "cars/c")],
    )
    assert collect_sorted(states, "stem", "error_files", "file_state") == [
        ("a", 0, "processed"),
        ("b", 1, "failed"),
        ("c", 0, "waiting"),
    ]


def test_latest_issue_version_replaces_status_history_even_when_empty(
    interrupted, tmp_path
):
    def make_changelog(to_status):
        return [make_status_change("2024-12-06T10:00", "Open", to_status)]

    history = interrupted(
        tracker.track_status_history,
        partial(store, tmp_path, ISSUES),
        first=[
            make_issue(1, 7, log=make_changelog("Doing")),
            make_issue(2, 8, log=make_changelog("Doing")),
        ],
        second=[make_issue(5, 7, log=make_changelog("Shipped")), make_issue(6, 8)],
        late=[
            make_issue(3, 7, log=make_changelog("Review")),
            make_issue(4, 8, log=make_changelog("Review")),
        ],
    )
    actual = collect_sorted(
        history, "efsc_id", "stay_no", "fetch_seq", "efsc_status_name"
    )
    assert actual == [(7, 1, 5, "Open"), (7, 2, 5, "Shipped")]


def test_unversioned_outage_updates_are_preserved(spark, tmp_path):
    make_unversioned = partial(outage, "OUT1", None, sys_updated_on=None)
    outages = make_df(
        spark,
        OUTAGES.schema,
        [make_unversioned(end_time=""), make_unversioned(), make_unversioned()],
    )
    PAGED_OUTAGES.land(outages, f"{tmp_path}/pages")
    stored_df = desk.append_outages(
        spark, f"{tmp_path}/pages", f"{tmp_path}/table"
    ).rows
    assert collect_sorted(stored_df, "end_utc") == [("",), ("07.11.2024 11:00:00",)]


def test_backfill_runs_multiple_batches_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")

    def job(*args):
        assert session.conf.get("spark.sql.shuffle.partitions") == "3"
        result = prices.monitor_quote_hours(*args)
        assert result.metrics == {"batches": 2}
        return result

    store(tmp_path, QUOTES, [make_quote()] * 5)
    assert collect_sorted(
        backfill(session, job, QUOTES, str(tmp_path), batches=2), "quotes"
    ) == [(5,)]


def test_backfill_splits_all_rows_into_batches_without_buffering(spark, tmp_path):
    def job(session, source, target, files_per_batch):
        input_df = QUOTES.read(session, source)
        assert collect_sorted(input_df, "converted_price") == [
            (float(price),) for price in range(30)
        ]
        assert len(input_df.inputFiles()) == 3 * files_per_batch
        return finish_job("arrivals", input_df)

    store(
        tmp_path,
        QUOTES,
        [make_quote(converted_price=float(price)) for price in range(30)],
    )
    run_backfill = partial(backfill, spark, job, QUOTES, str(tmp_path), batches=3)
    assert measure_peak_write_memory(spark, run_backfill, tmp_path / "log") == 0
