"""Tests for service desk ingestion jobs and reliability reports."""

import json
import random
from datetime import datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.errors import PySparkException

from fleetlake.desk import causes, daily_run, downtime, jobs
from fleetlake.desk.landing import PAGED_AVAILABILITY, PAGED_OFFERINGS, PAGED_OUTAGES
from fleetlake.errors import RejectedRowsError, SourceError
from fleetlake.sinks.tables import get_quarantine_path
from fleetlake.sources.tables import API_PAGES, AVAILABILITY, OUTAGES
from tests.faults import SimulatedCrash, stop_at_move
from tests.records import (
    TODAY,
    make_availability,
    make_export_json,
    read_visible_files,
    make_df,
    outage,
    page,
    store,
    collect_sorted,
)

# Synthetic error responses and malformed API pages.
FAULTY_PAGES = {
    "error": '{"error": {"message": "Session expired"}}',
    "cut off": '{"result": [{"number": "OUT9"',
    "no list": '{"result": "none"}',
    "blank": "",
}


@pytest.fixture
def source(tmp_path):
    return tmp_path / "pages"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


def land(spark, paged_table, rows, source):
    paged_table.land(
        make_df(spark, paged_table.table.schema, rows), str(source), page_rows=2
    )


def test_outage_load_flattens_records_and_converts_to_utc(spark, source, target):
    rows = [
        outage("OUT1", u_affected_services="Keys| Gate"),
        outage(
            "OUT2",
            end_time="",
            u_custom_export_fields=make_export_json("-5", workstation=None),
        ),
        outage("OUT3", u_custom_export_fields="{}"),
        outage("OUT4", begin_time="31.11.2024 10:00:00"),
    ]
    land(spark, PAGED_OUTAGES, rows, source)
    for _ in range(2):
        metrics = jobs.load_outages(spark, str(source), target).metrics
    expected = {
        "rows_read": 4,
        "rows_dropped": 1,
        "rows_quarantined": 1,
        "rows_written": 2,
    }
    assert metrics.items() >= expected.items()

    first, second = spark.read.parquet(target).orderBy("number").collect()
    assert list(first.asDict().items()) == [
        ("number", "OUT1"),
        ("cmdb_ci", "Counter"),
        ("type", "Outage"),
        ("begin", "07.11.2024 10:50:00"),
        ("end", "07.11.2024 11:00:00"),
        ("task_number", "INC0000042"),
        ("task_number.cmdb_ci", "Counter"),
        ("task_number.short_description", "No connection"),
        ("task_number.ref_incident.u_workstation", "desk-7"),
        ("duration", 600),
        ("u_affected_services", "Keys| Gate"),
    ]
    assert (second.end, second.duration) == ("", -5)
    quarantine_df = spark.read.parquet(get_quarantine_path(target))
    assert collect_sorted(quarantine_df, "begin_time", "reason") == [
        ("31.11.2024 10:00:00", "bad_begin")
    ]


@pytest.mark.parametrize("fault", FAULTY_PAGES)
def test_invalid_page_fails_load_and_preserves_existing_table(
    spark, source, target, fault
):
    spark.range(1).write.parquet(target)
    original_files = read_visible_files(target)
    land(spark, PAGED_OUTAGES, [outage("OUT1")], source)
    (source / "last.json").write_text(FAULTY_PAGES[fault])
    with pytest.raises(SourceError):
        jobs.load_outages(spark, str(source), target)
    assert read_visible_files(target) == original_files


def test_strict_loads_raise_instead_of_quarantining(spark, tmp_path, source, target):
    land(spark, PAGED_OUTAGES, [outage("OUT1", u_custom_export_fields="{")], source)
    with pytest.raises(RejectedRowsError):
        jobs.load_outages(spark, str(source), target, strict=True)
    land(
        spark,
        PAGED_AVAILABILITY,
        [make_availability("a", scheduled_availability="n/a")],
        source,
    )
    with pytest.raises(RejectedRowsError):
        jobs.load_availability(spark, TODAY, str(source), target, strict=True)
    failed_fetch_path = store(
        tmp_path, API_PAGES, [page(1, "offerings", FAULTY_PAGES["error"])]
    )
    with pytest.raises(SourceError):
        jobs.load_offerings(spark, failed_fetch_path, target, strict=True)
    assert not (tmp_path / "table").exists()


def test_availability_load_keeps_only_recent_daily_records(spark, source, target):
    rows = [
        make_availability(
            "a", period_type="DAILY", display_name="Counter 1 | Gold | dropped"
        ),
        make_availability("b", period_type="weekly"),
        make_availability(
            "c", sys_updated_on=datetime(2025, 1, 6, 23, 59, 59, 999_999)
        ),
        make_availability("d", start_time="2023-11-14 23:59:58"),
        make_availability("e", absolute_downtime="7 minutes"),
    ]
    land(spark, PAGED_AVAILABILITY, rows, source)
    metrics = jobs.load_availability(spark, TODAY, str(source), target).metrics
    assert (
        metrics.items()
        >= {"rows_read": 5, "rows_quarantined": 1, "rows_written": 1}.items()
    )
    assert metrics["rows_out_of_scope"] == 3
    loaded_df = spark.read.parquet(target)
    assert loaded_df.columns[:3] == ["start", "end", "type"]
    expected_times = ("30.08.2024 20:00:00", "31.08.2024 20:00:00")
    assert collect_sorted(loaded_df) == [
        (*expected_times, "Daily", "Counter 1", "Gold ", 426, 3934, 99.5)
    ]


def test_availability_without_version_fields_is_loaded(spark, source, target):
    land(
        spark,
        PAGED_AVAILABILITY,
        [make_availability(None, None, sys_updated_on=None)],
        source,
    )
    assert b"sys_" not in b"".join(read_visible_files(source).values())
    assert (
        jobs.load_availability(
            spark, TODAY, str(source), target, strict=True
        ).rows.count()
        == 1
    )


def test_daily_run_reconciles_record_counts(spark, tmp_path):
    records = {
        "offerings": [
            {"name": "Counter", "parent": "Desk"},
            {"name": "Wash", "parent": "Yard"},
        ],
        "availability": [
            *[make_availability("a")] * 2,
            make_availability("b", period_type="weekly"),
            make_availability("c", display_name="Wash | Gold"),
            make_availability("d", display_name=None, end_time=""),
        ],
        "outages": [
            outage("OUT1"),
            outage("OUT2", u_custom_export_fields="{}"),
            outage("OUT3", cmdb_ci="Wash"),
            outage("OUT4", cmdb_ci="Unknown", outage_type="PLANNED"),
        ],
    }
    for paged_table in (PAGED_OFFERINGS, PAGED_AVAILABILITY, PAGED_OUTAGES):
        land(
            spark,
            paged_table,
            records[paged_table.table.name],
            tmp_path / "pages" / paged_table.table.name,
        )
    paths = [
        f"{tmp_path}/{subdir}/{name}" for subdir in ("pages", "out") for name in records
    ]
    run = partial(daily_run.run_service_desk, spark, TODAY, *paths)
    with pytest.raises(RejectedRowsError):
        run(strict=True)
    assert not (tmp_path / "out").exists()
    assert (
        run().metrics.items()
        >= {"records": 11, "out_of_scope": 1, "written": 8}.items()
    )

    assert collect_sorted(run(parents=["Desk"]).rows) == [
        ("availability", None, 1, 0, 1, 0, 0, 0),
        ("availability", "Desk", 3, 0, 0, 1, 2, 852),
        ("availability", "Yard", 1, 0, 0, 1, 0, 0),
        ("offerings", "Desk", 1, 0, 0, 0, 1, 0),
        ("offerings", "Yard", 1, 0, 0, 1, 0, 0),
        ("outages", None, 1, 0, 0, 0, 1, 600),
        ("outages", "Desk", 2, 1, 0, 0, 1, 600),
        ("outages", "Yard", 1, 0, 0, 1, 0, 0),
    ]
    header = ",".join(spark.read.parquet(paths[3]).columns)
    exported_files = read_visible_files(daily_run.lines_path(paths[3]))
    lines_per_file = [
        content.decode().splitlines() for content in exported_files.values()
    ]
    assert {lines[0] for lines in lines_per_file} == {header}
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        "Counter,,Desk,,,,,,"
    ]

    output_files = read_visible_files(tmp_path / "out")
    (tmp_path / "pages/outages/last.json").write_text(FAULTY_PAGES["cut off"])
    with pytest.raises(SourceError):
        run()
    assert read_visible_files(tmp_path / "out") == output_files


def test_availability_load_writes_alert_on_read_error(spark, source, target):
    with pytest.raises(PySparkException):
        jobs.load_availability(spark, TODAY, str(source), target)
    source.mkdir()
    (source / "1.json").write_text(FAULTY_PAGES["error"])
    with pytest.raises(SourceError):
        jobs.load_availability(spark, TODAY, str(source), target)
    path_alert, page_alert = (
        spark.read.json(jobs.alerts_path(target)).orderBy("raised_at").collect()
    )
    assert "does not exist" in path_alert.message and "1.json" in page_alert.message


def test_offerings_load_quarantines_all_pages_of_failed_fetch(spark, tmp_path, target):
    offering = {
        "name": " Counter",
        "busines_criticality": "1 - high",
        "cost_center": "007",
    }
    pages = [
        page(1, "offerings", {"result": [{"name": "Lost"}]}, fetch_id=1),
        page(2, "offerings", FAULTY_PAGES["error"], fetch_id=1),
        page(3, "offerings", {"result": [offering, offering]}, fetch_id=2),
    ]
    jobs.load_offerings(spark, store(tmp_path, API_PAGES, pages), target)
    columns = ("name", "`parent.service_classification`", "parent", "cost_center")
    actual = collect_sorted(spark.read.parquet(target), *columns)
    assert actual == [(" Counter", "1 - high", None, "007")] * 2
    assert collect_sorted(
        spark.read.parquet(get_quarantine_path(target)), "page_id"
    ) == [(1,), (2,)]


def test_offerings_load_fills_nulls_with_placeholder(spark, tmp_path, target):
    pages_path = store(
        tmp_path, API_PAGES, [page(1, "offerings", {"result": [{"name": ""}]})]
    )
    loaded_df = jobs.load_offerings(spark, pages_path, target, null_text="None").rows
    assert collect_sorted(loaded_df, "name", "parent_service_classification") == [
        ("", "None")
    ]


def test_delta_merge_is_idempotent_and_recovers_from_crash(spark, tmp_path, target):
    make_delta_outage = partial(outage, sys_updated_on=datetime(2025, 1, 8, 12))
    rows = [
        outage("kept", 1),
        make_delta_outage("kept", 2, end_time=None),
        outage("newer", 1),
        make_delta_outage("newer", 2),
        outage("stale", 5),
        make_delta_outage("stale", 4),
        make_delta_outage("unseen", 0),
        outage("tomorrow", 0, sys_updated_on=datetime(2025, 1, 9)),
    ]
    source = store(tmp_path, OUTAGES, rows)
    merge = partial(jobs.merge_outage_delta, spark, TODAY, source)
    expected = [("kept", 1), ("newer", 2), ("stale", 5), ("unseen", 0)]

    jobs.store_outages(spark, TODAY, source, target)
    assert merge(target).metrics == {"inserted": 1, "updated": 1, "rows_quarantined": 1}
    merged_files = read_visible_files(target)
    assert (
        collect_sorted(merge(target).rows, "outage_number", "sys_mod_count") == expected
    )
    assert read_visible_files(target) == merged_files

    jobs.store_outages(spark, TODAY, source, target)
    with pytest.raises(SimulatedCrash), stop_at_move(
        into="_versions/table/staging/old"
    ):
        merge(target)
    assert (
        collect_sorted(merge(target).rows, "outage_number", "sys_mod_count") == expected
    )


def test_quarantine_reason_is_first_failed_check(spark, tmp_path, target):
    # The invalid export payloads are synthetic.
    incomplete_json = json.dumps({"task_number.cmdb_ci": None, "duration_seconds": "x"})
    invalid_cases = {
        "not_object": {"u_custom_export_fields": "[{}]", "begin_time": None},
        "empty_object": {"u_custom_export_fields": " { } "},
        "missing_key": {"u_custom_export_fields": incomplete_json},
        "bad_duration": {
            "u_custom_export_fields": make_export_json(60.0),
            "begin_time": None,
        },
        "bad_begin": {"begin_time": None, "end_time": None},
        "bad_end": {"begin_time": "", "end_time": " "},
    }
    rows = [outage(reason, **changes) for reason, changes in invalid_cases.items()] + [
        outage("fine")
    ]
    quarantine_df = jobs.quarantine_outages(
        spark, store(tmp_path, OUTAGES, rows * 2), target
    ).rows
    expected = [(reason, reason, 2) for reason in sorted(invalid_cases)]
    assert (
        collect_sorted(quarantine_df, "outage_number", "reason", "copies") == expected
    )


def test_csv_export_doubles_embedded_quotes(spark, tmp_path, target):
    row = outage("OUT1", begin_time=None, end_time=None, short_description='a "b",\nc')
    jobs.export_outages_csv(spark, store(tmp_path, OUTAGES, [row]), target)
    (content,) = read_visible_files(target).values()
    header = ",".join(jobs.CSV_COLUMNS)
    assert content.decode() == f'{header}\nOUT1,Counter,Outage,,,"a ""b"",\nc",\n'


def test_downtime_counts_25_hours_on_day_dst_ends(spark):
    availability = make_availability(
        "a", start_time="2024-10-27 00:00:00", end_time="2024-10-28 00:00:00"
    )
    outages = [
        outage(
            "OUT1", begin_time="26.10.2024 12:00:00", end_time="27.10.2024 12:00:00"
        ),
        outage(
            "OUT2", begin_time="27.10.2024 06:00:00", end_time="29.10.2024 00:00:00"
        ),
    ]
    mismatches_df = downtime.find_downtime_mismatches(
        make_df(spark, AVAILABILITY.schema, [availability]),
        make_df(spark, OUTAGES.schema, outages),
    )
    assert collect_sorted(mismatches_df, "reported_seconds", "outage_seconds") == [
        (426, 25 * 3600)
    ]


def test_single_incident_forms_one_group_with_short_history(spark):
    def make_outage(number, symptom):
        begin_time = f"07.11.2024 11:{number}0:00"
        export_json = make_export_json(workstation=f"desk-{number}")
        fields = {"short_description": symptom, "u_custom_export_fields": export_json}
        return outage(
            f"OUT{number}", cmdb_ci=f"Service {number}", begin_time=begin_time, **fields
        )

    symptoms = [
        "Login fails",
        "LOGIN fails (revised)",
        "Printer offline",
        "login fails code=7",
    ]
    outages_df = make_df(
        spark, OUTAGES.schema, [make_outage(*case) for case in enumerate(symptoms)]
    )
    actual = collect_sorted(
        causes.assign_cause_groups(outages_df),
        "cause_group",
        "group_services",
        "first_symptom",
    )
    assert actual == [("OUT0", 3, "login fails")] * 3 + [("OUT2", 1, "printer offline")]


def test_links_outages_of_rarely_failing_workstation_at_any_hour(crowded_spark):
    # The workstation names are synthetic.
    def make_outage(hour, gap_minutes, pair_index):
        begin_time = datetime(2024, 1, 5) + timedelta(
            days=15 * hour, hours=hour, minutes=gap_minutes * pair_index
        )
        return outage(
            f"{gap_minutes}-{hour}-{pair_index}",
            begin_time=f"{begin_time:%d.%m.%Y %H:%M:%S}",
            short_description=None,
            u_custom_export_fields=make_export_json(
                workstation=f"pc-{gap_minutes}-{hour}"
            ),
        )

    cases = list(product(range(24), (0, 330, 360, 361), (0, 1)))
    outages_df = make_df(
        crowded_spark, OUTAGES.schema, [make_outage(*case) for case in cases]
    )
    assert dict(
        collect_sorted(
            causes.assign_cause_groups(outages_df), "outage_number", "cause_group"
        )
    ) == {
        f"{gap_minutes}-{hour}-{pair_index}": f"{gap_minutes}-{hour}-{pair_index if gap_minutes > 360 else 0}"
        for hour, gap_minutes, pair_index in cases
    }


@pytest.mark.parametrize("others", [1000, 200_000])
def test_symptom_burst_forms_one_group_regardless_of_base_rate(spark, others):
    begin_expr = "timestamp_seconds(1700000000 + if(id < 0, 9e6 + 30 * id, pmod(hash(id), 31536000)))"
    outages_df = spark.range(-40, others).selectExpr(
        "string(id) AS outage_number",
        "0 AS sys_mod_count",
        "'Counter' AS cmdb_ci",
        f"date_format({begin_expr}, 'dd.MM.yyyy HH:mm:ss') AS begin_time",
        "'Login fails' AS short_description",
        "string(NULL) AS u_custom_export_fields",
    )
    groups_df = causes.assign_cause_groups(outages_df)
    burst_df = groups_df.where("outage_number LIKE '-%'").select(
        "cause_group", "group_outages"
    )
    ((_, group_size),) = collect_sorted(burst_df.distinct())
    assert 40 <= group_size < 120
    assert groups_df.where("group_outages > 1").count() < 40 + others / 20


def test_cause_grouping_meets_precision_and_recall_thresholds(spark):
    # The descriptions and workstation names are synthetic.
    rng = random.Random(7)
    symptoms = [
        "Login fails",
        "Printer offline",
        "Slow answers",
        "Card reader timeout",
        None,
        "",
    ]

    def make_outage(name, offset_minutes, symptom, workstation):
        return outage(
            name,
            cmdb_ci=f"Service {rng.randrange(50)}",
            begin_time=f"{datetime(2024, 1, 1) + timedelta(minutes=offset_minutes):%d.%m.%Y %H:%M:%S}",
            short_description=symptom and f"{symptom} (ticket {rng.randrange(999)})",
            u_custom_export_fields=make_export_json(workstation=workstation),
        )

    unrelated = [
        make_outage(
            f"single-{n}", rng.randrange(500_000), rng.choice(symptoms), f"pc-{n % 40}"
        )
        for n in range(400)
    ]
    correlated = [
        make_outage(
            f"{kind}{cause}-{n}",
            start + 9000 * cause + n * gap_minutes,
            symptom,
            workstation,
        )
        for cause in range(10)
        for n in range(4)
        for kind, start, gap_minutes, symptom, workstation in [
            ("symptom", 0, 3, symptoms[cause % 4], None),
            ("machine", 4000, 90, rng.choice(symptoms), f"server-{cause}"),
        ]
    ]
    undated = outage("undated", begin_time="", u_custom_export_fields=None)
    outages_df = make_df(
        spark, OUTAGES.schema, [*unrelated, *correlated, *correlated, undated]
    )
    group_by_outage = dict(
        collect_sorted(
            causes.assign_cause_groups(outages_df), "outage_number", "cause_group"
        )
    )

    def get_same_group_pairs(group_key):
        return {
            (a, b)
            for a in group_by_outage
            for b in group_by_outage
            if a < b and group_key(a) == group_key(b)
        }

    predicted_pairs = get_same_group_pairs(group_by_outage.get)
    true_pairs = get_same_group_pairs(
        lambda name: name if name.startswith("single") else name.partition("-")[0]
    )
    assert len(group_by_outage) == len(unrelated) + len(correlated) + 1
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.85 * len(predicted_pairs)
