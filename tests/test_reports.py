"""Test report queries on small datasets against hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from fleetlake.cli import QUERIES
from fleetlake.sources.tables import RAW_TABLES
from tests.records import (
    make_availability,
    make_board,
    make_branch,
    make_issue,
    make_lake_file,
    outage,
    page,
    make_quote,
    make_sprint_change,
    make_status_change,
    store,
    collect_sorted,
)

OBSERVED_AT = datetime(2025, 1, 7, 6)
COUNTER_OFFERING = {
    "name": "Counter",
    "parent": "Desk",
    "busines_criticality": "1",
    "owned_by": "Sam",
}
OFFERING_PAGES = [
    page(
        1,
        "offerings",
        {"result": [COUNTER_OFFERING | {"parent": "Stale"}, COUNTER_OFFERING]},
    )
]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables, check the selected column types and return sorted rows."""

    def run_query(query_name, schema, **table_rows):
        for table in RAW_TABLES:
            if table.name in table_rows:
                store(tmp_path, table, table_rows[table.name])
        expected_types = dict(column.split() for column in schema.split(","))
        result_df = QUERIES[query_name](spark, str(tmp_path)).select(*expected_types)
        assert dict(result_df.dtypes) == expected_types
        return collect_sorted(result_df)

    return run_query


def make_priced_quote(price, competitor="Ownbrand", **changes):
    return make_quote(converted_price=float(price), competitor=competitor, **changes)


def december_timestamp(day_time):
    return f"2024-12-{day_time}:00.000Z"


def test_price_day_window(report):
    quotes = [
        *[
            make_quote(
                pickup_date_time=datetime(2025, 1, 7),
                shop_date_time=datetime(2025, 1, 6),
            )
        ]
        * 2,
        make_quote(pickup_date_time=None, shop_date_time=datetime(2025, 1, 5, 23, 59)),
        make_quote(folder_date=date(2024, 12, 23)),
    ]
    schema = "folder string, quotes bigint, upcoming bigint, late bigint"
    days = report("price_day_window", schema, competitor_prices=quotes)
    assert (len(days), days[0]) == (16, ("year=2024/month=12/day=24", 0, 0, 0))
    assert days[-2] == ("year=2025/month=01/day=07", 3, 2, 1)


def test_price_position(report):
    quotes = [
        make_priced_quote(100),
        make_priced_quote(10, created_at=None),
        make_priced_quote(50, mapped_crs=None),
    ]
    quotes += [
        make_priced_quote(90, "B"),
        make_priced_quote(90, "A"),
        make_priced_quote(100, "ownbrand"),
        make_priced_quote(1, None),
    ]
    schema = """mapped_crs string, own_price double, rivals bigint, rival_price double,
        cheapest_rival string, own_rank bigint"""
    actual = report("price_position", schema, competitor_prices=quotes)
    assert actual == [(None, 50, 0, None, None, 1), ("CDMR", 100, 3, 90, "A", 3)]


def test_price_index_weekly(report):
    sunday = {"pickup_date_time": datetime(2025, 1, 26, 23)}
    quotes = [
        make_priced_quote(100),
        make_priced_quote(100, "A"),
        make_priced_quote(400, **sunday),
        make_priced_quote(100, "A", **sunday),
    ]
    branches = [make_branch(10, "DE"), make_branch(10, "DE"), make_branch(10, None)]
    schema = """country string, week_start date, markets bigint, cheapest_markets bigint,
        price_index double"""
    actual = report(
        "price_index_weekly", schema, competitor_prices=quotes, branches=branches
    )
    assert actual == [
        (country, date(2025, 1, 20), 2, 1, pytest.approx(200))
        for country in (None, "DE")
    ]


def test_price_channel_parity(report):
    gds_prices = {"a": [150, 900], "b": [50], None: [100], "web only": []}
    quotes = [make_priced_quote(100, broker=broker) for broker in gds_prices] + [
        make_priced_quote(price, broker=broker, shop_detail="shop_GDS")
        for broker, prices in gds_prices.items()
        for price in prices
    ]
    schema = """pairs bigint, gds_dearer bigint, gds_cheaper bigint, same_price bigint,
        mean_ratio double"""
    assert report("price_channel_parity", schema, competitor_prices=quotes) == [
        (3, 1, 1, 1, 1)
    ]


def test_price_region_rollup(report):
    quotes = [
        make_priced_quote(30),
        make_priced_quote(90, pickup_station=" 10"),
        make_priced_quote(60, "A", pickup_station="99"),
    ]
    branches = [
        make_branch(10, None),
        make_branch(10, "DE", brnc_region_code=5, brnc_pool_code=7),
    ]
    schema = """depth int, country string, region_code int, pool_code int, quotes bigint,
        stations bigint, own_rate double, rival_rate double"""
    quotes.append(make_priced_quote(1, length_of_rent="0"))
    assert report(
        "price_region_rollup", schema, competitor_prices=quotes, branches=branches
    ) == [
        (0, None, None, None, 3, 3, 20, 20),
        (1, None, None, None, 1, 1, None, 20),
        (1, "DE", None, None, 2, 2, 20, None),
        (2, None, None, None, 1, 1, None, 20),
        (2, "DE", 5, None, 2, 2, 20, None),
        (3, None, None, None, 1, 1, None, 20),
        (3, "DE", 5, 7, 2, 2, 20, None),
    ]


def test_price_monitoring_coverage(report):
    actual = report(
        "price_monitoring_coverage",
        "rental_days int, quotes bigint, sellers bigint, stations bigint, last_seen timestamp_ntz",
        competitor_prices=[
            make_quote(pickup_date_time=datetime(2025, 1, 8)),
            make_quote(pickup_station="010", length_of_rent="+3", competitor=None),
            make_quote(pickup_date_time=datetime(2025, 1, 7, 23, 59)),
        ],
        branches=[make_branch(10, "DE")] * 2,
        price_monitoring=[("lor", "DE", days, None) for days in (3, 3, 7, None)]
        + [("crs", "DE", None, "CDMR"), ("crs", "FR", None, "CDMR")],
    )
    assert actual == [(3, 2, 1, 1, OBSERVED_AT), (7, 0, 0, 0, None)]


def test_price_change_history(report):
    timestamps = [OBSERVED_AT + timedelta(hours=hour) for hour in range(4)]
    observations = [(0, 10), (1, 10), (1, 99), (2, 20), (3, 10)]
    quotes = [
        make_priced_quote(price, shop_date_time=timestamps[hour])
        for hour, price in observations
    ]
    schema = """valid_from timestamp_ntz, valid_to timestamp_ntz, price double,
        previous_price double, observations bigint"""
    assert report("price_change_history", schema, competitor_prices=quotes) == [
        (timestamps[0], timestamps[2], 10, None, 2),
        (timestamps[2], timestamps[3], 20, 10, 1),
        (timestamps[3], None, 10, 20, 1),
    ]


def test_price_lead_time_curve(report):
    pickups = [(6, 3), (7, 30), (8, 60), (13, 90), (13, 300), (14, 15)]
    quotes = [
        make_priced_quote(price, pickup_date_time=datetime(2025, 1, day))
        for day, price in pickups
    ]
    schema = "lead_week int, quotes bigint, mean_rate double, median_rate double"
    actual = report("price_lead_time_curve", schema, competitor_prices=quotes)
    assert actual == [(0, 4, 40, 25), (1, 1, 5, 5)]


def test_price_outliers(report):
    quotes = [
        make_priced_quote(price) for price in (19, 20, 90, 90, 110, 500, 501, 501)
    ]
    quotes += [make_priced_quote(price, mapped_scrs=None) for price in (1, 1, 1, 900)]
    schema = "price double, peer_median double, peer_count bigint"
    actual = report("price_outliers", schema, competitor_prices=quotes)
    assert actual == [(19, 100, 8), (501, 100, 8), (501, 100, 8)]


def make_sprint_page(page_id, board_id, *sprints):
    return page(page_id, "sprints", {"values": sprints}, page_id, board_id)


DECEMBER_SPRINT = {
    "id": 5,
    "name": "December",
    "startDate": december_timestamp("02T09:00"),
    "endDate": december_timestamp("05T17:00"),
}


def test_sprint_directory(report):
    pages = [
        make_sprint_page(1, 1, DECEMBER_SPRINT, {"id": 6}),
        make_sprint_page(2, 2, DECEMBER_SPRINT | {"name": "Late"}),
    ]
    schema = "edsr_id bigint, edsr_name string, board_count bigint"
    assert report("sprint_directory", schema, api_pages=pages) == [(5, "Late", 2)]


def test_sprint_velocity(report):
    added = make_sprint_change("", "5")
    carried_over = make_sprint_change("5", "5, 6")
    issues = [
        make_issue(
            1,
            1,
            log=[added],
            customfield_10002=3.0,
            resolutiondate=december_timestamp("05T17:00"),
        ),
        make_issue(
            2,
            2,
            log=[added, carried_over],
            customfield_10002=5.0,
            resolutiondate=december_timestamp("05T17:01"),
        ),
        make_issue(3, 3, board_id=2, log=[added]),
    ]
    pages = [make_sprint_page(1, 1, DECEMBER_SPRINT, {"id": 7, "name": "Idle"})]
    schema = """sprint_id bigint, members bigint, completed bigint, carried_over bigint,
        planned_points double, completed_points double"""
    actual = report("sprint_velocity", schema, issues=issues, api_pages=pages)
    assert actual == [(5, 2, 1, 1, 8, 3), (7, 0, 0, 0, 0, 0)]


def test_sprint_burndown(report):
    def make_changelog(*changes):
        return [
            make_sprint_change(None, sprints, f"2024-12-{day_time}")
            for day_time, sprints in changes
        ]

    resolved_fields = {"resolutiondate": december_timestamp("04T00:00")}
    issues = [
        make_issue(
            1,
            1,
            log=make_changelog(("01T08:00", "5")),
            customfield_10002=3.0,
            **resolved_fields,
        ),
        make_issue(
            2,
            2,
            log=make_changelog(("05T08:00", None), ("03T00:00", "4, 5")),
            customfield_10002=5.0,
        ),
        make_issue(3, 3, log=make_changelog(("03T08:00", "5"), ("03T08:00", ""))),
    ]
    pages = [make_sprint_page(1, 1, DECEMBER_SPRINT, {"id": 4, "name": "Undated"})]
    schema = """burn_date date, members bigint, open_issues bigint, scope_points double,
        open_points double, added bigint, removed bigint"""
    assert report("sprint_burndown", schema, issues=issues, api_pages=pages) == [
        (date(2024, 12, 2), 1, 1, 3, 3, 0, 0),
        (date(2024, 12, 3), 2, 2, 8, 8, 1, 0),
        (date(2024, 12, 4), 2, 1, 8, 5, 0, 0),
        (date(2024, 12, 5), 1, 0, 3, 0, 0, 1),
    ]


def test_board_column_load(report):
    issues = [
        make_issue(1, 7, status={"id": "1"}),
        make_issue(2, 7, status={"id": "02"}),
        make_issue(3, 8),
    ]
    boards = [make_board(1, {"Early": ["1", "2"], "Late": ["2", "x"]})]
    schema = "column_no int, column_name string, statuses bigint, issue_count bigint"
    actual = report(
        "board_column_load",
        schema,
        issues=[*issues, make_issue(4, 9, 2)],
        boards=boards,
    )
    assert actual == [(0, None, 0, 1), (1, "Early", 1, 0), (2, "Late", 1, 1)]


def test_issue_lead_time(report):
    resolution_times = ["02T08:59", "02T09:00", "03T09:00", "07T09:00", "16T09:00"]
    issues = [
        make_issue(i, i, resolutiondate=december_timestamp(day_time))
        for i, day_time in enumerate(resolution_times)
    ]
    schema = """resolved_month date, resolved bigint, story_points double, median_days bigint,
        p85_days bigint, max_days bigint"""
    actual = report("issue_lead_time", schema, issues=issues)
    assert actual == [(date(2024, 12, 1), 4, 0, 1, 10, 10)]


STATUS_TRANSITIONS = [
    make_status_change("2024-12-02T10:00", "Open", "Doing"),
    make_status_change("2024-12-04T10:00", "Doing", "Open"),
    make_status_change("2024-12-04T12:00", "Open", None),
]


def test_status_dwell_stats(report):
    schema = """status_name string, stays bigint, issue_count bigint, returning_issues bigint,
        measured bigint, working_days bigint, median_seconds bigint, p90_seconds bigint"""
    assert report(
        "status_dwell_stats", schema, issues=[make_issue(1, 7, log=STATUS_TRANSITIONS)]
    ) == [
        (None, 1, 1, 0, 0, 0, None, None),
        ("Doing", 1, 1, 0, 1, 2, 172_800, 172_800),
        ("Open", 2, 1, 1, 2, 0, 3600, 7200),
    ]


def test_status_transition_matrix(report):
    issues = [
        make_issue(1, 7, log=STATUS_TRANSITIONS),
        make_issue(2, 8, log=STATUS_TRANSITIONS),
        make_issue(3, 8, log=STATUS_TRANSITIONS[:1] * 2),
    ]
    schema = "from_status string, to_status string, moves bigint, issue_count bigint, share double"
    assert report("status_transition_matrix", schema, issues=issues) == [
        ("Doing", "Open", 1, 1, 1),
        ("Open", None, 1, 1, 0.25),
        ("Open", "Doing", 3, 2, 0.75),
    ]


def test_epic_progress(report):
    resolved_fields = {
        "resolution": {"name": "Done"},
        "resolutiondate": december_timestamp("09T09:00"),
    }
    issues = [
        make_issue(1, 9, customfield_10006="Old name"),
        make_issue(2, 9, board_id=2, customfield_10006="Keyless entry"),
        make_issue(
            3, 1, customfield_10005="FLEET-9", customfield_10002=2.0, **resolved_fields
        ),
        make_issue(4, 2, customfield_10005="FLEET-9", customfield_10002=3.0),
        make_issue(5, 3, customfield_10005="GONE-1"),
    ]
    schema = """epic_name string, children bigint, resolved bigint, total_points double,
        resolved_points double, last_resolved timestamp_ntz"""
    assert report("epic_progress", schema, issues=issues) == [
        (None, 1, 0, 0, 0, None),
        ("Keyless entry", 2, 1, 5, 2, datetime(2024, 12, 9, 9)),
    ]


def test_outage_scope(report):
    outages = [
        outage("offered", sys_updated_on=datetime(2025, 1, 7)),
        outage("planned", cmdb_ci=None, outage_type="PLANNED"),
        outage("affecting", cmdb_ci="counter", u_affected_services=" "),
        outage("left", 0),
        outage("left", 1, cmdb_ci="", u_affected_services=""),
    ]
    schema = """outage_number string, by_offering boolean, by_planned boolean,
        by_affected boolean, in_delta boolean"""
    assert report(
        "outage_scope", schema, outages=outages, api_pages=OFFERING_PAGES
    ) == [
        ("affecting", False, False, True, False),
        ("offered", True, False, False, True),
        ("planned", False, True, False, False),
    ]


def test_outage_impact(report):
    outages = [
        outage("OUT1", u_affected_services="Counter|\xa0Counter ||Keys"),
        outage(
            "OUT2",
            u_affected_services="Counter",
            cmdb_ci="",
            end_time="07.11.2024 11:00:00",
        ),
    ]
    schema = """service_name string, outage_count bigint, causes bigint, down_seconds bigint,
        criticality string, owned_by string"""
    actual = report(
        "outage_impact", schema, outages=outages * 2, api_pages=OFFERING_PAGES
    )
    assert actual == [
        ("Counter", 2, 1, 600, "1", "Sam"),
        ("Keys", 1, 1, 600, None, None),
    ]


def test_availability_monthly(report):
    records = [
        make_availability("a", start_time="2024-08-01 00:00:00"),
        make_availability(
            "b", absolute_downtime="1970-01-01 00:00:00", scheduled_availability="100"
        ),
        make_availability("c", 0),
        make_availability("c", 1, scheduled_availability="n/a"),
        make_availability("d", display_name=None),
    ]
    schema = """parent string, report_month date, records bigint, offerings bigint,
        records_down bigint, down_seconds bigint, mean_availability double,
        worst_availability double"""
    assert report(
        "availability_monthly", schema, availability=records, api_pages=OFFERING_PAGES
    ) == [
        (None, date(2024, 8, 1), 1, 0, 1, 426, 99.5, 99.5),
        ("Desk", date(2024, 8, 1), 2, 1, 1, 426, 99.75, 99.5),
    ]


def test_availability_quarantine(report):
    record_with_two_errors = make_availability(
        "a", end_time="2024-02-30 00:00:00", scheduled_availability=".5"
    )
    records = [
        record_with_two_errors,
        record_with_two_errors,
        make_availability("a", 1),
        make_availability("b", start_time=None),
    ]
    schema = "sys_id string, sys_mod_count int, reason string, raw_value string, copies bigint"
    assert report("availability_quarantine", schema, availability=records) == [
        ("a", 0, "bad_end_time", "2024-02-30 00:00:00", 2),
        ("b", 0, "bad_start_time", None, 1),
    ]


def test_desk_plain_lines(report):
    schema = "table_name string, is_header boolean, plain_line string"
    tables = {
        "outages": [],
        "availability": [make_availability("a")],
        "api_pages": OFFERING_PAGES,
    }
    lines = report("desk_plain_lines", schema, **tables)
    assert [line for _, is_header, line in lines if not is_header] == [
        "30.08.2024 20:00:00,31.08.2024 20:00:00,Daily,Counter,Gold,426,3934,99.5",
        "Counter,1,Desk,,,Sam,,,",
        "Counter,1,Stale,,,Sam,,,",
    ]
    headers = [line.split(",") for _, is_header, line in lines if is_header]
    assert {names[0]: len(names) for names in headers} == {
        "start": 8,
        "name": 9,
        "number": 11,
    }


def test_role_table_access(report):
    lines = ["Area,Database,Role", "Sales,FLEET,reader", "Yard,,", ",Tolls,admin"]
    catalog_tables = [
        {"DatabaseName": "Fleet", "Name": name}
        for name in ("trips", "trips", "Trips", None)
    ]
    actual = report(
        "role_table_access",
        """table_name string, role_name string, grant_lines bigint, first_line bigint,
        business_area string""",
        role_lines=list(enumerate(lines)),
        api_pages=[page(1, "catalog", {"TableList": catalog_tables})],
    )
    assert actual == [
        ("Trips", "reader", 2, 1, "Sales"),
        ("trips", "reader", 2, 1, "Sales"),
    ]


def test_file_name_search(report):
    objects = [
        make_lake_file("inbound", "z/a_LIST_1", 1, datetime(2023, 11, 1)),
        make_lake_file("inbound", "ERROR/z/a_LIST_1", 2),
        make_lake_file("inbound", "a/b_list_", 4),
        make_lake_file("inbound", "a_list_/xlistx"),
        make_lake_file("inbound", "a/empty_list_", 0),
        make_lake_file("inbound", "a/old_list_", 8, datetime(2023, 10, 31, 23, 59)),
    ]
    schema = "list_no bigint, object_key string, running_bytes bigint"
    actual = report("file_name_search", schema, lake_files=objects)
    assert actual == [
        (1, "ERROR/z/a_LIST_1", 2),
        (2, "z/a_LIST_1", 3),
        (3, "a/b_list_", 7),
    ]


def test_lake_storage_rollup(report):
    sizes = {"top": 1_048_576, "a/": 0, "a//x": 1_048_575}
    objects = [make_lake_file("lake", key, size) for key, size in sizes.items()]
    schema = """folder string, depth int, object_count bigint, total_bytes bigint,
        empty_objects bigint, small_objects bigint"""
    assert report("lake_storage_rollup", schema, lake_files=objects) == [
        ("", 0, 3, 2_097_151, 1, 1),
        ("a/", 1, 2, 1_048_575, 1, 1),
        ("a//", 2, 1, 1_048_575, 0, 1),
    ]


def test_lake_partition_gaps(report):
    sizes = {
        "02/day=27": 1,
        "02/day=29": 0,
        "02/day=30": 1,
        "3/day=2": 1,
        "03/day=03": 1,
    }
    objects = [
        make_lake_file("lake", f"t/year=2024/month={partition}/x", size)
        for partition, size in sizes.items()
    ]
    actual = report(
        "lake_partition_gaps",
        "gap_start date, gap_end date, missing_days int",
        lake_files=objects,
    )
    assert actual == [(date(2024, 2, 28), date(2024, 3, 1), 3)]


def test_latest_file_schema(report):
    objects = [
        make_lake_file("lake", "t/b", footer=[("x", "int")]),
        make_lake_file(
            "lake", "t/a", footer=[("km", "int"), (None, "int"), ("at", "date")]
        ),
        make_lake_file("lake", "u/a", footer=[("x", "int")]),
        make_lake_file("lake", "u/_SUCCESS", 0, datetime(2024, 6, 2)),
    ]
    schema = "object_key string, column_count int, schema_text string"
    actual = report("latest_file_schema", schema, lake_files=objects)
    assert actual == [("t/a", 3, "km:int; at:date"), ("u/_SUCCESS", None, None)]


def test_crawler_slowdowns(report):
    durations = [*[10] * 10, -5, 30.9, 37, 44]
    runs = [
        (
            crawl_id,
            "trips",
            "COMPLETED",
            OBSERVED_AT,
            OBSERVED_AT + timedelta(seconds=duration),
        )
        for crawl_id, duration in enumerate(durations)
    ]
    schema = "crawl_id bigint, duration_seconds bigint, usual_seconds double"
    assert report("crawler_slowdowns", schema, crawl_runs=runs * 2) == [(12, 37, 12)]
