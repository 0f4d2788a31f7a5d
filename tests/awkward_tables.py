"""Generate small raw tables with many nulls, ties, duplicates, boundary values and malformed text.

All data is synthetic, including the corrupted JSON and the parameter values.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from fleetlake.sources import tables
from tests import records
from tests.records import Record

EDGE_CASE_NUMBERS = (
    None,
    "",
    " 3 ",
    "+3",
    "003",
    "3.0",
    "-1",
    "0",
    "3\t",
    "x",
    "\u0663",
    "4294967297",
)
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\r\nlines",
    "Été \U0001f697",
)
SERVICES = ("Counter", "Keys", "Tolls", "Wash", "Fuel", "Gate")
EDGE_CASE_SERVICES = (
    None,
    "",
    "counter",
    " Keys",
    "Tolls\u00a0",
    "\U0001f697",
    "\uffee",
)
STATUSES = ("Open", "Doing", "Review", "Shipped", "Dropped")
DST_TRANSITIONS = (datetime(2024, 3, 31), datetime(2024, 10, 27))
UPDATE_TIMESTAMPS = tuple(datetime(2025, 1, day) for day in (5, 7, 8, 9))


class FuzzRandom(random.Random):
    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def rarely(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.95 else self.choice(edge_cases)

    def one_of(self, *values: Any) -> Any:
        return self.choice(values)

    def some(self, factory: Callable[[], Any], max_size: int) -> list | None:
        """Generate a random list that may be null, be empty or contain nulls."""
        elements = [
            self.rarely(factory(), None) for _ in range(self.randint(0, max_size))
        ]
        return self.rarely(elements, None)

    def with_copies(self, rows: list[Record]) -> list[Record]:
        return rows + self.choices(rows, k=len(rows) // 5)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = FuzzRandom(seed)
    versions = {(rng.randrange(120), rng.randrange(3)) for _ in range(240)}
    rows_by_table = {
        tables.QUOTES: rng.with_copies([_random_quote(rng) for _ in range(1500)]),
        tables.BRANCHES: [
            _random_branch(rng, code) for code in (3, 3, 3, 10, 10, 10, 11, 11, None)
        ],
        tables.VEHICLE_GROUPS: [_random_vehicle_group(rng) for _ in range(10)],
        tables.PRICE_MONITORING: [_random_watchlist_entry(rng) for _ in range(40)],
        tables.BOARDS: [_random_board(rng, board_id) for board_id in (-1, 1, 2, 3)],
        tables.ISSUES: [_random_issue(rng, fetch_seq) for fetch_seq in range(300)],
        tables.OUTAGES: rng.with_copies(
            [_random_outage(rng, *key) for key in sorted(versions)]
        ),
        tables.AVAILABILITY: rng.with_copies(
            [_random_availability_period(rng, *key) for key in sorted(versions)]
        ),
        tables.API_PAGES: [_random_page(rng, page_id) for page_id in range(150)],
        tables.LAKE_FILES: _random_lake_files(rng),
        tables.CRAWL_RUNS: rng.with_copies(
            [_random_crawl(rng, number) for number in range(300)]
        ),
        tables.ROLE_LINES: [
            (3 * number - 7, _random_role_line(rng)) for number in range(150)
        ],
    }
    outage_numbers = sorted(
        {row["outage_number"] for row in rows_by_table[tables.OUTAGES]}
    )
    rows_by_table[tables.SITE_OUTAGES] = [
        row | {"outage_id": outage_numbers.index(row["outage_number"])}
        for row in rows_by_table[tables.OUTAGES]
    ]
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for part in range(3):
            records.store(output_dir, table, rows[part::3])
    return str(output_dir)


def _random_quote(rng: FuzzRandom) -> Record:
    shop_time = datetime(2024, 12, 30) + timedelta(hours=rng.one_of(0, 1, 48, 190))
    edge_case_prices = (
        None,
        0.0,
        -5.0,
        1.005,
        2.675,
        99_999_999.995,
        1e6,
        math.inf,
        math.nan,
        3000.0,
    )
    return records.make_quote(
        pickup_station=rng.mostly("10", "11", *EDGE_CASE_NUMBERS),
        return_station=rng.rarely("10", *EDGE_CASE_NUMBERS),
        length_of_rent=rng.mostly("3", *EDGE_CASE_NUMBERS),
        competitor=rng.mostly(
            rng.one_of("Ownbrand", "Rival", "Other"), "ownbrand", "", None
        ),
        broker=rng.rarely(None, "", "\x1f", "\x1e", "[x]", *EDGE_CASE_NAMES),
        protection=rng.rarely("1", "01", "1.0", *EDGE_CASE_NUMBERS),
        shop_detail=rng.mostly(
            rng.one_of("shop_WEB", "shop_GDS"), None, "\U0001f697234_GDS!"
        ),
        original_sample_vehicle=rng.mostly("Small car", *EDGE_CASE_NAMES),
        mapped_crs=rng.mostly(
            "CDMR", None, "", "P", "CCAE", "CDAH", "CCCC", "IDAC", "CDAHE"
        ),
        point_of_sales=rng.mostly("DE", "FR", None),
        original_mileage=rng.rarely("900", *EDGE_CASE_NUMBERS),
        customer_no=rng.rarely(None, *EDGE_CASE_NUMBERS),
        original_currency=rng.mostly("USD", None),
        converted_currency=rng.mostly("EUR", "eur", None),
        pickup_date_time=rng.mostly(
            UPDATE_TIMESTAMPS[3],
            None,
            *UPDATE_TIMESTAMPS,
            DST_TRANSITIONS[0].replace(hour=1),
        ),
        shop_date_time=rng.rarely(
            shop_time, None, datetime(1969, 12, 31, 23, 59, 59, 1)
        ),
        created_at=rng.mostly(
            shop_time + timedelta(days=1, microseconds=rng.randint(0, 1)), None
        ),
        original_price=rng.mostly(55.5, *edge_case_prices),
        converted_price=rng.mostly(rng.one_of(90.0, 100.0, 110.25), *edge_case_prices),
        folder_date=records.TODAY
        - timedelta(days=rng.one_of(-1, 0, 0, 1, 4, 15, 16, 17)),
    )


def _random_branch(rng: FuzzRandom, code: int | None) -> Record:
    return records.make_branch(
        code,
        rng.one_of("DE", "DE", "US", "MC", "", None),
        brnc_name=rng.mostly("Airport", None),
        brnc_region_code=rng.mostly(1, 2, None),
        brnc_region=rng.mostly("North", None),
        brnc_pool_code=rng.mostly(5, None),
        brnc_pool_name=rng.mostly("City", None),
        sys_deleted_flg=rng.mostly(0, 1, None),
    )


def _random_vehicle_group(rng: FuzzRandom) -> tuple:
    code = rng.one_of("CDMR", "P", "CCAE", None)
    vehicle_type = rng.one_of("P", "T", "T", "V", None)
    return code, vehicle_type, rng.mostly(0, 1, None)


def _random_watchlist_entry(rng: FuzzRandom) -> tuple:
    country = rng.one_of("DE", "US", "MC", "de", "", None)
    rental_length = rng.mostly(3, 0, None)
    class_code = rng.mostly("CDMR", "", None)
    return rng.one_of("lor", "crs"), country, rental_length, class_code


def _random_board(rng: FuzzRandom, board_id: int) -> Record:
    def make_board_column() -> Record:
        statuses = rng.some(
            lambda: {"id": rng.mostly(str(rng.randint(1, 4)), *EDGE_CASE_NUMBERS)}, 3
        )
        return {"name": rng.mostly(rng.choice(STATUSES), None), "statuses": statuses}

    return records.make_board(
        board_id,
        is_kanban=board_id % 2 == 1,
        excluded_task_types=rng.one_of([], ["Epic"], [None, "Bug"]),
        board_columns=[
            make_board_column(),
            None,
            make_board_column(),
            make_board_column(),
        ],
    )


def _random_tracker_timestamp(rng: FuzzRandom) -> str | None:
    timestamp = datetime(2024, 1, 9) + timedelta(
        rng.randint(-4, 40) * 10, hours=rng.randint(0, 1)
    )
    suffix = rng.mostly(
        ".000+0000", ".5Z", ".999999Z", "Z", ".1234567Z", ".000+0100", ".1Z\n"
    )
    invalid_timestamps = ("2023-02-29T00:00:00.0Z", "2024-01-10T24:00:00.0Z")
    return rng.rarely(
        timestamp.isoformat() + suffix,
        None,
        "",
        "2024-03-31T01:30:00.0Z",
        *invalid_timestamps,
    )


def _random_issue(rng: FuzzRandom, fetch_seq: int) -> Record:
    def make_named_struct(*names: str) -> Record | None:
        raw_id = rng.mostly(str(rng.randint(1, 5)), *EDGE_CASE_NUMBERS)
        return rng.mostly(
            {"id": raw_id, "name": rng.rarely(rng.choice(names), None, "")}, None
        )

    def make_changelog_item() -> Record:
        sprint_lists = (None, "", "1", "2", "1, 2", "3,,x, 4 ", "2,2")
        return {
            "field": rng.mostly("status", "Sprint", "Sprint", "Sprint", "Status", None),
            "from_string": rng.rarely(rng.choice(STATUSES), None, ""),
            "to_string": rng.rarely(rng.choice(STATUSES), None, "Parked"),
            "from_value": rng.choice(sprint_lists),
            "to_value": rng.choice(sprint_lists),
        }

    fields = {
        "summary": rng.mostly("Fix the gate", *EDGE_CASE_NAMES),
        "customfield_10002": rng.one_of(None, 0.5, 3.0),
        "labels": rng.some(lambda: rng.choice(EDGE_CASE_NAMES), 3),
        "components": rng.some(lambda: make_named_struct("App", "Web"), 2),
        "issuetype": make_named_struct("Story", "Bug", "Epic"),
        "flagged": rng.one_of(None, True, False),
        "resolutiondate": _random_tracker_timestamp(rng),
        "resolution": rng.one_of(None, make_named_struct("Done")),
        "status": make_named_struct(*STATUSES),
        "customfield_11115": rng.mostly(None, {"value": "Live"}, {"value": None}),
        "created": _random_tracker_timestamp(rng),
        "updated": _random_tracker_timestamp(rng),
        "project": rng.rarely(
            {"key": rng.one_of("FLEET", "DESK")}, None, {"key": None}
        ),
        "customfield_10005": rng.one_of(
            None, "", "FLEET-1", "FLEET-2", "FLEET-3", "GONE-1"
        ),
        "customfield_10006": rng.mostly(f"Epic {fetch_seq}", None),
        "priority": make_named_struct("High", "Low"),
        "fix_versions": rng.some(lambda: make_named_struct("1.0", "2.0"), 2),
    }
    histories = rng.some(
        lambda: {
            "created": _random_tracker_timestamp(rng),
            "items": rng.some(make_changelog_item, 3),
        },
        5,
    )
    return records.make_issue(
        fetch_seq, rng.randrange(120), rng.one_of(-1, 1, 1, 2, 9)
    ) | {
        "issue_fields": rng.rarely(fields, None),
        "changelog": rng.rarely({"histories": histories}, None),
    }


def _fuzz_berlin_timestamp(
    rng: FuzzRandom, timestamp: datetime, fmt: str
) -> str | None:
    text = timestamp.strftime(fmt)
    return rng.rarely(
        text, None, "", "", f"{text} ", text.replace("-10", "-13"), text[1:]
    )


def _random_outage(rng: FuzzRandom, number: int, version: int) -> Record:
    def choose_service() -> str | None:
        return rng.mostly(
            rng.choice(SERVICES[: 1 + number % 6]), *EDGE_CASE_SERVICES, f"S{number}"
        )

    begin = rng.choice(DST_TRANSITIONS) + timedelta(minutes=30 * rng.randint(-60, 60))
    end = begin + timedelta(minutes=30 * rng.randint(-1, 3))
    export_json = records.make_export_json(
        rng.mostly(60, -5, 1.5, True, *EDGE_CASE_NUMBERS), rng.choice(EDGE_CASE_NAMES)
    )
    invalid_exports = (
        None,
        "",
        "{}",
        " { } ",
        "[]",
        "null",
        export_json[:-1],
        export_json + "x",
        '{"a": 1}',
    )
    return records.outage(
        f"OUT{number}",
        version,
        sys_updated_on=rng.choice(UPDATE_TIMESTAMPS)
        - timedelta(microseconds=rng.randint(0, 1)),
        cmdb_ci=choose_service(),
        outage_type=rng.mostly("Outage", "PLANNED", "planned ", None),
        begin_time=_fuzz_berlin_timestamp(rng, begin, "%d.%m.%Y %H:%M:%S"),
        end_time=_fuzz_berlin_timestamp(rng, end, "%d.%m.%Y %H:%M:%S"),
        task_number=rng.choice(EDGE_CASE_NAMES),
        short_description=rng.one_of(
            "a=1&b=2 c= d", "k=\u00a0v k==v\u2003w", "#x", *EDGE_CASE_NAMES
        ),
        u_affected_services=rng.mostly(
            None, "", " | ", f"S{number // 3}|{choose_service()} | Keys|Keys"
        ),
        u_custom_export_fields=rng.mostly(export_json, *invalid_exports),
    )


def _random_availability_period(rng: FuzzRandom, number: int, version: int) -> Record:
    boundary_times = (
        datetime(2023, 11, 14, 23, 59, 58),
        datetime(2023, 11, 14, 23, 59, 59),
        *UPDATE_TIMESTAMPS,
    )
    start = rng.mostly(
        rng.choice(DST_TRANSITIONS) - timedelta(days=rng.randint(0, 1)), *boundary_times
    )
    end = start + timedelta(hours=rng.mostly(24, 0, -3, 2.5, 9000))
    downtime = datetime(1970, 1, 1) + timedelta(seconds=rng.mostly(0, -1, 1800, 90_000))
    name = rng.choice(SERVICES)
    return records.make_availability(
        f"id{number}",
        version,
        sys_updated_on=rng.choice(UPDATE_TIMESTAMPS)
        - timedelta(microseconds=rng.randint(0, 1)),
        start_time=_fuzz_berlin_timestamp(rng, start, "%Y-%m-%d %H:%M:%S"),
        end_time=_fuzz_berlin_timestamp(rng, end, "%Y-%m-%d %H:%M:%S"),
        period_type=rng.mostly(
            "daily", "DAILY", "da\u0131ly", "last 30 DAYS", "", None
        ),
        display_name=rng.mostly(
            f"{name} | Gold", None, "", "|", name, f" {name}\u00a0|\tA |B"
        ),
        absolute_downtime=_fuzz_berlin_timestamp(rng, downtime, "%Y-%m-%d %H:%M:%S"),
        scheduled_availability=rng.mostly(
            "99.5", "100", "007.25", "1e2", ".5", "5.", "-1", None
        ),
    )


def _random_page(rng: FuzzRandom, page_id: int) -> Record:
    def make_sprint() -> Record:
        timestamps = {
            name: _random_tracker_timestamp(rng)
            for name in ("startDate", "endDate", "completeDate")
        }
        sprint_id = rng.mostly(rng.randint(1, 5), 1.5, True, *EDGE_CASE_NUMBERS)
        return {
            "id": sprint_id,
            "name": rng.mostly(f"Sprint {page_id}", 7, *EDGE_CASE_NAMES),
            **timestamps,
        }

    def make_offering() -> Record:
        name = rng.mostly(
            rng.one_of(*SERVICES, f"S{rng.randrange(30)}"), *EDGE_CASE_SERVICES
        )
        parent = rng.one_of(None, "", "Group", *SERVICES, f"S{rng.randrange(30)}")
        return {
            "name": name,
            "parent": parent,
            "owned_by": rng.choice(EDGE_CASE_NAMES),
            "cost_center": 7,
        }

    def make_catalog_table() -> Record:
        columns = rng.some(lambda: dict(zip(("Name", "Type"), _random_column(rng))), 4)
        name = rng.mostly(
            rng.one_of("trips", "cars", "unused"), "../up", *EDGE_CASE_NAMES
        )
        return {
            "DatabaseName": rng.mostly("Fleet", "", None),
            "Name": name,
            "Columns": columns,
        }

    endpoint, list_key, make_record = rng.one_of(
        ("sprints", "values", make_sprint),
        ("offerings", "result", make_offering),
        ("catalog", "TableList", make_catalog_table),
    )
    items = [
        rng.rarely(make_record(), None, 5, "{}", [], {})
        for _ in range(rng.randint(1, 4))
    ]
    body = json.dumps({list_key: items}, indent=rng.one_of(None, 1))
    error_bodies = (
        {"error": None, list_key: items},
        {"errorMessages": ["Too many requests"]},
    )
    malformed_bodies = (
        None,
        "",
        "<html>",
        "[]",
        body[:-1],
        body + "}",
        {list_key: None},
        {list_key: "[]"},
    )
    return records.page(
        page_id,
        rng.rarely(endpoint, "other"),
        rng.mostly(body, {}, {list_key: []}, *error_bodies, *malformed_bodies),
        fetch_id=rng.randrange(20),
        board_id=rng.one_of(1, 1, 2, 9, None),
    )


def _random_column(rng: FuzzRandom) -> tuple:
    name = rng.mostly(rng.one_of("id", "km", "plate no"), "ID", "", None)
    return name, rng.mostly("string", "bigint", "double", None)


def _random_lake_files(rng: FuzzRandom) -> list[Record]:
    def make_partition_path() -> str:
        day = date(2025, 1, rng.one_of(1, 2, 5, 7, 8))
        malformed_paths = (
            "",
            "year=2025/month=1/day=3/",
            "year=2025/month=02/day=30/",
            "x//",
        )
        return rng.mostly(f"{day:year=%Y/month=%m/day=%d}/", *malformed_paths)

    def make_object() -> Record:
        bucket = rng.choice(
            3 * ["inbound", "lake"]
            + [
                "processed",
                "hold",
                "legacy-in",
                "legacy-out",
                "prices-prod",
                "prices-dev",
            ]
        )
        prefix = rng.mostly(
            rng.one_of("quotes/", "trips/", "cars/"), "", "/", 'a "b".é/'
        )
        dates = (
            "2025-01-07",
            "2025-02-30 2025-01-07",
            "2024_12_31",
            "9999_12_31",
            "2023_02_29",
        )
        stem = rng.one_of("a_LIST_", "b-b", "c") + rng.one_of("", "-1", *dates)
        file_name = rng.rarely(
            stem + rng.one_of(".csv", "_timestamp=1.csv", "_timestamp=2"), ""
        )
        error_prefix = rng.mostly("", "ERROR/") if prefix == "trips/" else ""
        footer = rng.rarely(
            [_random_column(rng) for _ in range(rng.randint(0, 4))], None
        )
        return records.make_lake_file(
            bucket,
            error_prefix + prefix + make_partition_path() + file_name,
            rng.mostly(rng.randint(1, 99), 0, 1_048_575, 1_048_576),
            datetime(2023, 11, 1) + timedelta(milliseconds=700 * rng.randint(-2, 20)),
            footer if bucket == "lake" else None,
        )

    objects = [make_object() for _ in range(1200)]
    return list(
        {(obj["bucket_name"], obj["object_key"]): obj for obj in objects}.values()
    )


def _random_crawl(rng: FuzzRandom, number: int) -> tuple:
    start = datetime(2024, 5, 1) + timedelta(
        days=rng.randint(-2, 31), microseconds=number % 2
    )
    end = start + timedelta(seconds=rng.mostly(10, 0, -0.5, -20, 30, 30.9, 31, 500))
    state = rng.mostly("COMPLETED", "completed", None)
    crawler = rng.mostly("busy", "", 'a,"b"')
    return number, crawler, state, rng.rarely(start, None), rng.rarely(end, None)


def _random_role_line(rng: FuzzRandom) -> str:
    edge_cases = (
        '""',
        " ",
        "\u00a0Pad\t",
        '"a,b"',
        '"say ""hi"""',
        'x"y',
        '"open',
        '"a" ',
        "ÉTÉ",
    )
    cells = [
        rng.mostly(rng.one_of("", "", "FLEET", "Sales"), *edge_cases) for _ in range(4)
    ]
    return ",".join(cells[: rng.mostly(3, 1, 2, 4)])
