"""Test data factories and helpers. All names, texts and numbers are synthetic."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.sources.tables import RawTable

TODAY = date(2025, 1, 8)
Record = dict[str, Any]


def make_arrow_table(schema: str, rows: Iterable[Record | tuple]) -> pyarrow.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Record | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def store(folder: Path, table: RawTable, rows: Iterable[Record | tuple]) -> str:
    """Append rows to a raw table under `folder` as one Parquet file and return the table path."""
    location = Path(table.location(str(folder)))
    location.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        make_arrow_table(table.schema, rows), location / f"{uuid.uuid4().hex}.parquet"
    )
    return str(location)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[..., Column],
    schema: str,
    inputs: Iterable,
) -> list:
    """Evaluate a column expression for each input. Pass multi-column inputs as tuples."""
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return [value for (value,) in df.select(expression(*df.columns)).collect()]


def read_visible_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of all non-hidden files, keyed by path relative to `folder`."""
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in sorted(Path(folder).rglob("*"))
        if file.is_file() and file.name[0] not in "._"
    }


def make_quote(**changes: Any) -> Record:
    return {
        "pickup_station": "10",
        "return_station": "10",
        "length_of_rent": "3",
        "competitor": "Ownbrand",
        "protection": "1",
        "shop_detail": "shop_WEB",
        "mapped_scrs": "C",
        "mapped_crs": "CDMR",
        "point_of_sales": "DE",
        "converted_currency": "EUR",
        "pickup_date_time": datetime(2025, 1, 20, 9),
        "return_date_time": datetime(2025, 1, 23, 9),
        "shop_date_time": datetime(2025, 1, 7, 6),
        "created_at": datetime(2025, 1, 7, 8),
        "converted_price": 100.0,
        "folder_date": date(2025, 1, 7),
        **changes,
    }


def make_branch(code: int | None, country: str | None, **changes: Any) -> Record:
    return {
        "brnc_code": code,
        "brnc_country_code_iso": country,
        "sys_deleted_flg": 0,
        **changes,
    }


def make_board(
    board_id: int, columns: dict[str, Sequence[str]] | None = None, **changes: Any
) -> Record:
    board_columns = [
        {"name": name, "statuses": [{"id": status} for status in statuses]}
        for name, statuses in (columns or {}).items()
    ]
    return {
        "board_id": board_id,
        "board_name": f"Board {board_id}",
        "is_kanban": False,
        "page_limit": 50,
        "excluded_task_types": [],
        "filter_id": "1",
        "board_columns": board_columns,
        **changes,
    }


def make_issue(
    fetch_seq: int,
    issue_id: int,
    board_id: int = 1,
    log: Sequence[Record] = (),
    **fields: Any,
) -> Record:
    defaults = {
        "summary": f"Issue {issue_id}",
        "issuetype": {"name": "Story"},
        "project": {"key": "FLEET"},
        "created": "2024-12-02T09:00:00.000+0000",
    }
    return {
        "fetch_seq": fetch_seq,
        "issue_id": issue_id,
        "board_id": board_id,
        "issue_key": f"FLEET-{issue_id}",
        "issue_fields": defaults | fields,
        "changelog": {"histories": list(log)},
    }


def make_status_change(
    changed_at: str, from_status: str | None, to_status: str | None
) -> Record:
    item = {"field": "status", "from_string": from_status, "to_string": to_status}
    return {"created": f"{changed_at}:00.000+0000", "items": [item]}


def make_sprint_change(
    from_value: str | None, to_value: str | None, changed_at: str = "2024-12-02T10:00"
) -> Record:
    item = {"field": "Sprint", "from_value": from_value, "to_value": to_value}
    return {"created": f"{changed_at}:00.000+0000", "items": [item]}


def make_export_json(
    duration_seconds: Any = 600, workstation: str | None = "desk-7"
) -> str:
    fields = {
        "task_number.cmdb_ci": "Counter",
        "task_number.short_description": "No connection",
        "task_number.ref_incident.u_workstation": workstation,
        "duration_seconds": duration_seconds,
    }
    return json.dumps(fields)


def outage(number: str, version: int = 0, **changes: Any) -> Record:
    return {
        "outage_number": number,
        "sys_mod_count": version,
        "sys_updated_on": datetime(2024, 11, 8),
        "cmdb_ci": "Counter",
        "outage_type": "Outage",
        "begin_time": "07.11.2024 11:50:00",
        "end_time": "07.11.2024 12:00:00",
        "task_number": "INC0000042",
        "u_custom_export_fields": make_export_json(),
        **changes,
    }


def make_availability(sys_id: str, version: int = 0, **changes: Any) -> Record:
    return {
        "sys_id": sys_id,
        "sys_mod_count": version,
        "sys_updated_on": datetime(2025, 1, 8, 3),
        "start_time": "2024-08-30 22:00:00",
        "end_time": "2024-08-31 22:00:00",
        "period_type": "daily",
        "display_name": "Counter | Gold",
        "absolute_downtime": "1970-01-01 00:07:06",
        "scheduled_downtime": "1970-01-01 01:05:34",
        "scheduled_availability": "99.5",
        **changes,
    }


def page(
    page_id: int, endpoint: str, body: Any, fetch_id: int = 1, board_id: Any = None
) -> Record:
    return {
        "page_id": page_id,
        "fetch_id": fetch_id,
        "endpoint": endpoint,
        "board_id": board_id,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_lake_file(
    bucket: str,
    key: str,
    size: int = 10,
    modified: datetime = datetime(2024, 6, 1),
    footer: Iterable[tuple] | None = None,
) -> Record:
    return {
        "bucket_name": bucket,
        "object_key": key,
        "size_bytes": size,
        "last_modified": modified,
        "footer": footer
        and [{"name": name, "type": data_type} for name, data_type in footer],
    }
