"""Command-line interface: ``python -m fleetlake NAME --option value``.

Each job and query is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from fleetlake.catalog import jobs as catalog_jobs
from fleetlake.catalog import queries as catalog_queries
from fleetlake.catalog.repair import repair_as_text
from fleetlake.desk import jobs as desk_jobs
from fleetlake.desk import queries as desk_queries
from fleetlake.desk.daily_run import run_service_desk
from fleetlake.errors import JobError
from fleetlake.files import dispatch, storage
from fleetlake.files import queries as file_queries
from fleetlake.files.dev_sample import refresh_dev_sample
from fleetlake.files.relayout import relayout_by_date
from fleetlake.files.routes import reconcile_routes
from fleetlake.plans.metrics import JobResult
from fleetlake.pricing import jobs as price_jobs
from fleetlake.pricing import queries as price_queries
from fleetlake.quality import queries as quality_queries
from fleetlake.quality.tickets import publish_ticket_overview
from fleetlake.session import build_session, local_settings
from fleetlake.sinks.retention import list_expired_versions
from fleetlake.sinks.tables import CSV, JSON_LINES, PARQUET, publish
from fleetlake.sources.manifest import list_files
from fleetlake.streaming import desk as desk_streams
from fleetlake.streaming import prices as price_streams
from fleetlake.streaming import queries as stream_queries
from fleetlake.streaming.files import track_deliveries
from fleetlake.streaming.tracker import track_status_history
from fleetlake.tracker import jobs as tracker_jobs
from fleetlake.tracker import queries as tracker_queries
from fleetlake.tracker.board_documents import import_board_documents

JOBS = (
    price_jobs.store_quotes_by_day,
    price_jobs.report_day_window,
    price_jobs.publish_full_mart,
    price_jobs.publish_limited_mart,
    price_jobs.publish_price_marts,
    price_jobs.export_countries,
    price_jobs.relayout_by_shop_day,
    price_jobs.store_best_prices,
    price_jobs.update_best_prices,
    tracker_jobs.import_issue_documents,
    tracker_jobs.import_sprint_documents,
    import_board_documents,
    tracker_jobs.run_board_marts,
    tracker_jobs.rebuild_board_marts,
    tracker_jobs.load_sprints,
    tracker_jobs.validate_issues,
    tracker_jobs.archive_issues,
    tracker_jobs.load_issue_statuses,
    tracker_jobs.reload_open_issues,
    run_service_desk,
    desk_jobs.load_outages,
    desk_jobs.load_availability,
    desk_jobs.load_offerings,
    desk_jobs.store_outages,
    desk_jobs.merge_outage_delta,
    desk_jobs.quarantine_outages,
    desk_jobs.export_outages_csv,
    list_files,
    storage.list_bucket,
    storage.copy_planned_files,
    dispatch.emit_backlog_events,
    dispatch.emit_legacy_events,
    dispatch.drain_backlog,
    reconcile_routes,
    relayout_by_date,
    refresh_dev_sample,
    list_expired_versions,
    catalog_jobs.list_footer_columns,
    catalog_jobs.report_schema_drift,
    catalog_jobs.report_folder_drift,
    repair_as_text,
    catalog_jobs.refresh_catalog,
    catalog_jobs.write_ingestion_configs,
    catalog_jobs.report_crawler_durations,
    catalog_jobs.convert_role_sheet,
    publish_ticket_overview,
    price_streams.track_best_offers,
    price_streams.monitor_quote_hours,
    desk_streams.append_outages,
    desk_streams.upsert_availability,
    desk_streams.detect_outage_bursts,
    track_deliveries,
    track_status_history,
)

QUERIES = {
    name: function
    for module in (
        price_queries,
        tracker_queries,
        desk_queries,
        file_queries,
        catalog_queries,
        quality_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
COMMANDS = (*JOBS, *QUERIES.values())

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON_LINES)}
_VALUE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, functions: Sequence[Callable] = COMMANDS
) -> int:
    """Run one command. A job prints its metrics as JSON; a query shows or saves its rows."""
    options = vars(build_parser(functions).parse_args(argv))
    command = options.pop("command")
    local_memory = options.pop("local")
    save_to = options.pop("save_to")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    if local_memory:
        settings = local_settings(os.cpu_count(), local_memory)
        spark = build_session(command.__name__, "local[*]", settings)
    else:
        spark = build_session(command.__name__)
    try:
        result = command(spark, **options)
    except JobError as error:
        print(f"{command.__name__} failed: {error}", file=sys.stderr)
        return 1

    is_job = isinstance(result, JobResult)
    if save_to:
        publish(
            result.rows if is_job else result, save_to, file_format=_FORMATS[save_as]
        )
    if is_job:
        print(json.dumps(result.metrics))
    elif not save_to:
        result.show()
    return 0


def build_parser(functions: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetlake", description="Jobs and queries of the data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, function)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    command.set_defaults(command=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
        )
    command.add_argument(
        "--local", metavar="MEMORY", help="run on this machine, with 8g or so"
    )
    command.add_argument(
        "--save-to", help="location at which to publish the returned rows"
    )
    command.add_argument("--save-as", choices=_FORMATS, default=PARQUET.name)


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    settings = {"type": _VALUE_PARSERS.get(value_type, value_type)}
    if get_origin(annotation) is Sequence:
        settings["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**settings, "required": True}
    return {**settings, "default": parameter.default, "help": "default: %(default)s"}
