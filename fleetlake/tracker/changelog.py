"""Extract status transitions, status intervals and sprint assignments from issue changelogs.

The changelog is nested in the issue's row, so parsing uses array functions and needs no shuffle.
Entries are read in array order, which is not chronological; null changelogs and item arrays are
treated as empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetlake.functions.columns import ColumnOrName, let, alias_columns
from fleetlake.functions.text import whole_number
from fleetlake.functions.times import tracker_time
from fleetlake.operators.best_rows import top_n_per_key

BOARD_ISSUE_KEY = ("board_id", "issue_id")
GLOBAL_ISSUE_KEY = ("issue_id",)


def get_latest_issues(
    issues: DataFrame, keys: Sequence[str], **columns: ColumnOrName
) -> DataFrame:
    """Return the keys, ``fetch_seq`` and ``columns`` of the latest fetched record for each issue.

    Columns are projected before deduplication to avoid shuffling the large nested fields.
    """
    projected = issues.select(*keys, "fetch_seq", *alias_columns(columns))
    return top_n_per_key(projected, keys, [desc("fetch_seq")])


def status_changes() -> Column:
    """Return an array of ``from_status``, ``to_status`` and ``changed_at`` (string) structs.

    Entries that leave the status name unchanged are skipped.
    """

    def is_status_change(item: Column) -> Column:
        return (item["field"] == "status") & ~item["from_string"].eqNullSafe(
            item["to_string"]
        )

    def build_change(history: Column, item: Column) -> Column:
        return struct(
            item["from_string"].alias("from_status"),
            item["to_string"].alias("to_status"),
            history["created"].alias("changed_at"),
        )

    return _extract_changelog_items(is_status_change, build_change)


def status_intervals() -> Column:
    """Return an array of ``status_name``, ``stay_from``, ``stay_to`` and ``is_last`` structs.

    The first interval starts at issue creation, in the first change's ``from_status``. Each
    interval ends when the next one starts. The result is null if there are no status changes.
    """

    def build_entry(status: Column, raw_timestamp: Column) -> Column:
        return struct(
            status.alias("status_name"), tracker_time(raw_timestamp).alias("stay_from")
        )

    def build_entries(changes: Column) -> Column:
        initial = build_entry(changes[0]["from_status"], col("issue_fields.created"))
        subsequent = transform(
            changes,
            lambda change: build_entry(change["to_status"], change["changed_at"]),
        )
        return when(size(changes) > 0, concat(array(initial), subsequent))

    def close_intervals(entries: Column) -> Column:
        def with_end_time(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            interval = entry.withField("stay_to", next_entry["stay_from"])
            return interval.withField("is_last", next_entry.isNull())

        return transform(entries, with_end_time)

    return let(let(status_changes(), build_entries), close_intervals)


def sprint_mentions() -> Column:
    """Return sprint IDs in changelog order, with each change's old IDs before its new ones."""

    def concat_sprint_ids(_: Column, item: Column) -> Column:
        return concat_ws(",", item["from_value"], item["to_value"])

    return _parse_sprint_ids(
        array_join(_extract_changelog_items(_is_sprint_change, concat_sprint_ids), ",")
    )


def sprint_assignments() -> Column:
    """Return the issue's ``sprints`` after each sprint change, sorted by the timestamp ``at``.

    Changes without a parseable timestamp are dropped.
    """

    def build_assignment(history: Column, item: Column) -> Column:
        sprint_ids = _parse_sprint_ids(coalesce(item["to_value"], lit("")))
        return struct(
            *alias_columns(
                {"at": tracker_time(history["created"]), "sprints": sprint_ids}
            )
        )

    def with_index(assignment: Column, index: Column) -> Column:
        return struct(
            *alias_columns(
                {
                    "at": assignment["at"],
                    "place": index,
                    "sprints": assignment["sprints"],
                }
            )
        )

    assignments = F.filter(
        _extract_changelog_items(_is_sprint_change, build_assignment),
        lambda x: x["at"].isNotNull(),
    )
    return sort_array(transform(assignments, with_index))


def _is_sprint_change(item: Column) -> Column:
    return item["field"] == "Sprint"


def _parse_sprint_ids(ids_csv: Column) -> Column:
    return array_compact(
        transform(split(ids_csv, ","), lambda raw_id: whole_number(raw_id))
    )


def active_sprint(sprint_ids: ColumnOrName) -> Column:
    """Return the last referenced sprint ID, even if that change removed the issue from it."""
    return try_element_at(sprint_ids, lit(-1))


def _extract_changelog_items(
    predicate: Callable[[Column], Column], map_item: Callable[[Column, Column], Column]
) -> Column:
    """Return a flat array of ``map_item(history, item)`` for all items matching ``predicate``."""

    def extract_items(history: Column) -> Column:
        return transform(
            F.filter(history["items"], predicate), lambda item: map_item(history, item)
        )

    return flatten(array_compact(transform("changelog.histories", extract_items)))
