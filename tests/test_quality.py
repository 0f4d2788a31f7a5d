"""Tests for referential integrity checks and the support ticket data model."""

from datetime import datetime

from fleetlake.functions.text import whole_number
from fleetlake.quality import tickets
from fleetlake.quality.relations import ForeignKeyRelation, check_referential_integrity
from tests.records import make_df, store, collect_sorted


def test_distinguishes_null_orphan_and_ambiguous_foreign_keys(spark, tmp_path):
    stations_df = make_df(
        spark, "station string", zip([None, "1", "01", "2", "3", "3", "x"])
    )
    branches_df = make_df(spark, "code int", zip([1, 2, 2, None]))
    relation = ForeignKeyRelation(
        "branch", stations_df, "station", branches_df, "code", whole_number
    )
    summary_df = check_referential_integrity([relation], f"{tmp_path}/dangling").rows
    assert summary_df.first().asDict() == {
        "relation_name": "branch",
        "child_rows": 7,
        "null_keys": 1,
        "orphan_rows": 3,
        "orphan_keys": 2,
        "ambiguous_rows": 1,
    }
    orphan_keys_df = spark.read.parquet(f"{tmp_path}/dangling")
    assert collect_sorted(orphan_keys_df, "stored_key", "child_rows") == [
        ("3", 2),
        ("x", 1),
    ]


def test_overview_has_one_row_per_ticket_regardless_of_join_matches(spark, tmp_path):
    ticket_rows = [
        ("linked", "07", "late", "h"),
        ("blank", "8", "late", "x"),
        ("lost", "n/a"),
    ]
    history_rows = [
        ("h", 1, datetime(2025, 1, 2), "open"),
        ("h", 2, None, "closed"),
        ("h",),
    ]
    store(tmp_path, tickets.TICKETS, ticket_rows)
    store(tmp_path, tickets.COMPLAINTS, [(7, "Car"), (8, None)])
    store(tmp_path, tickets.REASONS, [("late", "Late"), (None, "Unnamed")])
    store(tmp_path, tickets.HISTORY, history_rows)
    overview_df = tickets.publish_ticket_overview(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).rows
    assert collect_sorted(overview_df) == [
        ("blank", None, "Late", 0, None, 1),
        ("linked", "Car", "Late", 3, "closed", 0),
        ("lost", None, None, 0, None, 3),
    ]
    orphan_keys = collect_sorted(spark.read.parquet(f"{tmp_path}/out/dangling"))
    assert orphan_keys == [("complaint", "n/a", 1), ("history", "x", 1)]
