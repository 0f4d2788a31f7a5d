"""Tests for the generic operators against brute-force results on skewed inputs."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lag, last, lead, row_number

from fleetlake.operators import graphs, ordered, quantiles
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.changes import apply_changes, compute_changes, upsert
from fleetlake.operators.intervals import merge_intervals, with_covered_seconds
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups
from fleetlake.operators.packing import PackedTextColumns
from tests.records import make_df, collect_sorted

KEYS = ["hot"] * 6 + ["a", "", None]
START = datetime(2024, 1, 1)


def timestamp_at(offset_seconds: int) -> datetime:
    return START + timedelta(seconds=offset_seconds)


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings():
    rng = random.Random(1)
    values = [None, None, None, -3, 1, 2, 7, 20]
    return [(rng.choice(KEYS), number, rng.choice(values)) for number in range(200)]


def test_top_n_per_key_returns_full_rows_and_groups_null_keys(spark):
    df = make_df(
        spark, "key string, rank int", [(None, 2), (None, 1), (None, 3), ("a", 9)]
    )
    assert collect_sorted(top_n_per_key(df, ["key"], [desc("rank")])) == [
        (None, 3),
        ("a", 9),
    ]
    assert collect_sorted(top_n_per_key(df, ["key"], ["rank"], keep=2)) == [
        (None, 1),
        (None, 2),
        ("a", 9),
    ]


def test_top_n_per_key_preserves_columns_colliding_with_internal_names(spark):
    schema = "key string, _RANK int, _rank_ int, _key_hash int"
    df = make_df(spark, schema, [("a", 9, 8, 7), ("a", 6, 5, 4)])
    assert collect_sorted(top_n_per_key(df, ["key"], ["_RANK"])) == [("a", 6, 5, 4)]


def test_tie_breakers_order_rows_without_embedding_values_in_plan(
    crowded_spark, capsys
):
    sorted_rows = [(number // 3, f"wide text {number:02}") for number in range(60)]
    df = make_df(crowded_spark, "number int, text string", sorted_rows[::-1])
    groups = OrderedGroups.of(df, [], ["number"], then_by=["text"])
    groups.sliced.explain(extended=True)
    assert groups.is_cut is not None and "wide text" not in capsys.readouterr().out
    numbered_df = groups.scan(position=ordered.row_number()).rows
    assert collect_sorted(numbered_df) == [
        (*row, position) for position, row in enumerate(sorted_rows, 1)
    ]


def test_lookup_join_is_null_safe_only_when_enabled(either_spark):
    df = make_df(either_spark, "key string", [("a",), (None,)])
    lookup_df = make_df(either_spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("a", 1),
    ]
    assert collect_sorted(lookup_join(df, lookup_df, ["key"], match_nulls=True)) == [
        (None, 2),
        ("a", 1),
    ]


def test_packed_text_columns_round_trip_without_collisions(spark):
    values = [None, "", "a", "\x1f", "\x1e", "a\x1f", "]", '["a","a"]']
    pairs_df = make_df(
        spark, "x string, y string", [(x, y) for x in values for y in values]
    )
    packer = PackedTextColumns("both", ["x", "y"])
    assert packer.pack(pairs_df).distinct().count() == len(values) ** 2
    assert collect_sorted(packer.unpack(packer.pack(pairs_df))) == collect_sorted(
        pairs_df
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_sliced_scans_match_native_window_functions(either_spark, readings, keys):
    df = make_df(either_spark, "key string, number int, value int", readings)
    sliced = OrderedGroups.of(df, keys, ["number"]).scan(
        position=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        highest=ordered.preceding_max("value"),
        filled=ordered.forward_fill("value"),
        before=ordered.previous("value"),
        after=ordered.lead_value("value"),
        recent=ordered.preceding_values("number", 30),
    )
    window = Window.partitionBy(*keys).orderBy("number")
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last("value", ignorenulls=True).over(window),
        lag("value").over(window),
        lead("value").over(window),
        collect_list("number").over(window.rowsBetween(-30, -1)),
    )
    assert collect_sorted(sliced.rows) == collect_sorted(expected_df)


def test_scan_skips_slices_emptied_by_filter(crowded_spark):
    df = make_df(crowded_spark, "number int", [(number,) for number in range(100)])
    filtered_groups = OrderedGroups.of(df, [], ["number"]).where(
        col("number").isin(1, 50, 98)
    )
    actual_df = filtered_groups.scan(after=ordered.lead_value("number")).rows
    assert collect_sorted(actual_df) == [(1, 50), (50, 98), (98, None)]


def test_skewed_group_is_split_into_small_slices(spark):
    df = spark.range(240_000).selectExpr("id", "if(id % 3 > 0, 0, id) AS key")
    slice_counts_df = (
        OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 60_000


def test_quantiles_are_exact(either_spark, readings):
    df = make_df(either_spark, "key string, number int, value int", readings)
    scaled_df = df.withColumn("value", col("value") * (col("number") % 9))
    actual_df = (
        quantiles.compute_distribution(scaled_df, ["key"], "value")
        .groupBy("key")
        .agg(quantiles.median("value"), quantiles.quantile("value", 90))
    )
    values_by_key = defaultdict(list)
    for key, value in collect_sorted(scaled_df.dropna(subset="value"), "key", "value"):
        values_by_key[key].append(value)
    assert collect_sorted(actual_df) == [
        (key, statistics.median(values), values[math.ceil(len(values) * 9 / 10) - 1])
        for key, values in values_by_key.items()
    ]


def test_merges_overlapping_and_adjacent_intervals(either_spark):
    intervals = [
        (0, 100),
        (10, 20),
        (30, 40),
        (50, 60),
        (100, 110),
        (111, 111),
        (111, 120),
        (200, 201),
    ]
    intervals_df = make_df(
        either_spark,
        "key string, begin timestamp_ntz, end timestamp_ntz, members int",
        [("a", timestamp_at(begin), timestamp_at(end), 1) for begin, end in intervals]
        + [(None, timestamp_at(5), timestamp_at(6), 3)],
    )
    assert collect_sorted(merge_intervals(intervals_df, ["key"])) == [
        (None, timestamp_at(5), timestamp_at(6), 3, None),
        ("a", timestamp_at(0), timestamp_at(110), 5, None),
        ("a", timestamp_at(111), timestamp_at(120), 2, timestamp_at(110)),
        ("a", timestamp_at(200), timestamp_at(201), 1, timestamp_at(120)),
    ]


def test_covered_seconds_match_brute_force_count(either_spark):
    rng = random.Random(2)
    intervals = [(begin, begin + rng.randint(0, 9)) for begin in range(0, 200, 10)]
    covered_seconds = {
        second for begin, end in intervals for second in range(begin, end)
    }
    periods = {
        (rng.choice(KEYS), rng.randint(-9, 210), rng.randint(-9, 210))
        for _ in range(80)
    }
    schema = "key string, begin timestamp_ntz, end timestamp_ntz"
    actual_df = with_covered_seconds(
        make_df(
            either_spark,
            schema,
            [
                (key, timestamp_at(begin), timestamp_at(end))
                for key, begin, end in periods
            ],
        ),
        make_df(
            either_spark,
            schema,
            [
                ("hot", timestamp_at(begin), timestamp_at(end))
                for begin, end in intervals
            ],
        ),
        ["key"],
    )
    assert set(collect_sorted(actual_df)) == {
        (
            key,
            timestamp_at(begin),
            timestamp_at(end),
            len(covered_seconds & set(range(begin, end))) if key == "hot" else 0,
        )
        for key, begin, end in periods
    }


def test_applying_changes_produces_new_state_and_is_idempotent(spark):
    schema = "key string, value double"
    old_df = make_df(
        spark, schema, [(None, 1.0), ("same", None), ("gone", 2.0), ("emptied", 3.0)]
    )
    new_df = make_df(
        spark, schema, [(None, 5.0), ("same", None), ("fresh", None), ("emptied", None)]
    )
    changes_df = compute_changes(old_df, new_df, ["key"])
    assert collect_sorted(changes_df, "key", "change_kind") == [
        (None, "update"),
        ("emptied", "update"),
        ("fresh", "insert"),
        ("gone", "delete"),
    ]
    assert collect_sorted(apply_changes(old_df, changes_df, ["key"])) == collect_sorted(
        new_df
    )
    assert collect_sorted(apply_changes(new_df, changes_df, ["key"])) == collect_sorted(
        new_df
    )
    assert set(collect_sorted(upsert(old_df, new_df, ["key"]))) == {
        *collect_sorted(new_df),
        ("gone", 2.0),
    }


@pytest.fixture
def parents():
    """Return a node-to-parent mapping.

    Contains random edges, a long chain, a long cycle with a tail, a self-loop and a hub node.
    """
    rng = random.Random(3)
    parent_by_node = {node: rng.choice([None, *range(40)]) for node in range(40)}
    parent_by_node |= {node: node + 1 for node in range(100, 140)} | {140: None}
    parent_by_node |= {node: node + 1 for node in range(200, 230)} | {230: 209}
    return parent_by_node | {300: 300} | {node: 105 for node in range(400, 450)}


def trace_ancestors(node, parents):
    chain = []
    while node is not None and node not in chain:
        chain.append(node)
        node = parents.get(node)
    return chain, node is not None


def test_resolve_roots_matches_ancestor_traversal(spark, parents):
    parents[500] = 999
    expected = []
    for node in sorted(parents):
        chain, has_cycle = trace_ancestors(node, parents)
        root_and_depth = (None, None) if has_cycle else (chain[-1], len(chain) - 1)
        expected.append((node, *root_and_depth, has_cycle))
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert collect_sorted(graphs.resolve_roots(edges_df)) == expected


def test_subtree_totals_count_each_node_once_even_with_cycles(spark, parents):
    expected = defaultdict(int)
    for node in parents:
        for ancestor in trace_ancestors(node, parents)[0]:
            expected[ancestor] += node
    nodes = [(node, parent, node) for node, parent in parents.items()]
    weighted_df = make_df(spark, "node int, parent int, weight bigint", nodes)
    assert (
        dict(
            collect_sorted(
                graphs.compute_subtree_totals(weighted_df, ["weight"]), "node", "weight"
            )
        )
        == expected
    )


@pytest.mark.parametrize("random_edges", [20, 40, 150])
def test_connected_components_match_naive_union_find(spark, random_edges):
    rng = random.Random(random_edges)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(random_edges)]
    for path in (rng.sample(range(100, 200), 60), range(200, 300)):
        edges += zip(path, path[1:])
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    actual_df = graphs.connected_components(make_df(spark, "a int, b int", edges))
    assert collect_sorted(actual_df) == sorted(expected.items())
