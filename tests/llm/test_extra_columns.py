"""Test that extra input columns do not affect operator results."""

import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetlake.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality_rules,
    sharding,
)
from fleetlake.operators import best_rows, ordered
from tests.llm.corpus import prose
from tests.records import make_df, collect_sorted

INPUT_SCHEMA = "doc_id bigint, text string, source string, length bigint"
PASSTHROUGH_COLUMNS = {
    "meta.origin": "'crawl'",
    "two words": "array(1, NULL)",
    "back`tick": "named_struct('a', 1)",
    "headers": "map('server', 'any')",
    "payload": """parse_json('{"a": 1}')""",
}


def judge(rows: DataFrame) -> DataFrame:
    return quality_rules.apply_quality_rules(
        quality_rules.compute_quality_signals(rows)
    )


def decontaminate(rows: DataFrame) -> DataFrame:
    benchmark_df = make_df(
        rows.sparkSession, "item_id bigint, text string", [(1, prose(12, seed=1))]
    )
    return decontamination.find_contamination(rows, benchmark_df)


def shard(rows: DataFrame) -> DataFrame:
    return sharding.assign_shards(rows, 2)


def pack(rows: DataFrame) -> DataFrame:
    return packing.pack_pieces(rows, capacity=8)


def find_candidate_column_names(*modules) -> set[str]:
    """Return string literals in the modules' source that could name an intermediate column."""
    code = "".join(
        Path(module.__file__).read_text(encoding="utf-8") for module in modules
    )
    return set(re.findall(r'"([a-z_]+)"', code))


@pytest.mark.parametrize(
    "operator, modules, results",
    [
        (
            judge,
            [quality_rules],
            ["n_words", "n_repeat_words", "host_failure_rate", "kept"],
        ),
        (decontaminate, [decontamination], ["n_words", "n_hit"]),
        (jaccard_join.keep_one_per_class, [jaccard_join, best_rows], ["text"]),
        (shard, [sharding, ordered], ["shard", "slot"]),
        (pack, [packing], ["length", "offset"]),
    ],
)
def test_extra_columns_pass_through_without_affecting_results(
    crowded_spark, operator: Callable[[DataFrame], DataFrame], modules, results
):
    texts = [prose(60, seed=1), prose(60, seed=1) + " more", prose(60, seed=2), None]
    rows = [(doc_id, text, "example.org", 5) for doc_id, text in enumerate(texts)]
    input_df = make_df(crowded_spark, INPUT_SCHEMA, rows + rows[:1])
    colliding_names = sorted(
        find_candidate_column_names(*modules).difference(input_df.columns)
    )
    wide_df = input_df.select(
        "*",
        *(lit("extra").alias(name.upper()) for name in colliding_names),
        *(F.expr(expr).alias(name) for name, expr in PASSTHROUGH_COLUMNS.items()),
    )
    result_df = operator(wide_df)
    assert collect_sorted(result_df, "doc_id", *results) == collect_sorted(
        operator(input_df), "doc_id", *results
    )
    assert set(PASSTHROUGH_COLUMNS) <= set(result_df.columns)
