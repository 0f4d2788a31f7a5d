"""Test jump consistent hashing and shard assignment."""

from collections import Counter

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, expr

from fleetlake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)
from fleetlake.operators.ordered import OrderedGroups
from tests.llm.corpus import with_colliding_columns
from tests.records import make_df, collect_sorted

KEYS = np.random.RandomState(1).randint(0, 2**64, 48_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 24, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [reference_jump_hash(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


def test_shards_are_balanced_and_resharding_moves_minimal_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx([2000] * 24, rel=0.1)
    assert set(after[before != after]) == {24}
    assert (before != after).mean() == pytest.approx(1 / 25, rel=0.1)


def test_slots_are_contiguous_in_key_order_and_files_preserve_order(
    crowded_spark, tmp_path
):
    rows = [
        (None, "a"),
        (None, None),
        *[(7, "copy")] * 30,
        *((key, "") for key in range(-50, 150)),
    ]
    source_df = make_df(crowded_spark, "doc_id bigint, text string", rows)
    wide_df = with_colliding_columns(source_df, "shard", "slot").withColumn(
        "tags", expr("map(1, 2)")
    )
    write_shards(assign_shards(wide_df, 3), f"{tmp_path}/shards", rows_per_file=20)

    tables = [
        parquet.ParquetFile(path).read() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert all(
        len(table) <= 20 and (np.diff(table["slot"]) == 1).all() for table in tables
    )
    actual = collect_sorted(
        crowded_spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot", "doc_id"
    )
    expected, shard_sizes = [], Counter()
    for shard, doc_id in collect_sorted(
        source_df.select(shard_for_key(col("doc_id").cast("int"), 3), "doc_id")
    ):
        expected.append((shard, shard_sizes[shard], doc_id))
        shard_sizes[shard] += 1
    assert actual == expected


def test_duplicate_rows_are_numbered_across_multiple_range_partitions(
    crowded_spark, monkeypatch
):
    original_scan = OrderedGroups.scan
    partition_sizes = []

    def scan_spy(groups, **scans):
        partition_sizes.extend(
            size for _, size in collect_sorted(groups.sliced.groupBy("_slice").count())
        )
        return original_scan(groups, **scans)

    monkeypatch.setattr(OrderedGroups, "scan", scan_spy)
    docs = make_df(crowded_spark, "doc_id bigint, text string", [(None, "copy")] * 600)
    assert collect_sorted(assign_shards(docs, 3), "slot") == list(zip(range(600)))
    assert max(partition_sizes) < 300


def test_resharding_selects_only_rows_whose_shard_changes(spark):
    docs = spark.range(500).toDF("doc_id")
    changed_df = docs.where(shard_for_key("doc_id", 4) != shard_for_key("doc_id", 6))
    assert collect_sorted(find_rows_to_reshard(docs, 4, 6), "doc_id") == collect_sorted(
        changed_df
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(spark.range(0), 3, key="id").collect() == []
    with pytest.raises(ValueError):
        shard_for_key("id", 0)
