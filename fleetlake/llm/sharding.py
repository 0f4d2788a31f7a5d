"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table
to maintain. Scaling from n to m shards moves the minimum 1 - n/m of the rows, all to new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from fleetlake.functions.columns import ColumnOrName, as_column
from fleetlake.llm.frames import content_hash
from fleetlake.operators.ordered import OrderedGroups, row_number

# The multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, in about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: ColumnOrName, shards: int) -> Column:
    """Return a key's zero-based shard. Keys are hashed as strings, so type widening is safe."""
    if not 0 < shards < 2**31:
        raise ValueError(f"cannot deal rows into {shards} shards")

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return arrow_udf(compute_shard_ids, "int")(xxhash64(as_column(key).cast("string")))


def assign_shards(rows: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``, its zero-based row number in the shard.

    Slots are ordered by key, so appending rows with higher keys leaves existing slots unchanged.
    Rows with equal keys, including null, share a shard and are ordered by content hash; duplicate
    rows each get their own slot. A large shard is split into ranges that are numbered in parallel,
    even if all its rows are identical.
    """
    sharded_df = rows.withColumns(
        {"shard": shard_for_key(key, num_shards), "_content": content_hash(rows)}
    )
    # A tiebreaker lets range boundaries split identical rows. They are interchangeable, so any id works.
    with_row_id_df = sharded_df.withColumn("_row", monotonically_increasing_id())
    ordered_groups = OrderedGroups.of(
        with_row_id_df, ["shard"], [key, "_content", "_row"]
    )
    numbered_df = ordered_groups.scan(slot=row_number()).rows
    return numbered_df.withColumn("slot", col("slot") - 1).drop("_content", "_row")


def find_rows_to_reshard(
    rows: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their new shard in ``grown_shard``."""
    resharded_df = rows.withColumn("grown_shard", shard_for_key(key, new_num_shards))
    return resharded_df.where(col("grown_shard") >= num_shards)


def write_shards(
    sharded_df: DataFrame, target: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with a sorted slot range per file."""
    (
        sharded_df.repartition("shard", expr(f"slot DIV {rows_per_file}"))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(target)
    )
