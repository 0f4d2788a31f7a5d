"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into groups of bounded size. Each group is packed best-fit-decreasing
and then improved by local search: pieces are moved, or swapped one for one or two for one, between
underfull sequences until some of them are empty. Sequences that remain underfull are repartitioned
intact into new groups, so that unused capacity from different groups can be consolidated.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.functions.columns import quoted, total
from fleetlake.llm.bin_search import best_fit_decreasing, improve_packing
from fleetlake.llm.frames import content_hash
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize, materialize_with_metrics

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "_fill")
# A sequence id is bit-packed from its round, its group and its index within the group.
_ROUND_SHIFT, _GROUP_SHIFT = 58, 26
_MAX_ROUNDS = 1 << (63 - _ROUND_SHIFT)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 8192, rounds: int = 3
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packed contiguously from 0.

    Each row is a piece with a ``length`` from 1 to ``capacity``; any other length fails the job.
    All other columns are passed through, so drop the tokens if only the plan is needed. Duplicate
    rows are placed separately, and ties are broken by a row hash, so the result is independent of
    input order. Empty input produces empty output.

    A task holds about ``group_pieces`` rows at a time. The search stops after ``rounds`` rounds, or
    as soon as the total unused capacity is less than one sequence.
    """
    if not 0 < rounds <= _MAX_ROUNDS:
        raise ValueError(f"rounds must be 1 to {_MAX_ROUNDS}")
    has_valid_length = col("length").between(1, capacity)
    null_placement = dict.fromkeys(_PLACEMENT_COLUMNS, lit(None).cast("bigint"))
    input_df = pieces.drop("sequence_id", "offset")
    # Nest the caller's columns in a struct to avoid name collisions with internal columns.
    nested_df = input_df.select(
        struct(*map(quoted, input_df.columns)).alias("piece"),
        "length",
        content_hash(input_df).alias("_content"),
    )
    pending_df, metrics = materialize_with_metrics(
        nested_df.withColumns(null_placement),
        pieces=count("*"),
        fitting=count_if(has_valid_length),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    is_underfull = col("_fill") < capacity
    completed_dfs = []
    for round_number in range(rounds):
        num_groups = max(1, math.ceil(metrics["pieces"] / group_pieces))
        if round_number:
            grouped_df = pending_df.withColumn(
                "_group", pmod(xxhash64("sequence_id"), num_groups)
            )
        else:
            grouped_df = _assign_packing_groups(pending_df, num_groups, group_pieces)
        packed_df, metrics = materialize_with_metrics(
            grouped_df.groupBy("_group").applyInArrow(
                _make_group_packer(capacity, round_number), grouped_df.schema
            ),
            pieces=count_if(is_underfull),
            room=total(when(col("offset") == 0, capacity - col("_fill"))),
        )
        completed_dfs.append(packed_df.where(~is_underfull))
        pending_df = packed_df.where(is_underfull)
        if num_groups == 1 or metrics["room"] < capacity:
            break
    result_df = reduce(DataFrame.unionByName, completed_dfs, pending_df)
    return result_df.select("piece.*", "sequence_id", "offset")


def _assign_packing_groups(
    pieces: DataFrame, num_groups: int, group_pieces: int
) -> DataFrame:
    """Assign groups by content hash, salting any group skewed by many identical rows."""
    grouped_df = pieces.withColumn("_group", pmod("_content", num_groups))
    skewed_groups_df = (
        grouped_df.groupBy("_group")
        .agg(floor(count("*") / group_pieces).alias("_splits"))
        .where("_splits > 1")
    )
    with_row_id_df = grouped_df.withColumn("_row", monotonically_increasing_id())
    salt = coalesce(pmod(xxhash64("_row"), col("_splits")), lit(0))
    return (
        lookup_join(with_row_id_df, materialize(skewed_groups_df), ["_group"])
        .withColumn("_group", pmod(col("_group") + salt, num_groups))
        .drop("_row", "_splits")
    )


def _make_group_packer(
    capacity: int, round_number: int
) -> Callable[[pa.Table], pa.Table]:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("_content", "ascending")])
        lengths = group["length"].to_pylist()
        rows_by_length = defaultdict(list)
        bins = defaultdict(list)
        for row, (length, previous_id) in enumerate(
            zip(lengths, group["sequence_id"].to_pylist())
        ):
            rows_by_length[length].append(row)
            bins[previous_id].append(length)
        initial_bins = (
            bins.values() if round_number else best_fit_decreasing(lengths, capacity)
        )

        first_id = (
            round_number << _ROUND_SHIFT | group["_group"][0].as_py() << _GROUP_SHIFT
        )
        placement = np.zeros((len(_PLACEMENT_COLUMNS), len(lengths)), np.int64)
        for sequence_id, piece_lengths in enumerate(
            improve_packing(initial_bins, capacity), first_id
        ):
            offset, used_capacity = 0, sum(piece_lengths)
            for length in piece_lengths:
                placement[:, rows_by_length[length].pop()] = (
                    sequence_id,
                    offset,
                    used_capacity,
                )
                offset += length
        for name, values in zip(_PLACEMENT_COLUMNS, placement):
            group = group.set_column(
                group.column_names.index(name), name, pa.array(values)
            )
        return group

    return pack_group


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``tokens`` and ordered ``pieces``.

    ``pieces`` gives the trainer the document boundaries for attention masks and position ids.
    """
    metadata_columns = ("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(*metadata_columns, "tokens")))

    def drop_tokens(piece: Column) -> Column:
        return piece.dropFields("tokens")

    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "tokens"
            ),
            transform("pieces", drop_tokens).alias("pieces"),
        )
    )
