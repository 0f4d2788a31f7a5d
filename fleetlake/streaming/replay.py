"""Helpers for backfilling a streaming job from a stored table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from fleetlake.plans.metrics import JobResult
from fleetlake.plans.scratch import create_scratch_dir
from fleetlake.sinks.tables import write_files
from fleetlake.sources.tables import RawTable
from fleetlake.streaming.running import FILES_PER_BATCH


def backfill(
    spark: SparkSession,
    job: Callable[[SparkSession, str, str, int], JobResult],
    table: RawTable,
    data_dir: str,
    batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a table through a job in at least ``batches`` micro-batches and return its output.

    Each task selects the required ``columns`` and writes its rows round-robin to ``batches`` open
    files, without sorting. These files become the streaming source. To stream existing files
    unchanged, call the job directly.
    """
    scratch_dir = create_scratch_dir(spark, "stream")
    partition_col = (monotonically_increasing_id() % batches).alias("arrival")
    source_df = table.load(spark, data_dir).select(*columns, partition_col)
    write_files(source_df, f"{scratch_dir}/arrivals", ["arrival"], rebalance=False)
    num_files = len(table.read(spark, f"{scratch_dir}/arrivals").inputFiles())
    files_per_batch = compute_batch_size(num_files, batches, FILES_PER_BATCH)
    return job(
        spark, f"{scratch_dir}/arrivals", f"{scratch_dir}/table", files_per_batch
    ).rows


def compute_batch_size(total: int, batches: int, max_size: int) -> int:
    """Return the number of rows or files per batch, rounded up and clamped to ``[1, max_size]``."""
    return max(1, min(math.ceil(total / batches), max_size))
