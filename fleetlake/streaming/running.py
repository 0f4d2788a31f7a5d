"""Helpers for reading file streams and processing them in micro-batches."""

from collections.abc import Callable, Iterator

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetlake.filesystem import join_path
from fleetlake.sources.tables import RawTable

FILES_PER_BATCH = 1000

# By default, Spark skips new files whose modification time is more than a week old.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, table: RawTable, source: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``source`` using the table's schema."""
    return (
        _file_stream_reader(spark, files_per_batch).schema(table.schema).parquet(source)
    )


def read_page_stream(
    spark: SparkSession, source: str, files_per_batch: int
) -> DataFrame:
    """Stream the page files under ``source``, one row per file."""
    return _file_stream_reader(spark, files_per_batch).text(source, wholetext=True)


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, from the first micro-batch containing it. Only keys are held in state.

    Each task first deduplicates its Arrow batches locally, which needs no state or shuffle. This
    reduces skew from hot keys, whose duplicates would otherwise all be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            indexed_keys = batch.select(keys).append_column(
                "_row", pyarrow.array(range(len(batch)))
            )
            first_indices = (
                pyarrow.table(indexed_keys).group_by(keys).aggregate([("_row", "min")])
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def run_available_now(
    stream: DataFrame, target: str, write_batch: Callable[[DataFrame, int], None]
) -> int:
    """Process all available data, then stop and return the number of micro-batches.

    The checkpoint is stored under ``target`` so that it is kept, moved or dropped with the table.
    The query runs in update mode, so aggregations emit only the rows changed by each micro-batch.
    """
    batch_ids = []

    def write_and_count(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        batch_ids.append(batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(target, "_checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(write_and_count)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return len(batch_ids)
