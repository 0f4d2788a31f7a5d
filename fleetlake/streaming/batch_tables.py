"""Append-only Parquet tables for streams, with one partition directory per micro-batch.

Each partition is published atomically and a replayed batch overwrites its own partition, giving
exactly-once writes. Write cost scales with batch size, not table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.filesystem import join_path
from fleetlake.sinks.tables import PublishedTable, publish


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> PublishedTable:
    """Append a micro-batch to a table, which stays readable by any Parquet reader."""
    return publish(df, join_path(table_path, f"batch={batch_id}"))


def read_appended(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path).select(schema.names)
