"""Hash-bucketed Parquet tables whose updates rewrite only the affected buckets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, pmod
from pyspark.sql.types import StructType

from fleetlake.functions.columns import fingerprint
from fleetlake.operators.changes import upsert
from fleetlake.plans.scratch import materialize_with_metrics
from fleetlake.sinks.staging import Staging
from fleetlake.sinks.tables import publish, replace_partitions

NUM_BUCKETS = 8
_BUCKET_COLUMN = "bucket"
_BUCKET_COUNT_SEPARATOR = "-of-"


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by key hash into directories such as ``bucket=3-of-8``.

    It holds only current rows, so any Parquet reader can read it. An update rewrites every bucket
    containing a changed key, so large tables need more buckets. ``buckets`` applies when the table
    is created; later merges read the bucket count from the directory names.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = NUM_BUCKETS

    def read(self) -> DataFrame:
        """Read the whole table after completing any interrupted commit."""
        self._settled_folders()
        return self._rows().drop(_BUCKET_COLUMN)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(self.buckets))
        return publish(bucketed_df, self.location, [_BUCKET_COLUMN]).rows_written

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing all existing rows with matching keys."""
        self.merge(
            df,
            lambda existing_df, incoming_df: upsert(
                existing_df, incoming_df, self.keys
            ),
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected buckets with ``merge_fn(existing rows in those buckets, changes)``.

        The changes are materialized once. They may be merged again after a restart, so
        ``merge_fn`` must be idempotent.
        """
        bucket_dirs = self._settled_folders()
        num_buckets = (
            int(bucket_dirs[0].rpartition(_BUCKET_COUNT_SEPARATOR)[2])
            if bucket_dirs
            else self.buckets
        )
        bucket = self._bucket(num_buckets)
        changes, metrics = materialize_with_metrics(
            changes, buckets=collect_set(bucket)
        )
        # Write one bucket even for an empty new table, so that readers can infer its schema.
        affected_buckets = list(metrics["buckets"]) or (
            [] if bucket_dirs else [f"0{_BUCKET_COUNT_SEPARATOR}{num_buckets}"]
        )
        if affected_buckets:
            existing_df = (
                self._rows()
                .where(col(_BUCKET_COLUMN).isin(affected_buckets))
                .drop(_BUCKET_COLUMN)
            )
            merged_df = merge_fn(existing_df, changes).select(
                *self.schema.names, bucket.alias(_BUCKET_COLUMN)
            )
            replace_partitions(
                merged_df, self.location, _BUCKET_COLUMN, affected_buckets
            )

    def _bucket(self, num_buckets: int) -> Column:
        return concat_ws(
            _BUCKET_COUNT_SEPARATOR,
            pmod(fingerprint(self.keys), num_buckets),
            lit(num_buckets),
        )

    def _rows(self) -> DataFrame:
        read_schema = StructType(list(self.schema)).add(_BUCKET_COLUMN, "string")
        return self.spark.read.schema(read_schema).parquet(self.location)

    def _settled_folders(self) -> list[str]:
        fs = Staging.begin(self.spark, self.location).store
        fs.make_folder(self.location)
        return [
            name
            for name in fs.folders(self.location)
            if _BUCKET_COUNT_SEPARATOR in name
        ]
