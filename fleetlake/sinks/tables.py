"""Publish DataFrames as tables: full overwrite, partition overwrite and daily partitioning."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlake.filesystem import join_path
from fleetlake.functions.columns import quoted, unique_column_name
from fleetlake.functions.json_text import UNLIMITED_LENGTH_OPTIONS
from fleetlake.functions.text import joined_line
from fleetlake.plans.evaluation import with_settings
from fleetlake.sinks.staging import Staging

DAY_PARTITION_COLUMNS = ("year", "month", "day")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Size of the row ID range that ``monotonically_increasing_id`` assigns to each task.
_ROWS_PER_TASK = 1 << 33
# Once a task has this many files open, Spark falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class FileFormat:
    """A file format and the options needed for a lossless write/read round trip."""

    name: str
    options: Mapping[str, str | int]


PARQUET = FileFormat("parquet", {"compression": "snappy"})
TEXT_FILE_PER_ROW = FileFormat("text", {"maxRecordsPerFile": 1})
_TEXT_FILE_PER_TASK = FileFormat("text", {"maxRecordsPerFile": 0})
JSON_LINES = FileFormat(
    "json",
    {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
        **UNLIMITED_LENGTH_OPTIONS,
    },
)
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
)


@dataclass(frozen=True)
class PublishedTable:
    """Metadata for a table that a job has just written."""

    spark: SparkSession
    location: str
    schema: StructType
    file_format: FileFormat
    rows_written: int

    def read(self) -> DataFrame:
        """Read the whole table, restoring partition columns to their original positions."""
        reader = self.spark.read.schema(self.schema).options(**self.file_format.options)
        rows = reader.load(self.location, self.file_format.name)
        return rows.selectExpr(*map(quoted, self.schema.names))


def publish(
    rows: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
    rebalance: bool = True,
) -> PublishedTable:
    """Overwrite the whole target. The rows may be read from the target itself."""
    staging = Staging.begin(rows.sparkSession, target)
    rows_written = write_files(
        rows, staging.folder, partition_by, file_format, rebalance
    )
    if partition_by and not rows_written:
        null_partition_dir = join_path(
            *[f"{name}={_NULL_PARTITION}" for name in partition_by]
        )
        _write_schema_only_file(
            rows.drop(*partition_by),
            join_path(staging.folder, null_partition_dir),
            file_format,
        )
    staging.commit()
    return PublishedTable(
        rows.sparkSession, staging.target, rows.schema, file_format, rows_written
    )


def replace_partitions(
    rows: DataFrame,
    target: str,
    partition_column: str,
    partition_values: Iterable[int | str] | DataFrame = (),
    file_format: FileFormat = PARQUET,
) -> PublishedTable:
    """Overwrite the partitions present in ``rows``, leaving all other partitions unchanged.

    Partitions in ``partition_values`` (integers or plain strings, as an iterable or single-column
    DataFrame) are overwritten even if they get no rows, which Spark's dynamic overwrite cannot do.
    """
    staging = Staging.begin(rows.sparkSession, target)
    if not staging.store.exists(staging.target):
        return publish(rows, target, [partition_column], file_format)
    rows_written = write_files(rows, staging.folder, [partition_column], file_format)
    written_partitions = staging.store.folders(staging.folder)
    if isinstance(partition_values, DataFrame):
        unwritten_partitions = set(staging.store.folders(staging.target)).difference(
            written_partitions
        )
        partitions_to_clear = _match_partition_dirs(
            partition_values, partition_column, among=sorted(unwritten_partitions)
        )
    else:
        partitions_to_clear = sorted(
            {f"{partition_column}={value}" for value in partition_values}.difference(
                written_partitions
            )
        )
    if partitions_to_clear and not rows_written:
        _write_schema_only_file(
            rows.drop(partition_column),
            join_path(staging.folder, partitions_to_clear[0]),
            file_format,
        )
    for partition in partitions_to_clear:
        staging.store.make_folder(join_path(staging.folder, partition))
    staging.commit(
        {partition: partition for partition in written_partitions + partitions_to_clear}
    )
    return PublishedTable(
        rows.sparkSession, staging.target, rows.schema, file_format, rows_written
    )


def _match_partition_dirs(
    partition_values: DataFrame, partition_column: str, among: list[str]
) -> list[str]:
    """Return the directories in ``among`` that match one of the partition values."""
    if not among:
        return []
    value = coalesce(partition_values[0].cast("string"), lit(_NULL_PARTITION))
    requested_dirs = partition_values.select(
        concat(lit(f"{partition_column}="), value).alias("folder")
    )
    candidate_dirs = partition_values.sparkSession.createDataFrame(
        pyarrow.table({"folder": among})
    )
    return sorted(
        row.folder
        for row in candidate_dirs.join(requested_dirs, "folder", "semi").collect()
    )


def publish_unquoted_csv(rows: DataFrame, target: str) -> None:
    """Overwrite the target with unquoted CSV files, each starting with a header row."""
    lines = rows.select(joined_line(*map(quoted, rows.columns)).alias("line"))
    # The first task always writes a file, so give it a placeholder row that emits only the header.
    header_only = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS line"
    )
    is_first_in_file = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    text = concat_ws("\n", when(is_first_in_file, ",".join(rows.columns)), "line")
    publish(
        header_only.union(lines).select(text), target, file_format=_TEXT_FILE_PER_TASK
    )


def publish_day_folders(
    rows: DataFrame, target: str, day: Column, rebalance: bool = False
) -> PublishedTable:
    """Overwrite the target, writing the rows to zero-padded ``year=/month=/day=`` partitions.

    A source appended to daily has few days per file, so by default there is no shuffle and a
    high-volume day is written by all the tasks that read it. ``rebalance`` produces fewer, larger
    files when each source file spans many days.
    """
    return publish(
        with_day_partition_columns(rows, day),
        target,
        DAY_PARTITION_COLUMNS,
        rebalance=rebalance,
    )


def with_day_partition_columns(rows: DataFrame, day: Column) -> DataFrame:
    """Add the ``DAY_PARTITION_COLUMNS`` as zero-padded strings."""
    date_parts = split(day.cast("string"), "-")
    return rows.withColumns(
        {name: date_parts[index] for index, name in enumerate(DAY_PARTITION_COLUMNS)}
    )


def get_quarantine_path(target: str) -> str:
    """Return the path for rows rejected while loading the target table."""
    return f"{target.rstrip('/')}_quarantine"


def write_files(
    rows: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
    rebalance: bool = True,
) -> int:
    """Append the rows to a directory and return the number of rows written.

    Partitioned output is rebalanced: a small partition becomes one file and a large one is
    written by many tasks.

    Without ``rebalance``, each task streams its rows to one open file per output partition. This
    avoids a sort, which would buffer all rows at many times their on-disk size. An initial pass
    over the partition columns checks whether any task would reach the open file limit; only then
    are the rows shuffled.
    """
    if not partition_by:
        return _write_and_count(rows, output_dir, partition_by, file_format)
    if rebalance:
        return _write_and_count(
            rows.hint("rebalance", *partition_by), output_dir, partition_by, file_format
        )
    if _reaches_open_file_limit(rows, partition_by):
        return _write_and_count(
            _rebalance_with_salt(rows, partition_by),
            output_dir,
            partition_by,
            file_format,
        )
    with with_settings(rows, _CONCURRENT_WRITER_SETTINGS) as unsorted_df:
        return _write_and_count(unsorted_df, output_dir, partition_by, file_format)


def _reaches_open_file_limit(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    task_partitions = rows.select(
        spark_partition_id().alias("task"), struct(*map(quoted, partition_by))
    )
    files_per_task = task_partitions.distinct().groupBy("task").count()
    return not files_per_task.where(col("count") >= _MAX_OPEN_FILES).isEmpty()


def _rebalance_with_salt(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by salted partition key, as Spark cannot split one task's output for one key."""
    salt_column = unique_column_name("_share", rows.columns)
    row_hash = xxhash64(struct("*").cast("string"))
    salted_df = rows.withColumn(salt_column, pmod(row_hash, _SALTS_PER_PARTITION))
    return salted_df.hint("rebalance", *partition_by, salt_column).drop(salt_column)


def _write_and_count(
    rows: DataFrame,
    output_dir: str,
    partition_by: Sequence[str],
    file_format: FileFormat,
) -> int:
    observation = Observation()
    observed_df = rows.observe(observation, count(lit(1)).alias("rows"))
    writer = observed_df.write.options(**file_format.options).partitionBy(*partition_by)
    writer.save(output_dir, file_format.name, mode="append")
    return observation.get["rows"]


def _write_schema_only_file(
    rows: DataFrame, output_dir: str, file_format: FileFormat
) -> None:
    """For Parquet, write a zero-row file so that readers can infer an empty table's schema."""
    if file_format == PARQUET:
        rows.limit(0).write.parquet(output_dir)
