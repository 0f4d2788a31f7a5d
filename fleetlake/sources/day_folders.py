"""Read a date window from a dataset that is appended to daily."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_date

from fleetlake.filesystem import FileSystem, join_path
from fleetlake.functions.object_keys import day_partition_path


def window_days(end_date: date, days: int) -> list[date]:
    """Return ``days`` consecutive dates ending on ``end_date``, in ascending order."""
    return [end_date - timedelta(days=offset) for offset in reversed(range(days))]


def has_day_partitions(spark: SparkSession, root: str) -> bool:
    return FileSystem(spark, root).has_match(join_path(root, "year=*"))


def read_day_window(
    spark: SparkSession, root: str, schema: str, end_date: date, days: int
) -> DataFrame:
    """Read the rows whose ``folder_date`` is in the window. ``schema`` must include that column.

    For ``year=/month=/day=`` datasets, the date comes from the partition path and only partitions
    in the window are listed, regardless of history size. Missing partitions are skipped; if all
    are missing, the result is empty. An unpartitioned table is filtered instead.
    """
    fs = FileSystem(spark, root)
    window_dates = window_days(end_date, days)
    if fs.exists(root) and not has_day_partitions(spark, root):
        unpartitioned_df = spark.read.schema(schema).parquet(root)
        return unpartitioned_df.where(
            col("folder_date").between(window_dates[0], window_dates[-1])
        )

    partition_paths = [join_path(root, day_partition_path(day)) for day in window_dates]
    existing_paths = [path for path in partition_paths if fs.exists(path)]
    read_schema = f"{schema}, year int, month int, day int"
    if existing_paths:
        df = (
            spark.read.schema(read_schema)
            .option("basePath", root)
            .parquet(*existing_paths)
        )
    else:
        df = spark.createDataFrame([], read_schema)
    partition_date = make_date("year", "month", "day")
    return df.withColumn("folder_date", partition_date).drop("year", "month", "day")
