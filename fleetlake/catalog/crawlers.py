"""Run duration reports for catalog crawlers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size

from fleetlake.functions.times import midnight, seconds_between
from fleetlake.operators.ordered import OrderedGroups, preceding_values

DAY_COLUMNS = {day: f"day_{day}" for day in range(1, 32)}


def filter_completed_runs(runs: DataFrame) -> DataFrame:
    """Return completed runs with non-null start and end times, adding ``duration_seconds``."""
    return (
        runs.where(col("run_state") == "COMPLETED")
        .where(col("start_time").isNotNull() & col("end_time").isNotNull())
        .withColumn("duration_seconds", seconds_between("start_time", "end_time"))
        .select("crawl_id", "crawler", "start_time", "duration_seconds")
    )


def pivot_longest_runs_by_day(runs: DataFrame, year: int, month: int) -> DataFrame:
    """Return each crawler's maximum run duration in seconds, pivoted by start day of the month."""
    month_start = date(year, month, 1)
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    start_time = col("start_time")
    return (
        filter_completed_runs(runs)
        .where(
            (start_time >= midnight(month_start))
            & (start_time < midnight(next_month_start))
        )
        .withColumn("day", F.day(start_time))
        .groupBy("crawler")
        .pivot("day", list(DAY_COLUMNS))
        .max("duration_seconds")
        .toDF("crawler", *DAY_COLUMNS.values())
    )


def find_slow_runs(
    runs: DataFrame, window_size: int = 10, factor: int = 3
) -> DataFrame:
    """Return runs exceeding ``factor`` times the mean of the previous ``window_size`` runs."""
    valid_runs = filter_completed_runs(runs).where(col("duration_seconds") >= 0)
    ordered = OrderedGroups.of(
        valid_runs.distinct(), ["crawler"], ["start_time", "crawl_id"]
    )
    rolling_sum = aggregate("recent", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        ordered.scan(recent=preceding_values("duration_seconds", window_size))
        .rows.where(size("recent") == window_size)
        .where(col("duration_seconds") * window_size > factor * rolling_sum)
        .select(*valid_runs.columns, (rolling_sum / window_size).alias("usual_seconds"))
    )
