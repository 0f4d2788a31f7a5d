"""Merge time intervals per key and measure how much of a period they cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
    xxhash64,
)

from fleetlake.functions.times import epoch_seconds
from fleetlake.operators.ordered import (
    OrderedGroups,
    forward_fill,
    preceding_max,
    running_sum,
)


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_seconds: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart.

    Input and output have the keys, ``begin``, ``end`` and ``members``, which is summed. The
    output also has ``previous_end``, the end of the key's preceding merged interval.
    """
    merge_aggs = [F.max("end").alias("end"), F.sum("members").alias("members")]
    by_begin = intervals.groupBy(*keys, "begin").agg(*merge_aggs)
    gap = col("begin") - col("reach")
    starts_interval = gap.isNull() | (gap > make_dt_interval(secs=lit(max_gap_seconds)))
    labelled = (
        OrderedGroups.of(by_begin, keys, ["begin"])
        .scan(reach=preceding_max("end"))
        .scan(first_begin=forward_fill(when(starts_interval, col("begin"))))
        .rows
    )
    return (
        labelled.groupBy(*keys, "first_begin")
        .agg(
            *merge_aggs,
            F.max(when(starts_interval, col("reach"))).alias("previous_end")
        )
        .withColumnRenamed("first_begin", "begin")
    )


def with_covered_seconds(
    periods: DataFrame, disjoint_intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covered_seconds``, each period's overlap with the intervals that share its keys.

    Both inputs have the keys, ``begin`` and ``end``; ``periods`` must have no duplicate rows. A
    sweep line avoids a range join: all endpoints form one timeline per key, two running sums give
    the cumulative coverage at any time, and each period takes the difference between its
    endpoints. A period that ends before it begins has zero coverage.
    """

    def explode_endpoints(sign_col: str) -> Column:
        endpoints = [
            struct(epoch_seconds(time_col).alias("_moment"), lit(sign).alias(sign_col))
            for time_col, sign in (("begin", 1), ("end", -1))
        ]
        return inline(array(*endpoints))

    period_events = periods.select("*", explode_endpoints("_probe"))
    interval_events = disjoint_intervals.select(*keys, explode_endpoints("_edge"))
    timeline = period_events.unionByName(interval_events, allowMissingColumns=True)
    # Salt the sort key with a hash to avoid skew when many periods start at the same time.
    salted = timeline.withColumn("_tie", xxhash64(*periods.columns))
    running_totals = (
        OrderedGroups.of(salted, keys, ["_moment", "_tie"])
        .scan(
            _open=running_sum("_edge"),
            _offset=running_sum(col("_edge") * col("_moment")),
        )
        .rows
    )
    cumulative_coverage = coalesce(
        col("_open") * col("_moment") - col("_offset"), lit(0)
    )
    covered_seconds = greatest(-F.sum(col("_probe") * cumulative_coverage), lit(0))
    return (
        running_totals.where(col("_probe").isNotNull())
        .groupBy(*periods.columns)
        .agg(covered_seconds.alias("covered_seconds"))
    )
