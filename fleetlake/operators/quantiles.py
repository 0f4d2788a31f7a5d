"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module keeps
them as rows instead: it counts each value, computes cumulative counts in value order, and takes
the smallest value whose cumulative count reaches the requested fraction of the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fleetlake.functions.columns import alias_columns
from fleetlake.operators.ordered import OrderedGroups, group_sum, running_sum


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, **partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, as input for ``quantile`` and ``median``.

    ``frequency`` counts the rows with that value; it is 0 for null, which quantiles ignore.
    ``partial_aggs`` are additional per-value aggregates, which the caller's final
    ``groupBy(keys)`` can combine without a second pass over the rows.
    """
    counts = rows.groupBy(*keys, value).agg(
        count(value).alias("frequency"), *alias_columns(partial_aggs)
    )
    ordered = OrderedGroups.of(counts, keys, [value])
    return ordered.scan(
        _reached=running_sum("frequency"), _size=group_sum("frequency")
    ).rows


def quantile(value: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` percent of rows at or below it."""
    return F.min(when(col("_reached") * 100 >= col("_size") * percent, col(value)))


def median(value: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("_reached") * 2 > col("_size"), col(value)))
    return (quantile(value, 50) + upper_median) / 2
