"""Window functions over groups of any size, or over a whole table.

A standard window processes each group in a single task. This module uses a small sample to detect
large groups and range-partition them into slices. The window runs per slice, and a digest (one
partial aggregate row per slice) then supplies the contribution of the group's other slices. Slice
boundaries affect only how the work is distributed: any boundaries give the same exact result.

    queue = OrderedGroups.of(files, ["feed"], ["object_key"])
    queue.scan(queue_no=row_number(), bytes_so_far=running_sum("size_bytes")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from fleetlake.functions.columns import (
    ColumnOrName,
    as_column,
    fingerprint,
    alias_columns,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.scratch import materialize, materialize_with_metrics

SLICE_ROWS_SETTING = "spark.fleetlake.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps, so that it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]
    """Evaluates the window function within one slice."""
    digest: Callable[[Column, Column], Column]
    """Computes a slice's partial aggregate from each row's sort key and ``inside`` value."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the digests of its group."""
    merge: Callable[[Column, Column], Column]
    """Combines ``inside`` and ``across``; the latter is null if the group was not split."""
    result: Callable[[Column], Column] = as_column
    """Converts the merged value to the final result."""


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, split into slices; multiple scans share one shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None
    """Whether a row's group has multiple slices; ``None`` if no group was split."""

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        then_by: Sequence[str] = (),
    ) -> "OrderedGroups":
        """Group by ``keys`` (null-safe) and sort ascending by ``order_by``, nulls first.

        Groups are split at sampled values of ``order_by``, which are embedded in the query plan.
        Wide tie-breaker columns therefore belong in ``then_by``, whose values stay on the executors.

        The input is materialized eagerly, once; the sample, the digests and the windows each read
        only the columns they need from that copy.
        """
        grouped = rows.withColumn("_group", fingerprint(keys))
        materialized, metrics = materialize_with_metrics(grouped, count=F.count("*"))
        sort_key = struct("_group", *order_by)
        sort_keys = materialized.select(sort_key.alias("position"))
        boundaries = _sample_slice_boundaries(sort_keys, metrics["count"])
        if not boundaries:
            return cls(
                materialized.withColumn("_slice", lit(0)),
                keys,
                [*order_by, *then_by],
                None,
            )

        split_groups = ", ".join({str(boundary.group) for boundary in boundaries})
        is_cut = expr(f"_group IN ({split_groups})")
        boundaries_json = lit(
            "[" + ",".join(boundary.position for boundary in boundaries) + "]"
        )
        boundary_array = from_json(
            boundaries_json, ArrayType(sort_keys.schema["position"].dataType)
        )
        slice_index = _bisect_right(
            sort_array(boundary_array), len(boundaries), sort_key
        )
        sliced = materialized.withColumn(
            "_slice", when(is_cut, slice_index).otherwise(0)
        )
        return cls(sliced, keys, [*order_by, *then_by], is_cut)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_group", "_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Evaluate the scans, adding or replacing one column per keyword argument."""
        slice_keys = ["_group", "_slice", *self.keys]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        local_values = {name: scan.inside(slice_window) for name, scan in scans.items()}
        if self.is_cut is None:
            results = {
                name: scan.result(local_values[name]) for name, scan in scans.items()
            }
            return replace(self, sliced=self.sliced.withColumns(results))

        rows = self.sliced.withColumns(
            {f"_inside_{name}": local_values[name] for name in scans}
        )
        # Materialize the digests so that Spark has size statistics for choosing a broadcast join,
        # and later scans do not recompute them.
        carry_values = materialize(self._carried(rows, slice_keys, scans))
        results = {
            name: scan.result(
                scan.merge(col(f"_inside_{name}"), col(f"_across_{name}"))
            )
            for name, scan in scans.items()
        }
        temp_cols = [
            f"_{part}_{name}" for name in scans for part in ("inside", "across")
        ]
        joined = lookup_join(rows, carry_values, slice_keys, match_nulls=True)
        return replace(self, sliced=joined.withColumns(results).drop(*temp_cols))

    def _carried(
        self, rows: DataFrame, slice_keys: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Return one row per slice of a split group, with the carry-over from its other slices."""
        digests = {
            f"_digest_{name}": scan.digest(struct(*self.order), col(f"_inside_{name}"))
            for name, scan in scans.items()
        }
        group_window = Window.partitionBy("_group", *self.keys).orderBy("_slice")
        carry_cols = {
            f"_across_{name}": scan.across(col(f"_digest_{name}"), group_window)
            for name, scan in scans.items()
        }
        slice_digests = (
            rows.where(self.is_cut).groupBy(*slice_keys).agg(*alias_columns(digests))
        )
        return slice_digests.select(*slice_keys, *alias_columns(carry_cols))


def _sample_slice_boundaries(sort_keys: DataFrame, row_count: int) -> list[Row]:
    """Return evenly spaced sort keys, as JSON strings, for groups that are larger than a slice.

    The sample size is capped per shuffle partition, regardless of the row count.
    """
    spark = sort_keys.sparkSession
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = min(
        _SLICES_PER_PARTITION * num_partitions, row_count // min_slice_rows
    )
    if num_slices < 2:
        return []
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    sample = (
        sort_keys.sample(num_slices * stride / row_count, seed=1)
        .orderBy("position")
        .selectExpr("position._group AS group", "to_json(position) AS position")
        .collect()
    )
    by_group = groupby(sample, key=lambda row: row.group)
    return [
        boundary
        for _, group_rows in by_group
        for boundary in list(group_rows)[stride::stride]
    ]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in range(length.bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


def row_number() -> Scan:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum up to and including the current row, ignoring nulls."""
    return Scan(
        inside=lambda rows: F.sum(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        digest=lambda *_: F.sum(value),
        across=lambda digest, window: F.sum(digest).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=lambda local, carry: coalesce(local + carry, local, carry),
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Compute the sum over the row's entire group."""
    return Scan(
        inside=lambda rows: F.sum(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        digest=lambda *_: F.sum(value),
        across=lambda digest, window: F.sum(digest).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=lambda local, carry: coalesce(carry, local),
    )


def preceding_max(value: ColumnOrName) -> Scan:
    """Compute the maximum over all preceding rows."""
    return Scan(
        inside=lambda rows: F.max(value).over(rows.rowsBetween(*_PRECEDING_FRAME)),
        digest=lambda *_: F.max(value),
        across=lambda digest, window: F.max(digest).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=greatest,
    )


def forward_fill(value: ColumnOrName) -> Scan:
    """Fill nulls with the last preceding non-null value."""
    is_not_null = as_column(value).isNotNull()
    return Scan(
        inside=lambda rows: last(value, True).over(
            rows.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        digest=lambda sort_key, _: max_by(value, when(is_not_null, sort_key)),
        across=lambda digest, window: last(digest, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=coalesce,
    )


def previous(value: ColumnOrName) -> Scan:
    """Get the previous row's value (lag); the sort key must be unique within a group."""
    return _shift_scan(value, lag, max_by)


def lead_value(value: ColumnOrName) -> Scan:
    """Get the next row's value (lead); the sort key must be unique within a group."""
    return _shift_scan(value, lead, min_by)


def _shift_scan(
    value: ColumnOrName, shift_fn: Callable, boundary_agg: Callable
) -> Scan:
    # The struct distinguishes an adjacent row holding null from no adjacent row in this slice.
    wrapped = struct(as_column(value).alias("value"))
    return Scan(
        inside=lambda rows: shift_fn(wrapped).over(rows),
        digest=lambda sort_key, _: boundary_agg(wrapped, sort_key),
        across=lambda digest, window: shift_fn(digest).over(window),
        merge=coalesce,
        result=lambda shifted: shifted["value"],
    )


def preceding_values(value: ColumnOrName, count: int) -> Scan:
    """Collect the non-null values of up to ``count`` immediately preceding rows, in sort order."""

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    def get_slice_tail(sort_key: Column, local: Column) -> Column:
        return max_by(take_last(concat(local, array(value))), sort_key)

    return Scan(
        inside=lambda rows: collect_list(value).over(rows.rowsBetween(-count, -1)),
        digest=get_slice_tail,
        across=lambda digest, window: flatten(
            collect_list(digest).over(window.rowsBetween(-count, -1))
        ),
        merge=lambda local, carry: when(
            carry.isNull() | (size(local) == count), local
        ).otherwise(take_last(concat(carry, local))),
    )
