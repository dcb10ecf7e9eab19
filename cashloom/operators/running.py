"""Skew-aware running aggregates over ordered groups.

A window function sorts each group in a single task, which stalls when one customer or request
holds a large share of the rows. `running` checks group sizes first. Non-skewed groups use a plain
window. Skewed groups are range-partitioned into slices, each slice is windowed separately, and
the final aggregates of the preceding slices are merged in. Both paths give the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from cashloom.functions.columns import ColumnLike, column
from cashloom.operators.skew import SkewedGroups, find_skewed_groups
from cashloom.session import materialize, get_shuffle_partitions

# Session option: groups with more rows than this are treated as skewed and sliced.
GROUP_LIMIT_OPTION = "spark.cashloom.maxRowsPerGroup"
_DEFAULT_GROUP_LIMIT = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An associative running aggregate of ``value`` that ignores nulls.

    ``combine`` merges the aggregate of earlier rows with that of later rows.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        return self.aggregate(self.value).over(frame)


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return RunningAggregate(column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def running_min(value: ColumnLike) -> RunningAggregate:
    """Return the minimum up to and including the current row."""
    return RunningAggregate(column(value), F.min, least)


def latest(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    last_non_null = partial(last, ignorenulls=True)
    return RunningAggregate(column(value), last_non_null, lambda a, b: coalesce(b, a))


def previous(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(latest(value), includes_row=False)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class WindowPass:
    """Running aggregate ``columns`` computed over each group, sorted by ``order``."""

    order: Sequence[ColumnLike]
    columns: Mapping[str, RunningAggregate]
    descending: bool = False

    @property
    def sort_keys(self) -> list[ColumnLike]:
        return [desc(key) if self.descending else key for key in self.order]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    *sweeps: WindowPass,
    hot: SkewedGroups | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Add the columns of each window pass in ``sweeps``, partitioned by ``keys``.

    A later pass may use the columns of an earlier one. Without keys, all rows form one group.
    Skew detection scans ``rows`` an extra time, so either materialize expensive inputs first or
    pass the skewed groups as ``hot``. Detection is also skipped when ``at_most``, an upper bound
    on the row count, is within the group size limit.
    """
    spark = rows.sparkSession
    group_limit = int(spark.conf.get(GROUP_LIMIT_OPTION, str(_DEFAULT_GROUP_LIMIT)))
    if hot is None and at_most > group_limit:
        hot = find_skewed_groups(rows, keys, group_limit)
    if hot is None or not hot.rows:
        return reduce(partial(_apply_window_pass, keys), sweeps, rows)

    num_slices = min(
        math.ceil(2 * hot.rows / group_limit), 4 * get_shuffle_partitions(spark)
    )
    skewed = reduce(
        partial(_apply_sliced_window_pass, keys, num_slices),
        sweeps,
        rows.filter(hot.contain_row),
    )
    if not keys:
        return skewed
    non_skewed = reduce(
        partial(_apply_window_pass, keys), sweeps, rows.filter(~hot.contain_row)
    )
    return non_skewed.unionByName(skewed)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    name: str,
    at_most: float = math.inf,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``."""
    return running(rows, keys, WindowPass(order, {name: position()}), at_most=at_most)


def _apply_window_pass(
    keys: Sequence[str], rows: DataFrame, sweep: WindowPass
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sweep.sort_keys)
    return rows.withColumns(
        {name: agg.over(window) for name, agg in sweep.columns.items()}
    )


def _apply_sliced_window_pass(
    keys: Sequence[str], slices: int, rows: DataFrame, sweep: WindowPass
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*sweep.sort_keys)
    # Range bounds are sampled, so materialize the slices to keep them stable across both reads.
    partial_results = materialize(
        rows.repartitionByRange(slices, *keys, *sweep.sort_keys)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {name: agg.over(slice_window) for name, agg in sweep.columns.items()}
        )
        .withColumn("_closes_slice", lead("_slice").over(slice_window).isNull())
    )

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns, merged_columns = [], {}
    for name, agg in sweep.columns.items():
        slice_aggregate = (
            col(name) if agg.includes_row else agg.combine(col(name), agg.value)
        )
        prefix_columns.append(
            agg.aggregate(slice_aggregate).over(prefix_window).alias(name)
        )
        merged_columns[name] = agg.combine(col(f"_carried.{name}"), col(name))

    # Safe to broadcast at any input size: at most one row per slice plus one per skewed group.
    slice_id = struct(*keys, "_slice")
    prefix_aggregates = partial_results.filter("_closes_slice").select(
        slice_id.alias("_slice_id"), struct(*prefix_columns).alias("_carried")
    )
    return (
        partial_results.join(broadcast(prefix_aggregates), slice_id == col("_slice_id"))
        .withColumns(merged_columns)
        .drop("_slice", "_closes_slice", "_slice_id", "_carried")
    )
