"""Skew-resistant ordered window functions.

A Spark window sorts each group in one task, which fails for a bot with a third of all events or a
global ranking of customers. `SlicedWindow` range-partitions large groups into slices, runs a regular
window in each, and combines the results with the totals of the other slices. Results are exact; the
slice boundaries only affect load balancing.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickmart.operators.joins import lookup_join, null_safe_join
from clickmart.sources.scratch import materialize

MAX_SLICES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding (or following) the current row in its group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one, lit(0)) + coalesce(other, lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum of preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum of following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, backwards=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the maximum non-null value in preceding rows.

    For a struct that starts with the ordering columns, this is the latest value, so it can be used
    for a lag or an as-of join.
    """
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the minimum non-null value in following rows. See `max_before`."""
    return RunningAggregate(value, F.min, least, backwards=True)


class SlicedWindow:
    """Like `Window.partitionBy(*keys).orderBy(*order)`, but splits large groups across tasks.

    Slice boundaries are computed on construction from a bounded sample of `df`. This scans `df`
    twice, so pass something cheap to read: a materialized table, or the source events of the rows
    to be windowed. Rows with the same `keys` and `order` values can't be split across slices, so
    aggregate them first.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self.keys = list(keys)
        self.order = [
            col(column) if isinstance(column, str) else column for column in order
        ]
        self._group = xxhash64(*keys) if keys else lit(0)
        self._position = struct(
            self._group.alias("group"),
            *[column.alias(f"by_{n}") for n, column in enumerate(self.order)],
        )
        self.row_count = df.count()
        self._cuts, self._cut_groups = _choose_slice_boundaries(
            df, self.row_count, self._position
        )

    def running(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to `df`."""
        sliced_df = df if "_slice" in df.columns else self.sliced(df)
        is_split_group = self._group.isin(sorted(set(self._cut_groups)))
        slice_keys = [*self.keys, "_slice"]
        # The inner aggregate totals a slice; the outer one runs over the group's other slices.
        offset_cols = [
            spec.aggregate(spec.aggregate(spec.value))
            .over(_preceding(self.keys, [col("_slice")], spec.backwards))
            .alias(f"_carried_{name}")
            for name, spec in columns.items()
        ]
        # Safe to broadcast: at most two rows per boundary, regardless of input size.
        offsets_df = broadcast(
            sliced_df.filter(is_split_group).groupBy(*slice_keys).agg(*offset_cols)
        )
        within_slice_cols = {
            name: spec.aggregate(spec.value).over(
                _preceding(slice_keys, self.order, spec.backwards)
            )
            for name, spec in columns.items()
        }
        total_cols = [
            spec.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, spec in columns.items()
        ]
        joined_df = null_safe_join(
            sliced_df.withColumns(within_slice_cols), offsets_df, slice_keys, "left"
        )
        return joined_df.select(*df.columns, *total_cols)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of slice boundaries at or before each row.

        Successive `running` calls on the result share a single shuffle.
        """
        # Binary search with one projection per step, which keeps it in generated code.
        slice_index = col("_slice")
        df = df.withColumns({"_position": self._position, "_slice": lit(0)})
        for bit in reversed(range(len(self._cut_groups).bit_length())):
            reached_boundary = get(self._cuts, slice_index + (2**bit - 1)) <= col(
                "_position"
            )
            df = df.withColumn(
                "_slice",
                when(reached_boundary, slice_index + 2**bit).otherwise(slice_index),
            )
        # `explode` stops the optimizer from inlining the steps, which takes exponential time.
        return df.drop("_position").withColumn("_slice", explode(array(slice_index)))


def _preceding(
    keys: Sequence[str], order: Sequence[Column], descending: bool
) -> WindowSpec:
    sort_cols = [column.desc() if descending else column for column in order]
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _choose_slice_boundaries(
    df: DataFrame, row_count: int, sort_key: Column
) -> tuple[Column, list[int]]:
    """Return a sorted array of boundaries that split `df` evenly, and each one's group hash."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    rows_per_slice = max(1, math.ceil(row_count / num_slices))
    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    sorted_keys = sort_array(collect_list(sort_key))
    sample_df = df.sample(fraction=step / rows_per_slice, seed=0)
    boundary_table = sample_df.agg(
        F.filter(sorted_keys, lambda _, index: (index + 1) % step == 0)
    ).toArrow()
    # Use a scalar subquery rather than a literal to keep thousands of boundaries out of the plan.
    boundaries = df.sparkSession.createDataFrame(
        boundary_table.rename_columns(["cuts"])
    ).scalar()
    return boundaries, boundary_table[0][0].values.field("group").to_pylist()


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an `ntile(num_tiles)` column. `order` must define a total ordering.

    Only slices that contain the first row of a tile are sorted. Every row is then assigned a tile
    by comparison with those boundary rows. Scans `df` several times, so materialize it first.
    """
    window = SlicedWindow(df, keys, order)
    slice_keys = [*keys, "_slice"]
    sliced_df = window.sliced(df)
    group_window = Window.partitionBy(*keys)
    count_cols = {
        "_size": F.sum("count").over(group_window),
        "_before": F.sum("count").over(group_window.orderBy("_slice")) - col("count"),
    }
    # The first `_size % num_tiles` tiles each get one extra row.
    start_offsets_sql = ", ".join(
        f"_size DIV {num_tiles} * {n} + least(_size % {num_tiles}, {n}) - _before"
        for n in range(num_tiles)
    )
    starts_in_slice_sql = f"filter(array({start_offsets_sql}), place -> place >= 0 AND place < count) AS _firsts"
    tile_starts_df = (
        sliced_df.groupBy(slice_keys)
        .count()
        .withColumns(count_cols)
        .selectExpr(*slice_keys, starts_in_slice_sql)
    )
    sort_key = struct(
        *[column.alias(f"by_{n}") for n, column in enumerate(window.order)]
    )
    row_index = (
        row_number().over(Window.partitionBy(slice_keys).orderBy(*window.order)) - 1
    )
    boundaries_df = (
        lookup_join(sliced_df, tile_starts_df.filter("size(_firsts) > 0"), slice_keys)
        .withColumn("_place", row_index.cast("long"))
        .filter("array_contains(_firsts, _place)")
        .groupBy(*keys)
        .agg(collect_list(sort_key).alias("_bounds"))
    )
    if keys:
        with_boundaries_df = lookup_join(df, materialize(boundaries_df), keys)
    else:
        local_boundaries_df = df.sparkSession.createDataFrame(boundaries_df.toArrow())
        with_boundaries_df = df.withColumn("_bounds", local_boundaries_df.scalar())
    boundary_flags = (
        when(get("_bounds", n) <= sort_key, 1).otherwise(0) for n in range(num_tiles)
    )
    return with_boundaries_df.select(*df.columns, sum(boundary_flags).alias(output_col))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of the non-null values per group. Scans `df` several times."""
    non_null_df = df.filter(isnotnull(value_col))
    value_counts_df = non_null_df.groupBy(*keys, value_col).count()
    cumulative_df = SlicedWindow(non_null_df, keys, [value_col]).running(
        value_counts_df, below=sum_before("count"), above=sum_after("count")
    )
    # Keep the one or two values with at most half of the rows on either side.
    middle_df = cumulative_df.filter(F.abs(col("below") - col("above")) <= col("count"))
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))
