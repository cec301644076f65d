"""Skew-tolerant window functions (running sums, lag and lead) for keys too large for one task.

A regular window sends all rows of a key to one task. Here a hot key's rows are split into consecutive
slices, each with its own window partition. The carry-over each slice needs from the others is computed
from one summary row per slice and broadcast. The rows themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
)

from ledgerstar.functions.money import zero_if_null
from ledgerstar.operators.columns import with_pushdown_barrier_column
from ledgerstar.operators.joins import is_broadcastable, join_null_safe
from ledgerstar.scratch import materialize
from ledgerstar.session import snapshot, shuffle_partitions

# Slices are hash-partitioned, so each task needs many of them to balance the load.
SLICES_PER_TASK = 24
MAX_SLICE_BOUNDARIES = 500_000

# A row's hot key id (null for other keys) and its slice index within that key.
_SLICE_KEY = ["_hot_key", "_slice"]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into three steps, each of which builds a column expression."""

    summarize: Callable[
        [Column], Column
    ]  # aggregates a slice into a summary, given its rows' sort key
    carry: Callable[
        [Column, WindowSpec], Column
    ]  # derives a slice's carry-over from the slice summaries
    finish: Callable[
        [Column, WindowSpec], Column
    ]  # computes a row's value, given its slice's carry-over


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        lambda sort_key: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _preceding_frame(summary_window)
        ),
        lambda carry, rows: zero_if_null(carry)
        + zero_if_null(F.sum(value).over(_cumulative_frame(rows))),
    )


def sum_over_key(value: Column) -> WindowMeasure:
    """Sum ``value`` over all rows of the key."""
    return WindowMeasure(
        lambda sort_key: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _unbounded_frame(summary_window)
        ),
        lambda carry, rows: coalesce(carry, F.sum(value).over(_unbounded_frame(rows))),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null ``value`` before the current row."""
    return WindowMeasure(
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        lambda carry, rows: coalesce(
            last(value, ignorenulls=True).over(_preceding_frame(rows)), carry
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's ``value``. The input ``value`` may be null only in a key's first row."""
    return WindowMeasure(
        lambda sort_key: min_by(value, sort_key),
        lambda summary, summary_window: lead(summary).over(summary_window),
        lambda carry, rows: coalesce(lead(value).over(rows), carry),
    )


@dataclass(frozen=True)
class Sequence:
    """A window partitioned by ``key`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a key. An empty key treats the whole table as one sequence. Call ``slice``
    once and then ``measure`` as often as needed; rows may be filtered in between.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]

    def slice(self, rows: DataFrame) -> DataFrame:
        """Assign a slice index to the rows of hot keys. ``rows`` is scanned several times and should be cheap to read.

        Slice boundaries are sampled at random from the rows, so they follow the data distribution, whether the
        skew is in one account, day or timestamp. They only affect partition balance, never the result. Slicing
        is skipped if there are no hot keys or the table is small enough to broadcast. Without a key, the slices
        are Spark's range partitions, materialized to keep them stable between passes.
        """
        num_partitions = shuffle_partitions(rows.sparkSession)
        if not self.key:
            partitioned = rows.repartitionByRange(num_partitions, *self.order)
            return materialize(
                partitioned.withColumns(
                    {"_hot_key": lit(0), "_slice": spark_partition_id()}
                ),
                "ranges",
            )
        if is_broadcastable(rows):
            return rows
        max_boundaries = min(2 * SLICES_PER_TASK * num_partitions, MAX_SLICE_BOUNDARIES)
        boundaries = self._cuts(rows, max_boundaries)
        if boundaries.isEmpty():
            return rows
        sliced = join_null_safe(rows, broadcast(boundaries), self.key, "left")
        # Binary search for the number of boundaries at or before the row, using one projection per step.
        sliced = sliced.withColumns(
            {"_position": struct(*self.order), "_slice": lit(0)}
        )
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = col("_slice") + (1 << bit)
            boundary_reached = get("_cuts", candidate - 1) <= col("_position")
            sliced = sliced.withColumn(
                "_slice", when(boundary_reached, candidate).otherwise(col("_slice"))
            )
        # Without a pushdown barrier, the optimizer would inline the steps for every later join or filter on the
        # slice, tripling the expression size with each step.
        return with_pushdown_barrier_column(
            sliced.drop("_cuts", "_position"), "_slice", col("_slice")
        )

    def measure(self, sliced: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, computed over the whole key, to the output of ``slice``."""
        if "_slice" not in sliced.columns:
            return self.measure_slices(sliced, **measures)
        carry_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        summary_window = Window.partitionBy("_hot_key").orderBy("_slice")
        row_window = self._slice_window(sliced)
        # One row per slice, so the broadcast size depends on the partition count, not the data volume.
        carry_df = (
            sliced.filter(isnotnull("_hot_key"))
            .groupBy(*self.slice_key(sliced))
            .agg(
                *(
                    m.summarize(struct(*self.order)).alias(name)
                    for name, m in carry_measures.items()
                )
            )
            .select(
                *_SLICE_KEY,
                *(
                    m.carry(col(name), summary_window).alias(name)
                    for name, m in carry_measures.items()
                ),
            )
        )
        result_cols = {
            name: m.finish(col(f"_carried_{name}"), row_window)
            for name, m in measures.items()
        }
        return (
            sliced.join(broadcast(carry_df), _SLICE_KEY, "left")
            .withColumns(result_cols)
            .drop(*carry_measures)
        )

    def measure_slices(self, sliced: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Like ``measure``, but compute each slice independently. Needs no extra pass when run after ``measure``."""
        row_window = self._slice_window(sliced)
        return sliced.withColumns(
            {name: m.finish(lit(None), row_window) for name, m in measures.items()}
        )

    def slice_key(self, sliced: DataFrame) -> list[str]:
        """Return the columns that identify a slice. After ``measure``, grouping by any superset needs no shuffle."""
        return (
            [*self.key, *_SLICE_KEY] if "_slice" in sliced.columns else list(self.key)
        )

    def _slice_window(self, sliced: DataFrame) -> WindowSpec:
        return Window.partitionBy(*self.slice_key(sliced)).orderBy(*self.order)

    def _cuts(self, rows: DataFrame, max_boundaries: int) -> DataFrame:
        """Return sorted slice boundaries (``_cuts``) and a ``_hot_key`` id for each key sampled more than once."""
        return snapshot(
            rows.select(*self.key, struct(*self.order).alias("_cut"))
            .sample(
                fraction=max_boundaries / 2 / max(rows.count(), max_boundaries), seed=1
            )
            .limit(max_boundaries)
            .groupBy(*self.key)
            .agg(array_sort(collect_set("_cut")).alias("_cuts"))
            .filter(size("_cuts") > 1)
            .withColumn("_hot_key", monotonically_increasing_id())
        )
