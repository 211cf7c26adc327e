"""Per-key running aggregates that avoid sorting a hot key in a single task.

A window partitioned only by key sends all of a key's rows to one task. This module splits hot keys into
consecutive range slices. Each slice is processed in its own task and then merged with the aggregate of the
preceding slices. Only the partial aggregates, one row per slice, use a window partitioned by key alone.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirlake.operators.skew import HotKeys, split_by_hot_keys
from weirlake.storage.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Running:
    """A running aggregate over the preceding rows (following rows if `backwards`), excluding the current row."""

    value: Column
    fold: Callable[[Column], Column]
    """Aggregates values over an ordered window frame."""
    merge: Callable[[Column, Column], Column]
    """Combines the result from the row's own slice with the result carried over from other slices."""
    positional: bool = False
    """Whether the result depends on the order of the values."""
    backwards: bool = False

    def reversed(self) -> "Running":
        return replace(self, backwards=not self.backwards)

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        if not self.positional:
            return self.fold(self.value)
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


def sum_before(value: Column) -> Running:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return Running(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def count_before(condition: Column | None = None) -> Running:
    """Count the preceding rows, optionally only those matching `condition`."""
    return sum_before(F.lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> Running:
    """Return the maximum of `value` over the preceding rows."""
    return Running(value, F.max, F.greatest)


def previous(value: Column) -> Running:
    """Return the last non-null value before the current row."""
    return Running(
        value,
        lambda values: F.last(values, ignorenulls=True),
        F.coalesce,
        positional=True,
    )


def following(value: Column) -> Running:
    """Return the first non-null value after the current row."""
    return previous(value).reversed()


def with_running_measures_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    order_by: Sequence[str],
    measures: Mapping[str, Running],
) -> DataFrame:
    """Add running measures by slice. `slice_id` must be non-decreasing along `order_by`; keys must not be null."""
    sliced = df.withColumn(_SLICE, slice_id)
    slice_keys = [*keys, _SLICE]
    partial_aggs = [
        measure.of_slice(order_by).alias(name) for name, measure in measures.items()
    ]
    carry_aggs = [
        measure.over(F.col(name), keys, [_SLICE]).alias(f"_far_{name}")
        for name, measure in measures.items()
    ]
    local_aggs = {
        name: measure.over(measure.value, slice_keys, order_by)
        for name, measure in measures.items()
    }
    carryover = (
        sliced.groupBy(*slice_keys).agg(*partial_aggs).select(*slice_keys, *carry_aggs)
    )
    merged_aggs = [
        measure.merge(F.col(name), F.col(f"_far_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return (
        sliced.withColumns(local_aggs)
        .join(carryover, slice_keys)
        .select(*df.drop(_SLICE).columns, *merged_aggs)
    )


def with_running_measures(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    measures: Mapping[str, Running],
    distinct: bool = False,
) -> DataFrame:
    """Add running measures partitioned by `hot_keys.column`, which must not be null; nulls in `order_by` sort first.

    Regular keys need one shuffle, which `distinct` reuses. Hot keys are range-partitioned, so
    `order_by` should have few ties: tied rows stay in the same slice.
    """
    key = hot_keys.column
    hot_keys = hot_keys.without_null()
    regular_rows, hot_rows = split_by_hot_keys(df, hot_keys, distinct)
    window_aggs = {
        name: measure.over(measure.value, [key], order_by)
        for name, measure in measures.items()
    }
    regular_result = regular_rows.withColumns(
        {
            name: measures[name].merge(value, F.lit(None))
            for name, value in window_aggs.items()
        }
    )
    if not hot_keys:
        return regular_result
    # Range boundaries are sampled, so materialize the slices to ensure both passes see the same boundaries.
    sliced = materialize(
        hot_rows.repartitionByRange(key, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    return regular_result.unionByName(
        with_running_measures_by_slice(sliced, [key], F.col(_SLICE), order_by, measures)
    )
