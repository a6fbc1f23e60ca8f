"""Skew-tolerant running totals and lag values over groups of any size.

A window partitioned by user sends all of a user's rows to one task, and one user (guest checkout)
may account for a third of the table. This module range-partitions large groups into slices by
their sort order. Each slice gets its own window, and its partial aggregates are merged into the
slices that follow. Slice boundaries are sampled; they affect only load balance, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 4
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16


class WindowFrame(Enum):
    """The frame bounds of a measure, relative to the current row within its group."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


class Measure(NamedTuple):
    """A window aggregate whose partial results can be merged; see ``window_sum``, ``highest``."""

    value: Column | str
    reach: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def window_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> Measure:
    """Return a measure for the sum of ``value``, which is 0 for an empty frame."""
    return Measure(value, frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def row_count(frame: WindowFrame = WindowFrame.THROUGH) -> Measure:
    """Return a measure for the row count; by default, the 1-based row number within the group."""
    return window_sum(F.lit(1), frame)


def highest(value: Column | str, frame: WindowFrame = WindowFrame.THROUGH) -> Measure:
    """Return a measure for the maximum non-null ``value``, which is null for an empty frame."""
    return Measure(value, frame, F.max, F.greatest)


def previous_row(order_cols: Sequence[str], *columns: Column | str) -> Measure:
    """Return a lag measure: a struct of ``order_cols`` and ``columns``, null for the first row."""
    return highest(F.struct(*order_cols, *columns), WindowFrame.BEFORE)


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    **measures: Measure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``group_cols`` and sorted by ``order_cols``.

    The sort is ascending, and ``order_cols`` must be unique within a group. Empty ``group_cols``
    treat the whole table as one group. ``df`` is read several times, so it should be a plain scan
    or materialized. Slices already assigned by ``slice_groups`` are reused, which lets several
    calls share one sample and one shuffle. Those calls may use finer groups but must use the same
    sort order.
    """
    sliced = (
        df if SLICE_COLUMN in df.columns else slice_groups(df, group_cols, order_cols)
    )
    slice_key = [*group_cols, SLICE_COLUMN]
    window = Window.partitionBy(*slice_key).orderBy(*order_cols)
    local_aggs = sliced.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                window.rowsBetween(*measure.reach.value)
            )
            for name, measure in measures.items()
        }
    )
    cross_slice_aggs = _cross_slice_aggregates(sliced, group_cols, measures)
    if sliced is not df:
        # Safe to broadcast: one row per slice of a split group, at most 2 * _MAX_SLICES in total.
        cross_slice_aggs = F.broadcast(cross_slice_aggs)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in slice_key
    ]
    return local_aggs.join(cross_slice_aggs, join_condition, "left").select(
        *df.columns,
        *[
            measure.combine(F.col(f"_other_{name}"), F.col(name)).alias(name)
            for name, measure in measures.items()
        ],
    )


def _cross_slice_aggregates(
    sliced: DataFrame, group_cols: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """For each slice of a split group, compute the other slices' contribution to each measure."""
    slice_aggs = (
        sliced.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    agg_cols = []
    for name, measure in measures.items():
        partial_agg = measure.aggregate(name).over(
            window.rowsBetween(*WindowFrame.BEFORE.value)
        )
        if measure.reach is WindowFrame.ALL:
            following = window.rowsBetween(1, Window.unboundedFollowing)
            partial_agg = measure.combine(
                partial_agg, measure.aggregate(name).over(following)
            )
        agg_cols.append(partial_agg.alias(f"_other_{name}"))
    slice_key = [
        F.col(name).alias(f"_other_{name}") for name in [*group_cols, SLICE_COLUMN]
    ]
    return slice_aggs.select(*slice_key, *agg_cols)


def slice_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``SLICE_COLUMN`` to split groups that are too large for one task.

    The slice number increases with ``order_cols`` in those groups and is null in all others.
    """
    sort_key = F.struct(*group_cols, *order_cols)
    group_hash = F.xxhash64(F.lit(0), *group_cols)
    boundaries = _sample_boundaries(
        df.select(sort_key.alias("point"), group_hash.alias("group_hash"))
    )
    boundary_counts = Counter(row.group_hash for row in boundaries)
    large_groups = [key for key, count in boundary_counts.items() if count > 1]
    split_points = [
        row.point for row in boundaries if boundary_counts[row.group_hash] > 1
    ]
    bounds = F.from_json(
        F.lit(f"[{','.join(split_points)}]"),
        ArrayType(df.select(*group_cols, *order_cols).schema),
    )
    return df.withColumn(
        SLICE_COLUMN,
        F.when(
            group_hash.isin(large_groups),
            _count_below(bounds, len(split_points), sort_key),
        ),
    )


def _sample_boundaries(keys_df: DataFrame) -> list:
    """Return evenly spaced, ascending slice boundaries as JSON, from a sample of bounded size."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(keys_df.sparkSession), _MAX_SLICES
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(keys_df.count(), 1))
    sorted_sample = F.sort_array(F.collect_list(F.struct("point", "group_hash")))
    boundaries = F.filter(sorted_sample, lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0)
    return (
        keys_df.sample(fraction=fraction, seed=0)
        .agg(boundaries.alias("cuts"))
        .select(F.inline("cuts"))
        .select(F.to_json("point").alias("point"), "group_hash")
        .collect()
    )


def _count_below(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""
    steps = [2**power for power in reversed(range(max(num_bounds, 1).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda pos, step: F.when(
            F.get(bounds, pos + step - 1) < value, pos + step
        ).otherwise(pos),
    )
