"""Trailing time-window aggregates, computed in linear time over partitions of bounded size.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume user. This
module splits time into buckets as long as the window. A row's window then consists of a prefix of
its own bucket and a suffix of the previous one, and both can be derived from running sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import floor_div


def with_trailing_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    lookback: int,
    sums: Mapping[str, str],
    last_times: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group aggregates over the inclusive window ``[time_col - lookback, time_col]``.

    ``df`` must have one row per group and integer ``time_col``, which limits a window partition to
    two buckets regardless of the group's volume. ``sums`` maps output columns to the columns to
    sum. ``last_times`` maps output columns to conditions, and each holds the latest time in the
    window at which its condition was true.
    """
    bucket_width, time = lookback + 1, F.col(time_col)
    replicated_df = df.withColumn("_ahead", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_frame": F.try_add(floor_div(time, bucket_width), F.col("_ahead")),
            "_offset": F.pmod(time, F.lit(bucket_width)),
        }
    )
    is_current = F.col("_ahead") == 0
    bucket_window = Window.partitionBy(*group_cols, "_frame").orderBy("_offset")
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    aggregates = {}
    for name, source_col in sums.items():
        value = F.col(source_col)
        previous_sum = F.sum(F.when(~is_current, value).otherwise(0)).over(full_window)
        aggregates[name] = previous_sum + F.sum(
            F.when(is_current, value).otherwise(-value)
        ).over(running_window)
    for name, condition in (last_times or {}).items():
        last_in_current = F.max(F.when(is_current & condition, time)).over(
            running_window
        )
        last_in_previous = F.max(F.when(~is_current & condition, time)).over(
            full_window
        )
        in_lookback = F.pmod(last_in_previous, F.lit(bucket_width)) > F.col("_offset")
        aggregates[name] = F.coalesce(
            last_in_current, F.when(in_lookback, last_in_previous)
        )
    return (
        replicated_df.withColumns(aggregates)
        .filter(is_current)
        .drop("_ahead", "_frame", "_offset")
    )
