"""Exact percentiles, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordered import WindowFrame, with_window_measures, window_sum
from paysieve.session import materialize


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``frequency``, ``at_or_below`` and ``group_size`` per group and distinct value."""
    frequencies = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))
    )
    return with_window_measures(
        frequencies,
        group_cols,
        [value_col],
        at_or_below=window_sum("frequency"),
        group_size=window_sum("frequency", WindowFrame.ALL),
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over a ``value_distribution``.

    For n values, this is the value at rank ceil(percent * n / 100).
    """
    reaches_percentile = F.col("at_or_below") * 100 >= F.col("group_size") * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))
