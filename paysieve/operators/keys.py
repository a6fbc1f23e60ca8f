"""Deduplication and top-N selection per key.

Each task reduces its own rows before the shuffle, so these operators tolerate skewed keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _one_per_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _one_per_key(df, key, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key])
    return (
        df.groupBy(*key)
        .agg(agg_fn(values, order_by).alias("_row"))
        .select(*key, "_row.*")
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as long as it does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
