"""Streaming deduplication that keeps the first record for each transaction id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_first_arrival(
    stream: DataFrame,
    order_col: str,
    columns: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Return the id and ``columns`` of each non-null id's first row, if it matches ``predicate``.

    Requires update output mode. ``dropDuplicates`` would keep an arbitrary duplicate within a
    batch; this keeps the one with the lowest ``order_col``. Ids stay in Spark's state store
    indefinitely, so cost scales with batch size, and duplicates are combined before the shuffle.
    """
    payload = (
        F.struct(*columns)
        if predicate is None
        else F.when(predicate, F.struct(*columns))
    )
    # A scalar subquery is evaluated once per batch. Unlike a timestamp, this token is unique to it.
    random_token = F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    batch_token = (
        stream.sparkSession.range(0, 1, numPartitions=1).select(random_token).scalar()
    )
    is_new = F.min("batch_lot") == F.max("batch_lot")
    return (
        stream.filter(F.col("transaction_id").isNotNull())
        .select("transaction_id", order_col, payload.alias("row"))
        .withColumn("batch_lot", batch_token)
        .groupBy("transaction_id")
        .agg(F.when(is_new, F.min_by("row", order_col)).alias("row"))
        .filter(F.col("row").isNotNull())
        .select("transaction_id", "row.*")
    )
