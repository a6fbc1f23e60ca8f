"""Reconciliation checks between the history table and the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.functions.times import period_number
from paysieve.operators.ordered import with_window_measures, window_sum
from paysieve.session import materialize
from paysieve.sources.datasets import HISTORY, INDEX

_COMPARED_COLUMNS = [*schemas.PAYMENT_CONTENT, "is_suspicious_rule"]


def reconcile(history: DataFrame, index: DataFrame) -> DataFrame:
    """Return the match status and mismatched columns for each transaction id in either store.

    Values are cast to the index schema so that its lower precision does not cause mismatches.
    """
    compared_values = F.struct(
        *[
            F.col(name).cast(schemas.INDEX[name].dataType).alias(name)
            for name in _COMPARED_COLUMNS
        ]
    )
    joined = history.select("transaction_id", compared_values.alias("stored")).join(
        index.select("transaction_id", compared_values.alias("indexed")),
        "transaction_id",
        "full",
    )
    history_row = F.col("stored")
    index_row = F.col("indexed")
    status = (
        F.when(index_row.isNull(), "history_only")
        .when(history_row.isNull(), "index_only")
        .when(history_row == index_row, "same")
        .otherwise("differs")
    )
    mismatches = [
        F.when(~history_row[name].eqNullSafe(index_row[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    mismatched_columns = F.when(history_row != index_row, F.concat_ws(",", *mismatches))
    return joined.select(
        "transaction_id", status.alias("status"), mismatched_columns.alias("differing")
    )


def reconcile_history_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two stores by transaction id to find lost writes and changed payments."""
    return reconcile(HISTORY.read(spark, data_dir), INDEX.read(spark, data_dir))


def find_history_gaps(
    index: DataFrame, history: DataFrame, slot_seconds: int = 5
) -> DataFrame:
    """Return the time ranges in which documents were indexed but none of them reached history.

    Time is bucketed into slots the length of a history batch. Empty slots do not end a gap.
    """
    history_ids = history.select("transaction_id", F.lit(1).alias("stored"))
    slots = materialize(
        index.join(history_ids, "transaction_id", "left")
        .groupBy(period_number(F.col("indexed_at"), slot_seconds).alias("slot"))
        .agg(
            F.max("stored").alias("stored"),
            F.count("*").alias("documents"),
            F.count_if("is_suspicious_rule").alias("suspicious"),
        )
    )
    return (
        with_window_measures(slots, [], ["slot"], stored_so_far=window_sum("stored"))
        .filter(F.col("stored").isNull())
        .groupBy("stored_so_far")
        .agg(
            F.timestamp_seconds(F.min("slot") * slot_seconds).alias("lost_from"),
            F.timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("lost_until"),
            F.count("*").alias("slots"),
            F.sum("documents").alias("lost_count"),
            F.sum("suspicious").alias("suspicious_count"),
        )
        .drop("stored_so_far")
    )


def find_lost_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that are missing from history and should be replayed."""
    return find_history_gaps(INDEX.read(spark, data_dir), HISTORY.read(spark, data_dir))
