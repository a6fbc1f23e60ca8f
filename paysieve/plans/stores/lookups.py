"""Store queries: sanity checks for operators and lookups for investigators."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import utc_date
from paysieve.operators.alerts import open_alerts
from paysieve.operators.joins import join_lookup
from paysieve.operators.ordered import with_window_measures, row_count
from paysieve.session import materialize
from paysieve.settings import DEFAULT_POLICY, AlertPolicy
from paysieve.sources.datasets import HISTORY, INDEX


def count_store_rows(history: DataFrame, index: DataFrame) -> DataFrame:
    """Return the number of rows in each store."""

    def count_rows(store_name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(store_name).alias("store"), F.count("*").alias("row_count"))

    return count_rows("history", history).unionByName(count_rows("index", index))


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts to verify that data reached both stores."""
    return count_store_rows(HISTORY.read(spark, data_dir), INDEX.read(spark, data_dir))


def sample_rows(history: DataFrame, index: DataFrame, size: int = 5) -> DataFrame:
    """Return the ``size`` rows with the lowest ids from each store, using their shared columns."""

    def sample_store(store_name: str, df: DataFrame) -> DataFrame:
        first_rows = df.orderBy("transaction_id").limit(size)
        return first_rows.select(
            F.lit(store_name).alias("store"),
            "transaction_id",
            F.col("user_id").cast("long"),
            F.col("amount").cast("double"),
            "currency",
            "timestamp",
            "datetime",
            "location",
            F.col("merchant_id").cast("long"),
            "is_suspicious_rule",
        )

    return sample_store("history", history).unionByName(sample_store("index", index))


def store_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each store to spot-check what was written."""
    return sample_rows(HISTORY.read(spark, data_dir), INDEX.read(spark, data_dir))


def get_suspicious_between(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return flagged rows with an event time from ``start`` (inclusive) to ``end`` (exclusive).

    On a ``layout.lookup_table``, partition pruning limits the scan to those days.
    """
    if "event_date" in history.columns:
        partition_filter = F.col("event_date").between(
            utc_date(F.lit(start)), utc_date(F.lit(end))
        )
        history = history.filter(partition_filter).drop("event_date")
    in_range = (F.col("datetime") >= start) & (F.col("datetime") < end)
    return history.filter(F.col("is_suspicious_rule") & in_range)


def lookup_suspicious_by_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 10, 20, tzinfo=UTC),
    end: datetime = datetime(2025, 10, 27, tzinfo=UTC),
) -> DataFrame:
    """Return all suspicious history rows in a time range."""
    return get_suspicious_between(HISTORY.read(spark, data_dir), start, end)


def get_alerted_user_history(
    index: DataFrame,
    history: DataFrame,
    now: Column | None,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all payments of users with open alerts; ``recency`` is 1 for a user's latest."""
    alerted_users = materialize(
        open_alerts(index, now, policy)
        .groupBy(F.col("user_id").try_cast("int").alias("user_id"))
        .agg(F.count("*").alias("open_alerts"))
    )
    payments = history.select(
        "transaction_id",
        "user_id",
        "amount",
        "currency",
        "timestamp",
        "is_suspicious_rule",
    )
    alerted_user_payments = materialize(
        join_lookup(payments, alerted_users, ["user_id"])
    )
    # Bitwise NOT reverses the sort order of all 64-bit values; negation overflows on the minimum.
    with_sort_key = alerted_user_payments.withColumn("age", F.bitwise_not("timestamp"))
    ranked = with_window_measures(
        with_sort_key, ["user_id"], ["age", "transaction_id"], recency=row_count()
    )
    return ranked.select(*payments.columns, "open_alerts", "recency")


def lookup_alerted_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payment history of users with open alerts as of the last index write."""
    return get_alerted_user_history(
        INDEX.read(spark, data_dir), HISTORY.read(spark, data_dir), None
    )
