"""Suspicious payments dashboard: breakdowns by user, merchant and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import home_currency_amount, money_sum
from paysieve.functions.times import HOUR, period_number, utc_date
from paysieve.operators.keys import top_per_key
from paysieve.operators.trailing import with_trailing_aggregates
from paysieve.session import materialize
from paysieve.sources.datasets import HISTORY, INDEX


def rank_top_users(history: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` users with the most flagged payments for each UTC day."""
    daily_user_stats = (
        history.filter(F.col("datetime").isNotNull())
        .groupBy(utc_date(F.col("datetime")).alias("event_date"), "user_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if("is_suspicious_rule").alias("suspicious_count"),
            money_sum(
                F.when(F.col("is_suspicious_rule"), home_currency_amount())
            ).alias("suspicious_vnd"),
        )
        .filter(F.col("suspicious_count") > 0)
    )
    order_by = [F.desc("suspicious_count"), F.desc("suspicious_vnd"), F.asc("user_id")]
    return top_per_key(
        daily_user_stats, ["event_date"], order_by, limit, "user_rank"
    ).select(
        "event_date",
        "user_rank",
        "user_id",
        "payment_count",
        "suspicious_count",
        "suspicious_vnd",
    )


def suspicious_top_users(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Report each day's top users by number of flagged payments."""
    return rank_top_users(HISTORY.read(spark, data_dir), limit)


def compute_merchant_shares(history: DataFrame) -> DataFrame:
    """Compute each merchant's flagged payment rate and its ``lift`` over the overall rate."""
    is_flagged = F.col("is_suspicious_rule")
    flagged_rate = F.try_divide(F.count_if(is_flagged), F.count("*"))
    return (
        history.groupBy("merchant_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_flagged).alias("suspicious_count"),
            F.count_distinct(F.when(is_flagged, F.col("user_id"))).alias(
                "suspicious_users"
            ),
            flagged_rate.alias("suspicious_share"),
        )
        .withColumn(
            "lift", F.try_divide("suspicious_share", history.agg(flagged_rate).scalar())
        )
    )


def suspicious_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's suspicious payment rate relative to the overall rate."""
    return compute_merchant_shares(HISTORY.read(spark, data_dir))


def compute_hourly_trend(index: DataFrame) -> DataFrame:
    """Count total and flagged documents per indexing hour, with trailing 24-hour metrics.

    Hours without documents are filled with zero counts.
    """
    count_cols = ["payment_count", "suspicious_count"]
    hourly_counts = materialize(
        index.groupBy(period_number(F.col("indexed_at"), HOUR).alias("hour")).agg(
            F.count("*").alias("payment_count"),
            F.count_if("is_suspicious_rule").alias("suspicious_count"),
        )
    )
    start, end = hourly_counts.agg(F.min("hour"), F.max("hour") + 1).first()
    hour_spine = index.sparkSession.range(start or 0, end or 0).toDF("hour")
    filled_counts = hour_spine.join(hourly_counts, "hour", "left").fillna(0, count_cols)
    trailing_sums = {
        "suspicious_24h": "suspicious_count",
        "payments_24h": "payment_count",
    }
    return with_trailing_aggregates(
        filled_counts, [], "hour", 23, trailing_sums
    ).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        *count_cols,
        "suspicious_24h",
        F.try_divide("suspicious_24h", "payments_24h").alias("share_24h"),
    )


def suspicious_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled hourly series of suspicious payments with trailing 24-hour metrics."""
    return compute_hourly_trend(INDEX.read(spark, data_dir))
