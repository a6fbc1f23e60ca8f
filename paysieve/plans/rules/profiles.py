"""Per-user behaviour profiles, used as a baseline by rules and investigators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import home_currency_amount, money_sum
from paysieve.operators.keys import first_per_key
from paysieve.operators.quantiles import percentile_of, value_distribution
from paysieve.settings import HOME_CURRENCY
from paysieve.sources.datasets import HISTORY
from paysieve.sources.tables import save


def build_user_profiles(history: DataFrame) -> DataFrame:
    """Return each user's activity, total and exact median spend, and most frequent location."""
    activity = history.groupBy("user_id").agg(
        F.count("*").alias("payment_count"),
        F.count_if("is_suspicious_rule").alias("suspicious_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        money_sum(home_currency_amount()).alias("vnd_total"),
    )
    home_currency_payments = history.filter(F.col("currency") == HOME_CURRENCY)
    medians = (
        value_distribution(home_currency_payments, ["user_id"], "amount")
        .groupBy("user_id")
        .agg(percentile_of("amount", 50).alias("vnd_median"))
    )
    location_counts = (
        history.dropna(subset="location").groupBy("user_id", "location").count()
    )
    top_locations = first_per_key(
        location_counts, ["user_id"], F.struct(-F.col("count"), "location")
    ).select("user_id", F.col("location").alias("usual_location"))
    return activity.join(medians, "user_id", "left").join(
        top_locations, "user_id", "left"
    )


def user_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the profiles of all users in history as a table and return it."""
    return save(
        build_user_profiles(HISTORY.read(spark, data_dir)), "user_profiles", folder
    )
