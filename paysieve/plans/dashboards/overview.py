"""Overview dashboard: payment volume and value by time, location and amount, and active users."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import money_sum
from paysieve.functions.times import HOUR, ceil_div, period_start, utc_date
from paysieve.operators.ordered import WindowFrame, with_window_measures, window_sum
from paysieve.session import materialize
from paysieve.sources.datasets import HISTORY, INDEX
from paysieve.sources.tables import save

# Indexed by Spark's grouping ID for a cube over location and date.
_GRAINS = ["location_day", "location", "day", "all"]
# A sketch of 2**15 registers takes at most 32 KB and has a standard error of 0.6%.
_SKETCH_BITS = 15


def hourly_overview(history: DataFrame) -> DataFrame:
    """Aggregate total and suspicious payments by UTC hour and currency, without FX conversion."""
    hour = period_start(F.col("datetime"), HOUR).alias("hour_start")
    return history.groupBy(hour, "currency").agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("user_id").alias("user_count"),
        money_sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if("is_suspicious_rule").alias("suspicious_count"),
        money_sum(F.when(F.col("is_suspicious_rule"), F.col("amount"))).alias(
            "suspicious_amount"
        ),
    )


def overview_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history table by hour and currency."""
    return hourly_overview(HISTORY.read(spark, data_dir))


def location_overview(index: DataFrame) -> DataFrame:
    """Aggregate payments over a cube of location and UTC day, with ``grain`` naming the level.

    Documents are pre-aggregated per user and per merchant, so only those counts are replicated for
    each grouping set. The user rows and the merchant rows each sum to the total payment count.
    """
    group_cols = ["is_user", "location", "event_date"]
    stacked_ids = F.stack(F.lit(2), F.lit(True), "user_id", F.lit(False), "merchant_id")
    party_counts = (
        index.withColumn("event_date", utc_date(F.col("at_timestamp")))
        .select("*", stacked_ids.alias("is_user", "party"))
        .groupBy(*group_cols, "party")
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_suspicious_rule").alias("suspicious"),
        )
    )
    grouping_sets = [
        group_cols,
        ["is_user", "location"],
        ["is_user", "event_date"],
        ["is_user"],
    ]
    return (
        party_counts.groupingSets(grouping_sets, *group_cols)
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            *[F.sum(name).alias(name) for name in ("payments", "suspicious")],
            F.count_distinct("party").alias("parties"),
        )
        .groupBy("grain", "location", "event_date")
        .agg(
            F.max("payments").alias("payment_count"),
            F.max("suspicious").alias("suspicious_count"),
            F.max_by("parties", "is_user").alias("user_count"),
            F.min_by("parties", "is_user").alias("merchant_count"),
        )
    )


def overview_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the index by location and day, with subtotals and a grand total."""
    return location_overview(INDEX.read(spark, data_dir))


def histogram(history: DataFrame, bucket_width: int) -> DataFrame:
    """Count payments per currency and amount bucket, with the share of payments above each bucket.

    Upper bounds are inclusive, so no bucket straddles a threshold that is a multiple of
    ``bucket_width``.
    """
    upper_bound = ceil_div(F.ceil("amount").cast("long"), bucket_width) * bucket_width
    buckets = materialize(
        history.groupBy("currency", upper_bound.alias("bucket_top")).agg(
            F.count("*").alias("payment_count"),
            money_sum("amount").alias("total_amount"),
        )
    )
    cumulative_counts = with_window_measures(
        buckets,
        ["currency"],
        ["bucket_top"],
        up_to_top=window_sum("payment_count"),
        in_currency=window_sum("payment_count", WindowFrame.ALL),
    )
    share_above = (F.col("in_currency") - F.col("up_to_top")) / F.col("in_currency")
    return cumulative_counts.select(*buckets.columns, share_above.alias("share_above"))


def amount_histogram(
    spark: SparkSession, data_dir: str, width: int = 5000
) -> DataFrame:
    """Return the distribution of amounts in the history table for each currency."""
    return histogram(HISTORY.read(spark, data_dir), width)


def daily_user_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog user sketches per UTC day, which can be merged over any date range."""
    suspicious_user_id = F.when(F.col("is_suspicious_rule"), F.col("user_id"))
    return (
        history.filter(F.col("datetime").isNotNull())
        .groupBy(utc_date(F.col("datetime")).alias("event_date"))
        .agg(
            F.count("*").alias("payment_count"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
            F.hll_sketch_agg(suspicious_user_id, _SKETCH_BITS).alias(
                "suspicious_users"
            ),
        )
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge ``daily_user_sketches`` over an inclusive date range into one row of user estimates."""
    return sketches.filter(F.col("event_date").between(start_date, end_date)).agg(
        *_user_count_estimates()
    )


def _user_count_estimates(suffix: str = "") -> list[Column]:
    return [
        F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col + suffix)
        for sketch_col in ("users", "suspicious_users")
    ]


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users from ``daily_user_sketches``."""
    weekly_users = (
        sketches.withColumn("ahead", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("event_date", "ahead").alias("event_date"))
        .agg(*_user_count_estimates("_week"))
    )
    daily_users = sketches.select(
        "event_date", "payment_count", F.hll_sketch_estimate("users").alias("users_day")
    )
    return daily_users.join(weekly_users, "event_date")


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily user sketches and estimate daily and weekly active users from them alone."""
    sketches = daily_user_sketches(HISTORY.read(spark, data_dir))
    return estimate_active_users(save(sketches, "daily_users", output_dir))
