"""Merchant fraud analysis: points of compromise and cash-out surges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, HOUR, MILLIS, period_number
from paysieve.operators.joins import join_lookup
from paysieve.operators.trailing import with_trailing_aggregates
from paysieve.operators.verdicts import confirmed_fraud
from paysieve.session import materialize
from paysieve.sources.datasets import HISTORY, REVIEWS

_EXPOSURE_DAYS = 14
_MIN_VICTIMS = 2
_BASELINE_HOURS = 7 * 24
_SURGE_MIN_PAYMENTS = 5
_SURGE_FACTOR = 5.0


def find_common_purchase_points(
    history: DataFrame,
    reviews: DataFrame,
    days: int = _EXPOSURE_DAYS,
    min_victims: int = _MIN_VICTIMS,
) -> DataFrame:
    """Find merchants that several users paid in the ``days`` before their first confirmed fraud.

    Large merchants are common to any group of users, so ``lift`` compares the victim rate
    among a merchant's users with the rate across all merchants.
    """
    first_frauds = materialize(
        confirmed_fraud(history, reviews)
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("first_fraud"))
    )
    payments = history.select(
        "transaction_id", "user_id", "merchant_id", "timestamp"
    ).dropna()
    in_exposure_window = F.try_subtract("first_fraud", "timestamp").between(
        1, days * DAY * MILLIS
    )
    merchant_stats = materialize(
        join_lookup(payments, first_frauds, ["user_id"], "left")
        .groupBy("merchant_id", "user_id")
        .agg(F.bool_or(in_exposure_window).alias("is_victim"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("is_victim").alias("victim_count"),
        )
    )
    baseline_rate = merchant_stats.agg(
        F.sum("victim_count") / F.sum("user_count")
    ).scalar()
    return (
        merchant_stats.filter(F.col("victim_count") >= min_victims)
        .withColumn("victim_share", F.col("victim_count") / F.col("user_count"))
        .withColumn("lift", F.try_divide("victim_share", baseline_rate))
    )


def points_of_compromise(
    spark: SparkSession,
    data_dir: str,
    days: int = _EXPOSURE_DAYS,
    min_victims: int = _MIN_VICTIMS,
) -> DataFrame:
    """Report merchants that victims paid before their fraud, where card data may have leaked."""
    history = HISTORY.read(spark, data_dir)
    reviews = REVIEWS.read(spark, data_dir)
    return find_common_purchase_points(history, reviews, days, min_victims)


def detect_surges(
    history: DataFrame,
    min_payments: int = _SURGE_MIN_PAYMENTS,
    factor: float = _SURGE_FACTOR,
) -> DataFrame:
    """Find UTC hours in which a merchant's volume exceeds ``factor`` times its ``expected_count``.

    The expected count is based on the merchant's share of payments in the preceding week, so a
    sale or peak hour that affects all merchants is not a surge. Add-one smoothing gives new
    merchants a nonzero share.
    """
    hour = period_number(F.col("datetime"), HOUR).alias("hour")
    payments = history.dropna(subset=["merchant_id", "datetime"])
    hourly_counts = materialize(
        payments.groupBy("merchant_id", hour).agg(F.count("*").alias("own"))
    )
    hourly_totals = hourly_counts.groupBy("hour").agg(F.sum("own").alias("all"))
    overall_stats = materialize(
        with_trailing_aggregates(
            hourly_totals, [], "hour", _BASELINE_HOURS, {"all_week": "all"}
        )
    )
    merchant_stats = with_trailing_aggregates(
        hourly_counts, ["merchant_id"], "hour", _BASELINE_HOURS, {"own_week": "own"}
    )

    observed, total = F.col("own"), F.col("all")
    expected = total * (
        (F.col("own_week") - observed + 1) / (F.col("all_week") - total + 1)
    )
    return (
        join_lookup(
            merchant_stats.filter(observed >= min_payments), overall_stats, ["hour"]
        )
        .filter(observed > expected * factor)
        .select(
            "merchant_id",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            observed.alias("payment_count"),
            expected.alias("expected_count"),
        )
    )


def merchant_surges(
    spark: SparkSession,
    data_dir: str,
    min_payments: int = _SURGE_MIN_PAYMENTS,
    factor: float = _SURGE_FACTOR,
) -> DataFrame:
    """Report hours in which a merchant's share of payments spiked, which may signal a cash-out."""
    return detect_surges(HISTORY.read(spark, data_dir), min_payments, factor)
