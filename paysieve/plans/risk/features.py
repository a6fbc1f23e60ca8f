"""Payment features for the risk models. Features are numeric; null means unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import hour_of_day
from paysieve.operators.ordered import (
    WindowFrame,
    with_window_measures,
    previous_row,
    row_count,
    window_sum,
)
from paysieve.schemas import DOUBLE, LONG, schema
from paysieve.settings import HOME_CURRENCY

USER_PROFILE = schema(user_id=LONG, user_payments=LONG, user_size=DOUBLE)
MERCHANT_PROFILE = schema(
    merchant_id=LONG,
    merchant_payments=LONG,
    merchant_reviews=LONG,
    merchant_frauds=LONG,
)

_MAX_AMOUNT = 1e18
# Merchant fraud rates are smoothed toward this prior, which has the weight of one review.
_PRIOR_FRAUD_RATE = 0.2


def log_amount() -> Column:
    """Return ``log1p(amount)`` in integer thousandths, so that sums are order-independent."""
    amount = F.greatest(F.col("amount").cast("double"), F.lit(0.0))
    return F.floor(F.log1p(F.least(amount, F.lit(_MAX_AMOUNT))) * 1000)


def user_profiles(payments: DataFrame) -> DataFrame:
    """Compute each user's payment count and mean log amount."""
    return payments.groupBy("user_id").agg(
        F.count("*").alias("user_payments"),
        (F.sum(log_amount()) / F.count("*")).alias("user_size"),
    )


def build_merchant_profiles(payments: DataFrame) -> DataFrame:
    """Count each merchant's total, reviewed and fraudulent payments, based on ``verdict``."""
    by_merchant = payments.dropna(subset="merchant_id").groupBy("merchant_id")
    return by_merchant.agg(
        F.count("*").alias("merchant_payments"),
        F.count("verdict").alias("merchant_reviews"),
        F.count_if("verdict").alias("merchant_frauds"),
    )


def profile_features() -> dict[str, Column]:
    """Return feature expressions for payments joined with their user and merchant profiles."""
    review_count = F.zeroifnull("merchant_reviews")
    fraud_count = F.zeroifnull("merchant_frauds")
    return {
        "size": log_amount(),
        "hour": hour_of_day(F.col("timestamp")),
        "home_currency": F.col("currency") == HOME_CURRENCY,
        "user_payments": F.col("user_payments"),
        "size_for_user": F.abs(log_amount() - F.col("user_size")),
        "merchant_payments": F.col("merchant_payments"),
        "merchant_fraud_rate": (fraud_count + _PRIOR_FRAUD_RATE) / (review_count + 1),
    }


def add_user_history_columns(payments: DataFrame) -> DataFrame:
    """Add the columns ``sequence_features`` needs, using only each user's earlier payments."""
    order_by = ["timestamp", "transaction_id"]
    return with_window_measures(
        payments,
        ["user_id"],
        order_by,
        previous=previous_row(
            order_by, "merchant_id", "location", log_amount().alias("size")
        ),
        earlier_payments=row_count(WindowFrame.BEFORE),
        earlier_size=window_sum(log_amount(), WindowFrame.BEFORE),
    )


def sequence_features() -> dict[str, Column]:
    """Return feature expressions that compare a payment with the user's earlier payments.

    Requires the columns added by ``add_user_history_columns``.
    """
    return {
        "gap_ms": F.try_subtract("timestamp", "previous.timestamp"),
        "previous_size": F.col("previous.size"),
        "same_merchant": F.col("merchant_id") == F.col("previous.merchant_id"),
        "same_location": F.col("location") == F.col("previous.location"),
        "size_for_past": F.abs(
            log_amount() - F.try_divide("earlier_size", "earlier_payments")
        ),
    }
