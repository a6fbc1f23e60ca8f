"""Fraud verdicts derived from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each payment's ``verdict`` from its latest review with a non-null ``is_fraud``."""
    latest_verdict = F.max_by("is_fraud", F.struct("reviewed_at", "review_id"))
    return (
        reviews.dropna(subset=["transaction_id", "is_fraud"])
        .groupBy("transaction_id")
        .agg(latest_verdict.alias("verdict"))
    )


def confirmed_fraud(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``payments`` whose final verdict is fraud."""
    return payments.join(
        final_verdicts(reviews).filter("verdict"), "transaction_id", "left_semi"
    )
