"""Funnel analysis of where confirmed fraud drops out between screening and alert delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import home_currency_amount, money_sum, to_cents
from paysieve.functions.times import utc_date
from paysieve.operators.verdicts import final_verdicts
from paysieve.plans.alerts.delivery import delivery_stats_per_payment
from paysieve.sources.datasets import DELIVERIES, HISTORY, INDEX, REVIEWS

_STAGES = ("not_stored", "unflagged", "never_sent", "failed", "delivered")


def fraud_by_stage(
    history: DataFrame, index: DataFrame, reviews: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count confirmed fraud per UTC day and funnel stage, and sum amounts with no delivered alert.

    Each stage has its own fix: ``not_stored`` (in neither store, so its date is null) needs a
    backfill, ``unflagged`` needs better rules, ``never_sent`` needs the alert feed instead of the
    capped monitor, and ``failed`` needs retries. Payments missing from history fall back to the
    index.
    """

    def select_payment_struct(
        payments: DataFrame, amount: Column, struct_col: str
    ) -> DataFrame:
        fields = F.struct(
            amount.alias("amount"), "currency", "datetime", "is_suspicious_rule"
        )
        return payments.select("transaction_id", fields.alias(struct_col))

    stage = (
        F.when(F.col("successes") > 0, "delivered")
        .when(F.col("attempts") > 0, "failed")
        .when(F.col("stored").isNull() & F.col("indexed").isNull(), "not_stored")
        .when(F.col("is_suspicious_rule"), "never_sent")
        .otherwise("unflagged")
    )
    indexed_amount = to_cents(F.col("amount").cast("double"))
    return (
        final_verdicts(reviews)
        .filter("verdict")
        .join(
            select_payment_struct(history, F.col("amount"), "stored"),
            "transaction_id",
            "left",
        )
        .join(
            select_payment_struct(index, indexed_amount, "indexed"),
            "transaction_id",
            "left",
        )
        .withColumn("payment", F.coalesce("stored", "indexed"))
        .select("*", "payment.*")
        .join(delivery_stats_per_payment(deliveries), "transaction_id", "left")
        .groupBy(utc_date(F.col("datetime")).alias("event_date"))
        .agg(
            F.count("*").alias("fraud_count"),
            *[F.count_if(stage == name).alias(name) for name in _STAGES],
            money_sum(F.when(stage != "delivered", home_currency_amount())).alias(
                "unalerted_vnd"
            ),
        )
    )


def fraud_alert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily confirmed fraud as not stored, unflagged, never sent, failed or delivered."""
    tables = (
        dataset.read(spark, data_dir)
        for dataset in (HISTORY, INDEX, REVIEWS, DELIVERIES)
    )
    return fraud_by_stage(*tables)
