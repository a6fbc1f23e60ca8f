"""Daily alert digests for non-real-time channels such as email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import home_currency_amount, money_sum
from paysieve.functions.times import utc_date
from paysieve.operators.keys import top_per_key
from paysieve.sources.datasets import HISTORY


def daily_digests(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Aggregate suspicious payments per user and UTC day, with the IDs of the ``top_n`` largest."""
    digest_key = ["user_id", "event_date"]
    flagged = history.filter(
        F.col("is_suspicious_rule") & F.col("datetime").isNotNull()
    )
    alerts = flagged.withColumn("event_date", utc_date(F.col("datetime")))
    totals = alerts.groupBy(*digest_key).agg(
        F.count("*").alias("alert_count"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
        money_sum(home_currency_amount()).alias("vnd_total"),
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("place", "transaction_id")))
    top_payments = (
        top_per_key(
            alerts,
            digest_key,
            [F.desc("amount"), F.asc("transaction_id")],
            top_n,
            "place",
        )
        .groupBy(*digest_key)
        .agg(F.array_join(ranked_ids["transaction_id"], ",").alias("top_ids"))
    )
    return totals.join(top_payments, digest_key)


def alert_digest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one digest for each user and day with suspicious payments."""
    return daily_digests(HISTORY.read(spark, data_dir))
