"""Performance dashboard: ingest and alert latency, and topic and webhook health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.faults import REJECTION_REASONS
from paysieve.functions.times import (
    HOUR,
    MICROS,
    MILLIS,
    MINUTE,
    floor_div,
    period_start,
    utc_date,
)
from paysieve.operators.alerts import filter_alertable
from paysieve.operators.joins import join_lookup
from paysieve.operators.ordered import WindowFrame, with_window_measures, highest
from paysieve.operators.quantiles import percentile_of, value_distribution
from paysieve.operators.screening import screen_messages
from paysieve.plans.alerts.delivery import delivery_stats_per_payment, succeeded
from paysieve.session import materialize
from paysieve.sources.datasets import DELIVERIES, HISTORY, INDEX, MESSAGES


def compute_ingest_latency(history: DataFrame, index: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-write latency per store and write hour."""

    def select_latency(
        store: str, df: DataFrame, write_col: str, event_col: str
    ) -> DataFrame:
        return df.dropna(subset=[write_col, event_col]).select(
            F.lit(store).alias("store"),
            period_start(F.col(write_col), HOUR).alias("hour_start"),
            (F.unix_millis(write_col) - F.unix_millis(event_col)).alias("delay"),
        )

    latencies = select_latency(
        "history", history, "created_at", "datetime"
    ).unionByName(select_latency("index", index, "indexed_at", "at_timestamp"))
    slow_count = F.when(F.col("delay") > MINUTE * MILLIS, F.col("frequency")).otherwise(
        0
    )
    return (
        value_distribution(latencies, ["store", "hour_start"], "delay")
        .groupBy("store", "hour_start")
        .agg(
            F.sum("frequency").alias("row_count"),
            *[
                percentile_of("delay", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ],
            F.max("delay").alias("max_ms"),
            F.sum(slow_count).alias("over_minute"),
        )
    )


def ingest_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingest latency for the history table and the index."""
    return compute_ingest_latency(
        HISTORY.read(spark, data_dir), INDEX.read(spark, data_dir)
    )


def compute_alert_delays(index: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count flagged payments per UTC day and compute exact percentiles of time to first alert.

    The percentiles cover delivered alerts only and are null for days with none.
    """
    keys = ["event_date"]
    delay = F.unix_millis("first_success_at") - F.unix_millis("at_timestamp")
    alerts = materialize(
        filter_alertable(index)
        .join(delivery_stats_per_payment(deliveries), "transaction_id", "left")
        .select(
            utc_date(F.col("at_timestamp")).alias("event_date"), delay.alias("delay")
        )
    )
    counts = alerts.groupBy(*keys).agg(
        F.count("*").alias("suspicious_count"),
        F.count("delay").alias("delivered_count"),
    )
    percentiles = [
        percentile_of("delay", percent).alias(f"p{percent}_ms") for percent in (50, 95)
    ]
    delays_by_day = value_distribution(alerts.dropna(), keys, "delay").groupBy(*keys)
    return counts.join(
        delays_by_day.agg(*percentiles, F.max("delay").alias("max_ms")), keys, "left"
    )


def alert_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from a suspicious payment to its first successful alert delivery."""
    return compute_alert_delays(
        INDEX.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )


def count_rejections_by_hour(messages: DataFrame) -> DataFrame:
    """Count messages per UTC arrival hour, and those the history table rejects for each reason."""
    hour = period_start(F.col("broker_time"), HOUR).alias("hour_start")
    return (
        screen_messages(messages)
        .groupBy(hour)
        .agg(
            F.count("*").alias("message_count"),
            *[
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            (F.count("reason") / F.count("*")).alias("refused_share"),
        )
    )


def refusals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected messages by hour and reason, to show when and how a producer failed."""
    return count_rejections_by_hour(MESSAGES.read(spark, data_dir))


def find_message_gaps(messages: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Find message gaps over ``gap_seconds`` and count arrivals in the ``gap_seconds`` after each.

    No such gap fits inside a period of that length, so only each period's first and last
    timestamps need sorting, and the catch-up window extends at most into the next period.
    """
    gap_micros = gap_seconds * MICROS
    arrival_micros = F.unix_micros("broker_time")
    arrivals = messages.select(
        "msg_offset",
        arrival_micros.alias("moment"),
        floor_div(arrival_micros, gap_micros).alias("period"),
    )
    bounds = F.min("moment").alias("until"), F.max("moment").alias("last")
    periods = materialize(arrivals.groupBy("period").agg(*bounds))
    gaps = materialize(
        with_window_measures(
            periods, [], ["period"], since=highest("last", WindowFrame.BEFORE)
        )
        .filter(F.col("until") - F.col("since") > gap_micros)
        .select(
            "since",
            "until",
            F.explode(F.array("period", F.col("period") + 1)).alias("period"),
        )
    )
    return (
        join_lookup(arrivals, gaps, ["period"])
        .filter(F.col("moment") < F.col("until") + gap_micros)
        .groupBy(
            F.timestamp_micros("since").alias("silent_from"),
            F.timestamp_micros("until").alias("silent_until"),
            floor_div(F.col("until") - F.col("since"), MICROS // MILLIS).alias(
                "silent_ms"
            ),
        )
        .agg(F.count("*").alias("catch_up_messages"))
    )


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over a minute in which the topic received no messages."""
    return find_message_gaps(MESSAGES.read(spark, data_dir))


def compute_webhook_health(deliveries: DataFrame) -> DataFrame:
    """Count webhook attempts per UTC hour by outcome, after deduplicating the delivery log."""
    no_response = F.col("status_code").isNull()
    return (
        deliveries.select("attempt_id", "sent_at", "transaction_id", "status_code")
        .distinct()
        .groupBy(period_start(F.col("sent_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("succeeded"),
            F.count_if(~succeeded() & ~no_response).alias("rejected"),
            F.count_if(no_response).alias("unanswered"),
            F.count_distinct("transaction_id").alias("alerted_ids"),
            (F.count_if(~succeeded()) / F.count("*")).alias("failure_share"),
        )
    )


def webhook_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery outcomes for the alert webhook."""
    return compute_webhook_health(DELIVERIES.read(spark, data_dir))
