"""Audit of producer timestamps for clock skew and wrong units.

Alert checks use the producer's timestamp. A merchant whose clock is behind, or who uses the wrong
unit, never triggers an alert, and one whose clock is ahead crowds out all other merchants' alerts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, MICROS, MILLIS, floor_div
from paysieve.settings import DEFAULT_POLICY, AlertPolicy
from paysieve.sources.datasets import RECORDS

_TIMESTAMP_STATUSES = (
    "on_time",
    "late",
    "ahead",
    "in_seconds",
    "in_microseconds",
    "undated",
)
# Assume a timestamp uses another unit if, read in that unit, it is this close to ``received_at``.
_UNIT_MATCH_TOLERANCE_SECONDS = 30 * DAY


def classify_timestamp(tolerance_seconds: int) -> Column:
    """Return a status label for a record's ``timestamp`` relative to its ``received_at``."""
    timestamp = F.col("timestamp")
    received_seconds = F.unix_seconds("received_at")
    received_ms = F.unix_millis("received_at")
    bounds = (
        received_seconds - _UNIT_MATCH_TOLERANCE_SECONDS,
        received_seconds + _UNIT_MATCH_TOLERANCE_SECONDS,
    )
    tolerance_ms = tolerance_seconds * MILLIS
    return (
        F.when(timestamp.isNull(), "undated")
        .when(
            timestamp.between(received_ms - tolerance_ms, received_ms + tolerance_ms),
            "on_time",
        )
        .when(timestamp.between(*bounds), "in_seconds")
        .when(floor_div(timestamp, MICROS).between(*bounds), "in_microseconds")
        .when(timestamp < received_ms, "late")
        .otherwise("ahead")
    )


def summarize_timestamp_statuses(
    records: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each merchant's records by ``classify_timestamp`` status.

    ``misdated_suspicious`` counts the over-threshold records whose status is not ``on_time``.
    """
    status = F.col("finding")
    is_misdated_suspicious = (F.col("amount") > policy.threshold) & (
        status != "on_time"
    )
    return (
        records.withColumn("finding", classify_timestamp(policy.lookback_seconds))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("record_count"),
            *[F.count_if(status == name).alias(name) for name in _TIMESTAMP_STATUSES],
            F.count_if(is_misdated_suspicious).alias("misdated_suspicious"),
        )
    )


def sender_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps per merchant that are on time, late, ahead, in the wrong unit or missing."""
    return summarize_timestamp_statuses(RECORDS.read(spark, data_dir))
