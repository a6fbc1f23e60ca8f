"""The alert monitor, which polls the index for recent suspicious payments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.functions.times import MICROS, ceil_div
from paysieve.operators.alerts import (
    alert_payloads,
    alert_response,
    lookback_start,
    polled_alerts,
    recent_alerts,
)
from paysieve.schemas import INT, LONG, TIMESTAMP, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_POLICY, AlertPolicy
from paysieve.sources.datasets import INDEX
from paysieve.sources.tables import Table


class PollLog:
    """A log of the monitor's results: every alert found, and the alert count per poll."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: AlertPolicy = DEFAULT_POLICY
    ):
        poll_schema = schema(poll_time=TIMESTAMP)
        alert_schema = schema(
            poll_schema, schemas.INDEX, alert_rank=INT, checked_at=TIMESTAMP
        )
        self.policy = policy
        self.alerts = Table(spark, f"{folder}/alerts", alert_schema)
        self.counts = Table(
            spark, f"{folder}/polls", schema(poll_schema, alert_count=LONG)
        )

    def run_checks(
        self, index: DataFrame, label: str, until: Column, after: Column | None = None
    ) -> DataFrame:
        """Run the polls in ``(after, until]``, log them once per label and return their alerts."""
        polled_df = polled_alerts(index, until, self.policy, after)
        self.alerts.append(polled_df.withColumn("checked_at", until), label)
        alerts = self.alerts.written(label)
        counts = alerts.groupBy("poll_time").agg(F.count("*").alias("alert_count"))
        self.counts.append(counts, label)
        return alerts


def last_poll_time(index: DataFrame, policy: AlertPolicy = DEFAULT_POLICY) -> Column:
    """Return the time of the first poll at or after the index's last write."""
    last_write = F.unix_micros(lookback_start(index, None))
    interval = policy.interval_seconds * MICROS
    return F.timestamp_micros(ceil_div(last_write, interval) * interval)


def alert_monitor_polls(
    spark: SparkSession, data_dir: str, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the alerts of every poll, up to the first poll at or after the index's last write."""
    index = INDEX.read(spark, data_dir)
    poll_log = PollLog(spark, new_scratch_path(spark, "monitor"), policy)
    return poll_log.run_checks(index, "all", last_poll_time(index, policy)).select(
        "poll_time", "alert_rank", "transaction_id", "user_id", "amount", "at_timestamp"
    )


def recent_alert_payloads(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the alert payloads of one poll at ``now``, by default the index's last write time."""
    index = INDEX.read(spark, data_dir)
    return alert_payloads(
        recent_alerts(index, _optional_timestamp_literal(now), policy), policy.threshold
    )


def recent_alert_response(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the response to a request for recent alerts: their count and the JSON listing them."""
    index = INDEX.read(spark, data_dir)
    return alert_response(index, _optional_timestamp_literal(now), policy)


def _optional_timestamp_literal(now: datetime | None) -> Column | None:
    return None if now is None else F.lit(now)
