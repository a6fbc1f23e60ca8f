"""Streaming alerts on screened messages, and suspicious messages that scheduled checks miss."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import MICROS, floor_div
from paysieve.operators.alerts import (
    ALERT_DETAILS,
    alert_payloads,
    filter_alertable,
    with_extra_rule,
)
from paysieve.operators.rules import Rule
from paysieve.operators.screening import screen_messages
from paysieve.plans.alerts.delivery import AlertChannel
from paysieve.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_POLICY, DEFAULT_THRESHOLD, AlertPolicy
from paysieve.sources.datasets import MESSAGES
from paysieve.streaming.first_arrivals import deduplicate_by_first_arrival
from paysieve.streaming.job import AppendJob, ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

ALERT = schema(
    title=STRING,
    transaction_id=STRING,
    user_id=INT,
    amount=DOUBLE,
    currency=STRING,
    location=STRING,
    timestamp=TIMESTAMP,
    reason=STRING,
)
MISSED_ALERT = schema(
    msg_offset=LONG,
    transaction_id=STRING,
    amount=DOUBLE,
    event_time=TIMESTAMP,
    reason=STRING,
    late_seconds=LONG,
)


class AlertFeed(ForeachBatchJob):
    """Emits one alert per transaction id, for its first suspicious message with an event time.

    Consumes a stream of raw messages. Unlike the monitor's scheduled checks, it has no alert
    limit, emits no duplicates and does not miss late payments.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
        channel: AlertChannel | None = None,
        extra_rules: Sequence[Rule] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", ALERT)
        self._threshold = threshold
        self._channel = channel
        self._extra_rules = extra_rules

    def findings(self) -> DataFrame:
        """Return the alert log."""
        return self.alerts.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        suspicious_df = filter_alertable(
            screen_messages(stream, self._threshold, self._extra_rules)
        )
        with_rule_df = with_extra_rule(
            suspicious_df, self._threshold, self._extra_rules
        )
        detail_cols = [name for name in ALERT_DETAILS if name != "transaction_id"]
        deduped_df = deduplicate_by_first_arrival(
            with_rule_df, "msg_offset", [*detail_cols, "at_timestamp", "extra_rule"]
        )
        return alert_payloads(deduped_df, self._threshold)

    def write(self, batch: DataFrame, label: str) -> None:
        self.alerts.append(batch, label)
        if self._channel:
            self._channel.send(batch, label)


def stream_alert_feed(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replay all messages and return the alert log, with one row per suspicious payment."""
    feed = AlertFeed(spark, new_scratch_path(spark, "alert_feed"), threshold)
    replay(feed, MESSAGES.read(spark, data_dir), "msg_offset", batches=batches)
    return feed.findings()


class LateSuspiciousCollector(AppendJob):
    """Collects screened suspicious messages that lack an event time or miss the lookback window."""

    shape = MISSED_ALERT

    def __init__(
        self, spark: SparkSession, folder: str, policy: AlertPolicy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder)
        self._lookback = policy.lookback_seconds * MICROS

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("broker_time") - F.unix_micros("at_timestamp")
        reason = F.when(delay_micros.isNull(), "undated").when(
            delay_micros > self._lookback, "late"
        )
        is_suspicious = (
            F.col("is_suspicious_rule") & F.col("transaction_id").isNotNull()
        )
        return stream.filter(is_suspicious & reason.isNotNull()).select(
            "msg_offset",
            "transaction_id",
            "amount",
            F.col("at_timestamp").alias("event_time"),
            reason.alias("reason"),
            floor_div(delay_micros, MICROS).alias("late_seconds"),
        )


def stream_late_suspicious(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return suspicious messages that need manual review because no alert check can match them."""
    job = LateSuspiciousCollector(
        spark, new_scratch_path(spark, "late_suspicious"), policy
    )
    screen = partial(screen_messages, threshold=policy.threshold)
    replay(job, MESSAGES.read(spark, data_dir), "msg_offset", screen, batches)
    return job.findings()
