"""Webhook alert delivery, delivery auditing and retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import MICROS
from paysieve.operators.alerts import alert_body, alert_payloads, filter_alertable
from paysieve.session import new_scratch_path
from paysieve.settings import DEFAULT_POLICY, DEFAULT_THRESHOLD, AlertPolicy
from paysieve.sources.datasets import DELIVERIES, INDEX
from paysieve.sources.tables import Table, save
from paysieve.sources.webhooks import DELIVERY_LOG, REQUEST, Receiver, post_requests


def succeeded() -> Column:
    """Return whether a logged delivery attempt received a 2xx status; never null."""
    return F.coalesce(F.col("status_code").between(200, 299), F.lit(False))


class AlertChannel:
    """A webhook sink for alerts. Without a receiver, alerts are only logged to ``unsent``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        receiver: Receiver | None,
        connections: int = 0,
    ) -> None:
        self._receiver = receiver
        self._connections = connections
        self.deliveries = Table(spark, f"{folder}/deliveries", DELIVERY_LOG)
        self.unsent = Table(spark, f"{folder}/unsent", REQUEST)

    def send(self, payloads: DataFrame, label: str | None = None) -> None:
        """Attempt each ``alert_payloads`` row once, unless ``label`` has already been logged."""
        self.post(payloads.select("transaction_id", alert_body().alias("body")), label)

    def post(self, requests: DataFrame, label: str | None = None) -> None:
        """Like ``send``, but for rows of ``transaction_id`` and an already serialized ``body``."""
        if self._receiver is None:
            self.unsent.append(requests, label)
        else:
            self.deliveries.append(
                post_requests(requests, self._receiver, self._connections), label
            )

    def outcomes(self) -> DataFrame:
        """Return every alert submitted to this channel, with its status code if it has one."""
        log = self.deliveries.read().unionByName(
            self.unsent.read(), allowMissingColumns=True
        )
        return log.select(
            "transaction_id", "status_code", succeeded().alias("delivered"), "body"
        )


def alert_webhook_delivery(
    spark: SparkSession,
    data_dir: str,
    receiver: Receiver | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Post an alert for every flagged document, or only log it if there is no receiver."""
    channel = AlertChannel(spark, new_scratch_path(spark, "webhook"), receiver)
    channel.send(
        alert_payloads(filter_alertable(INDEX.read(spark, data_dir)), threshold)
    )
    return channel.outcomes()


def delivery_stats_per_payment(deliveries: DataFrame) -> DataFrame:
    """Return ``attempts``, ``successes`` and ``first_success_at`` per payment.

    Duplicate log entries for an attempt are counted once.
    """
    return (
        deliveries.select(
            "attempt_id", "transaction_id", "sent_at", succeeded().alias("succeeded")
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("succeeded").alias("successes"),
            F.min(F.when(F.col("succeeded"), F.col("sent_at"))).alias(
                "first_success_at"
            ),
        )
    )


def alert_coverage(
    index: DataFrame, deliveries: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each flagged document's alert as never sent, failed, delivered once or repeated.

    ``outside_lookback`` marks documents that no poll could have found, because they were too old
    when indexed or have no timestamp.
    """
    delivery_stats = delivery_stats_per_payment(deliveries)
    status = (
        F.when(F.col("attempts") == 0, "never_sent")
        .when(F.col("successes") == 0, "failed")
        .when(F.col("successes") == 1, "once")
        .otherwise("repeated")
    )
    indexing_lag = F.unix_micros("indexed_at") - F.unix_micros("at_timestamp")
    outside_lookback = F.coalesce(
        indexing_lag > policy.lookback_seconds * MICROS, F.lit(True)
    )
    return (
        index.filter("is_suspicious_rule")
        .join(delivery_stats, "transaction_id", "left")
        .fillna(0, ["attempts", "successes"])
        .select(
            *delivery_stats.columns,
            status.alias("status"),
            outside_lookback.alias("outside_lookback"),
        )
    )


def alert_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alert delivery status of each suspicious payment."""
    return alert_coverage(INDEX.read(spark, data_dir), DELIVERIES.read(spark, data_dir))


def failed_alerts(deliveries: DataFrame, index: DataFrame) -> DataFrame:
    """Return payments whose attempts all failed, with the last attempt and ``still_suspicious``."""
    last_attempt = F.max_by(
        F.struct("sent_at", "status_code", "error_text"),
        F.struct("sent_at", "attempt_id"),
    )
    flagged = index.filter("is_suspicious_rule").select(
        "transaction_id", "is_suspicious_rule"
    )
    return (
        deliveries.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.bool_or(succeeded()).alias("delivered"),
            last_attempt.alias("last"),
        )
        .filter(~F.col("delivered"))
        .join(flagged, "transaction_id", "left")
        .select(
            "transaction_id",
            "attempts",
            F.col("last.sent_at").alias("last_sent_at"),
            F.col("last.status_code").alias("last_status_code"),
            F.col("last.error_text").alias("last_error_text"),
            F.col("is_suspicious_rule").isNotNull().alias("still_suspicious"),
        )
    )


def webhook_retry_queue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the failed alerts as a retry queue, overwriting the existing one in ``folder``."""
    failed = failed_alerts(
        DELIVERIES.read(spark, data_dir), INDEX.read(spark, data_dir)
    )
    return save(failed, "retry_queue", folder)


def resend(
    channel: AlertChannel,
    deliveries: DataFrame,
    index: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Retry each alert whose ``deliveries`` all failed, if it is still flagged in the index.

    The last attempt's ``body`` is reused if it was logged, because the index loses the cents of
    large amounts. Otherwise the alert is rebuilt from the document, even if it has no timestamp.
    """
    retry_ids = failed_alerts(deliveries, index).select("transaction_id")
    documents = index.filter("is_suspicious_rule").join(
        retry_ids, "transaction_id", "left_semi"
    )
    payloads = alert_payloads(documents, threshold)
    body = alert_body()
    if "body" in deliveries.columns:
        last_bodies = deliveries.groupBy("transaction_id").agg(
            F.max_by("body", "sent_at").alias("body")
        )
        payloads = payloads.join(last_bodies, "transaction_id", "left")
        body = F.coalesce("body", body)
    channel.post(payloads.select("transaction_id", body.alias("body")))


def resend_failed_alerts(
    spark: SparkSession, data_dir: str, receiver: Receiver | None = None
) -> DataFrame:
    """Resend the alerts in the retry queue, or only log them if there is no receiver."""
    channel = AlertChannel(spark, new_scratch_path(spark, "webhook"), receiver)
    resend(channel, DELIVERIES.read(spark, data_dir), INDEX.read(spark, data_dir))
    return channel.outcomes().drop("body")
