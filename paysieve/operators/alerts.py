"""Select the index documents to alert on and build their alert payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.json_text import to_json_object
from paysieve.functions.times import MICROS, ceil_div, floor_div, seconds_before
from paysieve.operators.ranges import top_per_tick
from paysieve.operators.rules import Rule, first_fired_rule, over_threshold
from paysieve.schemas import PAYMENT
from paysieve.settings import DEFAULT_POLICY, HOME_CURRENCY, AlertPolicy

# Downstream alert consumers expect this wording and field order.
ALERT_TITLE = "PHÁT HIỆN GIAO DỊCH ĐÁNG NGỜ"
ALERT_REASON = "Giao dịch vượt ngưỡng {threshold:.1f} {currency}"
ALERT_RULE_REASON = "Giao dịch vi phạm quy tắc "
ALERT_DETAILS = ("transaction_id", "user_id", "amount", "currency", "location")


def _newest_first() -> list[Column]:
    return [F.desc("at_timestamp"), F.asc("transaction_id")]


def lookback_start(index: DataFrame, now: Column | None, seconds: int = 0) -> Column:
    """Return the timestamp ``seconds`` before ``now``, or before the last index write if None.

    The latter is a bare scalar subquery, since arithmetic around it prevents predicate pushdown.
    """
    if now is None:
        return index.agg(seconds_before(F.max("indexed_at"), seconds)).scalar()
    return seconds_before(now, seconds)


def filter_alertable(documents: DataFrame) -> DataFrame:
    """Return the flagged documents that have an event time."""
    return documents.filter(
        F.col("is_suspicious_rule") & F.col("at_timestamp").isNotNull()
    )


def is_active_alert(now: Column, policy: AlertPolicy = DEFAULT_POLICY) -> Column:
    """Return whether a document is flagged, with an event time in the lookback window or later."""
    return _is_flagged_since(seconds_before(now, policy.lookback_seconds))


def _is_flagged_since(start_time: Column) -> Column:
    return F.col("is_suspicious_rule") & (F.col("at_timestamp") >= start_time)


def open_alerts(
    index: DataFrame, now: Column | None, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return all documents matched by a poll at ``now``, or at the last index write if None."""
    return index.filter(
        _is_flagged_since(lookback_start(index, now, policy.lookback_seconds))
    )


def recent_alerts(
    index: DataFrame, now: Column | None, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run one poll: return the newest ``open_alerts`` up to the policy limit, ties broken by id."""
    return open_alerts(index, now, policy).orderBy(*_newest_first()).limit(policy.limit)


def alert_response(
    index: DataFrame, now: Column | None, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate ``recent_alerts`` into one row: ``alert_count`` and a JSON response ``body``.

    The body contains ``count`` and ``alerts``, which lists the documents newest first. Timestamps
    are in epoch milliseconds, matching the search index.
    """
    document = F.struct(
        *PAYMENT.names,
        F.unix_millis("at_timestamp").alias("@timestamp"),
        F.unix_millis("datetime").alias("datetime"),
        "is_suspicious_rule",
    )
    sort_entry = F.struct(
        -F.unix_micros("at_timestamp"), "transaction_id", document.alias("document")
    )
    count = F.count("*")
    alerts = F.sort_array(F.collect_list(sort_entry))["document"]
    body = to_json_object(count.alias("count"), alerts.alias("alerts"))
    return recent_alerts(index, now, policy).agg(
        count.alias("alert_count"), body.alias("body")
    )


def polled_alerts(
    index: DataFrame,
    until: Column,
    policy: AlertPolicy = DEFAULT_POLICY,
    after: Column | None = None,
) -> DataFrame:
    """Return the documents alerted by each poll, with ``poll_time`` and ``alert_rank`` columns.

    Polls occur at multiples of the policy interval, from ``after`` (exclusive) to ``until``
    (inclusive). Each sees only the documents indexed by then. All polls are computed in one query.
    """
    interval_micros = policy.interval_seconds * MICROS
    first_tick = ceil_div(F.unix_micros("indexed_at"), interval_micros)
    if after is not None:
        index = open_alerts(index, after, policy)
        first_tick = F.greatest(
            first_tick, floor_div(F.unix_micros(after), interval_micros) + 1
        )
    expiry_micros = F.unix_micros("at_timestamp") + policy.lookback_seconds * MICROS
    last_tick = floor_div(F.least(expiry_micros, F.unix_micros(until)), interval_micros)
    candidates = filter_alertable(index).withColumns(
        {"_first": first_tick, "_last": last_tick}
    )
    return top_per_tick(
        candidates, "_first", "_last", _newest_first(), policy.limit
    ).select(
        F.timestamp_micros(F.col("tick") * interval_micros).alias("poll_time"),
        F.col("rank").alias("alert_rank"),
        *index.columns,
    )


def with_extra_rule(
    payments: DataFrame, threshold: float, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``extra_rule``: the first of ``rules`` that fires, if the amount threshold rule does not.

    Index documents have no ``received_at``, so ``indexed_at`` is used instead.
    """
    if "received_at" not in payments.columns:
        payments = payments.withColumn("received_at", F.col("indexed_at"))
    within_threshold = ~over_threshold(threshold).fires
    return payments.withColumn(
        "extra_rule", F.when(within_threshold, first_fired_rule(rules))
    )


def alert_payloads(documents: DataFrame, threshold: float) -> DataFrame:
    """Build the alert payload for each document, with the event time as its ``timestamp``.

    The reason names the document's ``extra_rule`` if it has one, and the threshold otherwise.
    """
    reason = F.lit(ALERT_REASON.format(threshold=threshold, currency=HOME_CURRENCY))
    if "extra_rule" in documents.columns:
        reason = F.coalesce(F.concat(F.lit(ALERT_RULE_REASON), "extra_rule"), reason)
    return documents.select(
        F.lit(ALERT_TITLE).alias("title"),
        *ALERT_DETAILS,
        F.col("at_timestamp").alias("timestamp"),
        reason.alias("reason"),
    )


def alert_body() -> Column:
    """Serialize a row of ``alert_payloads`` to JSON, with its timestamp in epoch milliseconds."""
    timestamp_millis = F.unix_millis("timestamp").alias("timestamp")
    return to_json_object("title", *ALERT_DETAILS, timestamp_millis, "reason")
