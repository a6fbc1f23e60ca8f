"""Tests for alert checks, the streaming monitor and webhook delivery."""

import json
import struct
import threading
import time

import pytest
from pyspark.sql import functions as F

from paysieve.operators.alerts import recent_alerts
from paysieve.plans.alerts.delivery import alert_webhook_delivery, resend
from paysieve.plans.alerts.monitor import recent_alert_payloads, recent_alert_response
from paysieve.streaming.alerting.feed import AlertFeed
from paysieve.streaming.replay import replay
from tests.awkward import MIDNIGHT, MIDNIGHT_MS
from tests.builders import messages, payment, explain_plan, records, collect_sorted
from tests.comparing import run_sql


def flagged(name, seconds=0):
    timestamp_ms = None if seconds is None else MIDNIGHT_MS + seconds * 1000
    return payment(name, amount=4e4, timestamp=timestamp_ms)


def to_float32_bytes(value):
    return None if value is None else struct.pack("f", float(value))


@pytest.mark.parametrize("job", [recent_alert_payloads, recent_alert_response])
def test_lookback_filter_is_pushed_down_to_file_scan(spark, sample_export, job):
    assert "GreaterThanOrEqual(at_timestamp" in explain_plan(job(spark, sample_export))


def test_feed_distinguishes_batches_with_frozen_clock(spark, folder, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(MIDNIGHT))
    feed = AlertFeed(spark, folder)
    replay(feed, messages(spark, *map(flagged, "aaaaab")), "msg_offset")
    assert collect_sorted(feed.findings(), "transaction_id") == ["a", "b"]


def test_response_lists_recent_alerts_newest_first(spark, export):
    expected = run_sql(
        "SELECT transaction_id, epoch_ms(timestamp) AS millis FROM ${recent_alert_payloads} "
        "ORDER BY timestamp DESC, transaction_id",
        export,
    ).to_pylist()
    (response,) = recent_alert_response(spark, export).collect()
    body = json.loads(response.body)
    assert response.alert_count == body["count"] == len(expected)
    assert [
        (alert["transaction_id"], alert["@timestamp"]) for alert in body["alerts"]
    ] == [tuple(row.values()) for row in expected]


def test_each_alert_is_posted_once_despite_other_delivery_failures(spark, export):
    expected = run_sql(
        "SELECT transaction_id, user_id, amount, currency, location, "
        "epoch_ms(at_timestamp) AS timestamp FROM transactions_index "
        "WHERE is_suspicious_rule AND at_timestamp IS NOT NULL ORDER BY transaction_id",
        export,
    ).to_pylist()

    def flaky_post(body, headers):
        last_char = json.loads(body)["transaction_id"][-1:]
        if last_char == "0":
            raise ConnectionError("no answer")
        return 500 if last_char == "1" else 200

    delivery_log = (
        alert_webhook_delivery(spark, export, flaky_post)
        .orderBy("transaction_id")
        .collect()
    )
    for attempt, document in zip(delivery_log, expected, strict=True):
        expected_status = {"0": None, "1": 500}.get(
            document["transaction_id"][-1:], 200
        )
        assert (attempt.status_code, attempt.delivered) == (
            expected_status,
            expected_status == 200,
        )
        body = json.loads(attempt.body)
        assert to_float32_bytes(body.pop("amount")) == to_float32_bytes(
            document.pop("amount")
        )
        assert body == document | {
            "title": "PHÁT HIỆN GIAO DỊCH ĐÁNG NGỜ",
            "reason": "Giao dịch vượt ngưỡng 30000.0 VND",
        }
