"""Tests that extra rules apply consistently across all flagging and alerting jobs."""

import json

import pytest

from paysieve.deployment import Deployment
from paysieve.operators.rules import foreign_currency, future_stamp, over_threshold
from paysieve.settings import Settings
from paysieve.streaming.alerting.feed import AlertFeed
from tests.awkward import MIDNIGHT_MS
from tests.builders import payment, records, collect_sorted


@pytest.fixture
def rules(spark):
    return [over_threshold(), foreign_currency(), future_stamp()]


@pytest.fixture
def deployment(spark, folder):
    payments = [
        payment("large", amount=4e4, currency="USD"),
        payment("dollars", amount=5.0, currency="USD", timestamp=MIDNIGHT_MS - 61_000),
        payment("ahead", timestamp=MIDNIGHT_MS + 60_001),
        payment("plain", timestamp=MIDNIGHT_MS + 60_000),
    ]
    instance = Deployment(spark, Settings(home=f"{folder}/home"))
    instance.publish(records(spark, *payments))
    return instance


def flagged(deployment):
    return collect_sorted(
        deployment.history.read().filter("is_suspicious_rule"), "transaction_id"
    )


def test_screening_backfill_and_reflagging_are_consistent(deployment, rules, tmp_path):
    deployment.screen(rules, catch_up=True)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "day.json").write_text(
        json.dumps(payment("archived", amount=4e4))
    )
    deployment.backfill(str(tmp_path / "archive"), rules)
    assert deployment.reflag(rules) == 0
    assert flagged(deployment) == ["ahead", "archived", "dollars", "large"]

    high_threshold_deployment = Deployment(
        deployment.spark, Settings(home=deployment.settings.home, threshold=5e4)
    )
    assert high_threshold_deployment.reflag(rules[1:], old_threshold=3e4) == 1
    assert flagged(high_threshold_deployment) == ["ahead", "dollars", "large"]


def test_alert_reason_identifies_triggered_rule(spark, deployment, rules):
    deployment.feed_alerts(rules, catch_up=True)
    alerts_df = AlertFeed(spark, f"{deployment.settings.home}/alert_feed").findings()
    assert collect_sorted(alerts_df, "transaction_id", "reason") == [
        ("ahead", "Giao dịch vi phạm quy tắc future_stamp"),
        ("dollars", "Giao dịch vi phạm quy tắc foreign_currency"),
        ("large", "Giao dịch vượt ngưỡng 30000.0 VND"),
    ]


def test_watch_jobs_apply_extra_rules(deployment, rules):
    deployment.watch(["late", "cooldown", "minute-totals"], rules, catch_up=True)
    assert collect_sorted(deployment.findings("late"), "transaction_id") == ["dollars"]
    assert collect_sorted(deployment.findings("cooldown"), "covered_by") == [
        None,
        "large",
        "large",
    ]
    assert collect_sorted(deployment.findings("minute-totals"), "suspicious_count") == [
        0,
        1,
        1,
    ]
