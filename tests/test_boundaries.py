"""Boundary tests for rules and reports, using synthetic data and hand-computed results."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.operators.screening import enrich_payments
from paysieve.plans.alerts import delivery
from paysieve.plans.dashboards import performance, suspicious
from paysieve.plans.intake.records import validate_records, find_duplicate_ids
from paysieve.plans.rules import evaluation, thresholds
from paysieve.schemas import (
    DELIVERY,
    INDEX,
    MESSAGE,
    THRESHOLD_SETTING,
    conform_to_schema,
)
from tests.awkward import MIDNIGHT, MIDNIGHT_MS
from tests.builders import (
    messages,
    payment,
    explain_plan,
    records,
    reviews,
    collect_sorted,
)


def at(offset_ms, transaction_id=None, **overrides):
    return payment(
        transaction_id or str(offset_ms), timestamp=MIDNIGHT_MS + offset_ms, **overrides
    )


def timestamp_at(offset_seconds):
    return MIDNIGHT + timedelta(seconds=offset_seconds)


def indexed(spark, *payments):
    """Build index documents whose ``indexed_at`` is the payment's ``received_at``."""
    documents_df = enrich_payments(records(spark, *payments)).withColumnRenamed(
        "received_at", "indexed_at"
    )
    return conform_to_schema(documents_df, INDEX)


def make_duplicated_call_log(spark, *calls):
    """Build a delivery log from (id, second, status) tuples, with every row duplicated."""
    rows = [
        (i, timestamp_at(second), txn_id, status, None)
        for i, (txn_id, second, status) in enumerate(calls)
    ]
    return spark.createDataFrame(rows * 2, DELIVERY)


def seconds(df, *columns):
    return df.withColumns(
        {column: (F.unix_millis(column) - MIDNIGHT_MS) / 1000 for column in columns}
    )


def test_rule_backtest_scans_history_once(spark, sample_export):
    assert (
        explain_plan(evaluation.rule_backtest(spark, sample_export)).count(
            "history.parquet"
        )
        == 1
    )


@pytest.fixture
def traffic():
    """Return payments from two users around midnight; the two large ones are flagged."""
    return [
        at(-1000, amount=10.0, received_at=timestamp_at(-1)),
        at(0, amount=4e4, location="Hue"),
        at(
            3_599_999,
            amount=5e4,
            user_id=2,
            merchant_id=3,
            received_at=timestamp_at(23 * 3600),
        ),
        at(
            3_600_000,
            user_id=2,
            currency="USD",
            location=None,
            received_at=timestamp_at(24 * 3600),
        ),
    ]


def test_delivery_reports_deduplicate_calls_and_count_only_2xx_as_success(spark):
    log_df = make_duplicated_call_log(
        spark,
        ("a", 1, 300),
        ("a", 2, 299),
        ("a", 3, 200),
        ("b", 4, 199),
        ("b", 5, None),
    )
    index_df = indexed(spark, *[payment(txn_id, amount=4e4) for txn_id in "abc"])
    health_df = performance.compute_webhook_health(log_df)
    assert collect_sorted(health_df, *health_df.columns[1:]) == [(5, 2, 2, 1, 2, 0.6)]
    assert collect_sorted(
        delivery.alert_coverage(index_df, log_df), "attempts", "status"
    ) == [
        (0, "never_sent"),
        (2, "failed"),
        (3, "repeated"),
    ]
    failed_df = delivery.failed_alerts(log_df, index_df)
    assert collect_sorted(failed_df, "transaction_id", "last_status_code") == [
        ("b", None)
    ]
    delays_df = performance.compute_alert_delays(index_df, log_df)
    assert collect_sorted(
        delays_df, "suspicious_count", "delivered_count", "max_ms"
    ) == [(3, 1, 2000)]


def test_scheduled_threshold_start_is_inclusive_and_latest_entry_wins(spark):
    schedule = [
        (i, "VND", timestamp_at(10), threshold)
        for i, threshold in enumerate([9e4, 100.0, 499.0, None])
    ]
    records_df = records(
        spark, *[payment("any", received_at=timestamp_at(s)) for s in (9.999, 10, 12)]
    )
    flagged_df = thresholds.apply_schedule(
        records_df, spark.createDataFrame(schedule, THRESHOLD_SETTING)
    )
    actual = collect_sorted(flagged_df, "setting_id", "is_suspicious_rule")
    assert actual == [(None, False), (2, True), (2, True)]


def test_reports_all_invalid_fields_and_distinguishes_exact_from_conflicting_duplicates(
    spark,
):
    invalid = payment("b", amount=1e18, currency="x" * 11, user_id=None)
    duplicate = payment("a", amount=-0.005, currency="x" * 10)
    records_df = records(spark, duplicate, duplicate, payment("b"), invalid)
    assert collect_sorted(validate_records(records_df), "stored_amount", "faults") == [
        (None, "user_id,amount,currency"),
        *[(Decimal("-0.01"), "")] * 2,
        (500, ""),
    ]
    assert collect_sorted(
        find_duplicate_ids(records_df), "versions", "flag_differs"
    ) == [(1, False), (2, True)]
