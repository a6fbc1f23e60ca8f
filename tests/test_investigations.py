"""Tests for the investigation reports, using synthetic scenarios with known results."""

from paysieve.operators.screening import enrich_payments
from paysieve.plans.intake.clocks import classify_timestamp
from paysieve.plans.risk.merchants import find_common_purchase_points, detect_surges
from paysieve.plans.rules.thresholds import find_best_thresholds
from tests.awkward import MIDNIGHT_MS
from tests.builders import payment, records, reviews, collect_sorted

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def test_compromised_merchant_has_higher_lift_than_popular_merchant(spark):
    def make_payment(user_id, merchant_id, days_ago):
        timestamp_ms = MIDNIGHT_MS - days_ago * DAY_MS
        return payment(
            f"{user_id}-{merchant_id}",
            user_id=user_id,
            merchant_id=merchant_id,
            timestamp=timestamp_ms,
        )

    popular, compromised, outside_lookback, fraud_merchant = range(4)
    payments = [make_payment(user_id, popular, 3) for user_id in range(10)]
    for victim in (0, 1):
        payments += [
            make_payment(victim, compromised, 14),
            make_payment(victim, outside_lookback, 15),
            make_payment(victim, fraud_merchant, 0),
        ]
    reviews_df = reviews(
        spark, {f"0-{fraud_merchant}": True, f"1-{fraud_merchant}": True}
    )
    result_df = find_common_purchase_points(records(spark, *payments), reviews_df)
    assert collect_sorted(result_df, "merchant_id", "lift") == [
        (popular, 0.8),
        (compromised, 4.0),
    ]


def test_detects_single_merchant_surge_but_ignores_global_spike(spark):
    payments_per_hour = [{1: 49, 2: 1}, {1: 490, 2: 10}, {1: 49, 2: 10}]
    payments = [
        payment("any", merchant_id=merchant_id, timestamp=MIDNIGHT_MS + hour * HOUR_MS)
        for hour, counts in enumerate(payments_per_hour)
        for merchant_id, count in counts.items()
        for _ in range(count)
    ]
    (surge,) = detect_surges(enrich_payments(records(spark, *payments))).collect()
    assert surge.merchant_id == 2
    assert surge.hour_start.timestamp() * 1000 == MIDNIGHT_MS + 2 * HOUR_MS


def test_best_threshold_separates_fraud_labels_per_currency(spark):
    cases = [
        ("VND", 100.0, False),
        ("VND", 9e3, False),
        ("VND", 5e4, True),
        ("EUR", 1.0, False),
    ]
    cases += [("USD", 20.0, False), ("USD", 900.0, True)]
    payments = [payment(str(case), currency=case[0], amount=case[1]) for case in cases]
    reviews_df = reviews(spark, {str(case): case[2] for case in cases})
    thresholds_df = find_best_thresholds(records(spark, *payments), reviews_df)
    assert collect_sorted(thresholds_df, "currency", "threshold", "f1_score") == [
        ("USD", 20, 1),
        ("VND", 9e3, 1),
    ]


def test_distinguishes_timestamp_unit_errors_from_clock_skew(spark):
    cases = {
        MIDNIGHT_MS - 60_000: "on_time",
        MIDNIGHT_MS - 60_001: "late",
        MIDNIGHT_MS + 60_001: "ahead",
        MIDNIGHT_MS // 1000 - 5: "in_seconds",
        MIDNIGHT_MS * 1000 + 5: "in_microseconds",
        -(2**63): "late",
        2**63 - 1: "ahead",
        None: "undated",
    }
    records_df = records(
        spark, *[payment("any", timestamp=timestamp) for timestamp in cases]
    )
    classified_df = records_df.withColumn("finding", classify_timestamp(60))
    assert dict(collect_sorted(classified_df, "timestamp", "finding")) == cases
