"""Tests that approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysieve.plans.dashboards.overview import (
    approx_distinct_users,
    daily_user_sketches,
    estimate_users_between,
)
from paysieve.plans.rules.thresholds import QUANTILES_PER_MILLE, approx_amount_quantiles
from paysieve.plans.stores.id_summary import approx_stored_id_check
from paysieve.sources.datasets import HISTORY
from paysieve.streaming.replay import replay
from paysieve.streaming.tracking.heavy_merchants import (
    MerchantHeavyHitters,
    approx_heavy_merchants,
)
from tests.builders import collect_sorted
from tests.comparing import run_sql


def run_exact_query(query, export):
    return [tuple(row.values()) for row in run_sql(query, export).to_pylist()]


def test_distinct_users_are_within_five_percent(spark, export):
    expected = run_exact_query(
        """SELECT DISTINCT datetime::DATE, count(*) OVER one_day,
            count(DISTINCT user_id) OVER one_day, count(DISTINCT user_id) OVER one_week,
            count(DISTINCT user_id) FILTER (is_suspicious_rule) OVER one_week
        FROM transactions_history WHERE datetime IS NOT NULL
        WINDOW one_day AS (PARTITION BY datetime::DATE),
            one_week AS (ORDER BY datetime::DATE RANGE INTERVAL 6 DAYS PRECEDING)""",
        export,
    )
    actual = approx_distinct_users(spark, export).collect()
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert row[:2] == expected_row[:2]
        for estimate, exact_count in zip(row[2:], expected_row[2:], strict=True):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_daily_sketches_estimate_users_for_any_date_range(spark, sample_export):
    (expected,) = run_exact_query(
        "SELECT count(DISTINCT user_id), count(DISTINCT user_id) FILTER (is_suspicious_rule) "
        "FROM transactions_history WHERE datetime::DATE BETWEEN '2025-10-09' AND '2025-10-11'",
        sample_export,
    )
    sketches_df = daily_user_sketches(HISTORY.read(spark, sample_export))
    actual = estimate_users_between(
        sketches_df, date(2025, 10, 9), date(2025, 10, 11)
    ).first()
    assert tuple(actual) == pytest.approx(expected, rel=0.05)
    assert tuple(
        estimate_users_between(sketches_df, date(2030, 1, 1), date(2030, 1, 2)).first()
    ) == (0, 0)


def test_amount_quantiles_are_within_rank_error_bound(spark, export):
    amounts_by_currency = dict(
        run_exact_query(
            "SELECT currency, list(amount ORDER BY amount) FROM transaction_records "
            "WHERE isfinite(amount) GROUP BY currency",
            export,
        )
    )
    actual = approx_amount_quantiles(spark, export).collect()
    assert len(actual) == len(amounts_by_currency) * len(QUANTILES_PER_MILLE)
    for currency, per_mille, count, estimate in actual:
        sorted_amounts = amounts_by_currency[currency]
        assert count == len(sorted_amounts) and estimate in sorted_amounts
        target_rank = per_mille * count / 1000
        tolerance = 0.0005 * count + 1
        assert bisect_left(sorted_amounts, estimate) + 1 <= target_rank + tolerance
        assert bisect_right(sorted_amounts, estimate) >= target_rank - tolerance


def test_id_summary_has_no_false_negatives(spark, export):
    expected = run_exact_query(
        "SELECT transaction_id, count(*), "
        "transaction_id IN (SELECT transaction_id FROM transactions_history) "
        "FROM transaction_records WHERE transaction_id IS NOT NULL GROUP BY transaction_id",
        export,
    )
    actual = approx_stored_id_check(spark, export).collect()
    false_positives = 0
    for row, (transaction_id, count, is_stored) in zip(
        sorted(actual), sorted(expected), strict=True
    ):
        assert (row.transaction_id, row.record_count) == (transaction_id, count)
        assert row.maybe_stored is True or (row.maybe_stored is False and not is_stored)
        false_positives += row.maybe_stored and not is_stored
    assert false_positives <= 0.01 * len(expected)


def test_id_summary_uses_under_three_bytes_per_id(spark, large_export, folder):
    approx_stored_id_check(spark, large_export, folder)
    size_bytes = sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )
    assert size_bytes < 3 * HISTORY.read(spark, large_export).count()


def assert_heavy_hitter_estimates(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.merchant_id: row.estimated_count for row in rows}
    assert all(row.suspicious_total == total for row in rows)
    heavy_hitters = {
        merchant_id
        for merchant_id, count in exact_counts.items()
        if count >= total / 100
    }
    assert heavy_hitters <= set(estimates)
    for merchant_id, estimate in estimates.items():
        assert (
            exact_counts[merchant_id]
            >= total / 200
            >= abs(estimate - exact_counts[merchant_id])
        )


def test_finds_heavy_hitter_merchants(spark, export):
    exact_counts = run_exact_query(
        "SELECT merchant_id, count(*) FROM transaction_records "
        "WHERE amount > 30000 AND merchant_id IS NOT NULL GROUP BY merchant_id",
        export,
    )
    assert_heavy_hitter_estimates(
        approx_heavy_merchants(spark, export).collect(), dict(exact_counts)
    )


def test_early_heavy_hitter_is_retained_with_bounded_state(spark, folder):
    row_id = F.col("id")
    merchant_id = F.when(row_id < 300, -1).otherwise(F.floor(row_id / 12)).cast("int")
    payments_df = spark.range(30_000).withColumns(
        {"merchant_id": merchant_id, "amount": F.lit(4e4)}
    )
    job = MerchantHeavyHitters(spark, folder)
    replay(job, payments_df, "id", batches=4)
    exact_counts = dict(
        collect_sorted(
            payments_df.groupBy("merchant_id").count(), "merchant_id", "count"
        )
    )
    assert_heavy_hitter_estimates(job.findings().collect(), exact_counts)
    assert len(job.summary.read().first().counters) <= 400 < len(exact_counts)
