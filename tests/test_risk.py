"""Test risk propagation against brute force, and model scores against held-out verdicts."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from paysieve.functions.times import epoch_millis
from paysieve.plans.risk.anomalies import anomaly_scores
from paysieve.plans.risk.model import (
    DEFAULT_TRAINING_CUTOFF,
    FraudModel,
    train_fraud_model,
)
from paysieve.plans.risk.networks import fraud_risk_spread
from paysieve.sources.datasets import HISTORY, INDEX, REVIEWS
from paysieve.streaming.alerting.scoring import ModelScorer, stream_model_scores
from tests.awkward import MIDNIGHT, write_export
from tests.builders import collect_sorted
from tests.comparing import run_sql

CUTOFF_MS = epoch_millis(DEFAULT_TRAINING_CUTOFF)


def pairs(query, export):
    return [tuple(row.values()) for row in run_sql(query, export).to_pylist()]


def compute_roc_auc(scores, verdicts):
    """Return the probability that a fraud outscores a legitimate payment, counting ties as half."""
    legit_scores = sorted(
        score for txn_id, score in scores.items() if verdicts.get(txn_id) is False
    )
    fraud_scores = [score for txn_id, score in scores.items() if verdicts.get(txn_id)]
    ranks = [
        (bisect_left(legit_scores, score) + bisect_right(legit_scores, score)) / 2
        for score in fraud_scores
    ]
    return fmean(ranks) / len(legit_scores)


def test_risk_propagation_matches_brute_force(spark, export):
    merchants_by_user = defaultdict(set)
    users_by_merchant = defaultdict(set)
    base_risk = defaultdict(float)
    for user, merchant, verdict in pairs(
        "SELECT user_id, merchant_id, verdict FROM transactions_history "
        "LEFT JOIN ${final_verdicts} USING (transaction_id) WHERE merchant_id IS NOT NULL",
        export,
    ):
        merchants_by_user[user].add(merchant)
        users_by_merchant[merchant].add(user)
        base_risk[user] = max(base_risk[user], float(bool(verdict)))
    user_risk, merchant_risk = dict(base_risk), {}
    for _ in range(10):
        merchant_risk = {
            node: fmean(map(user_risk.get, neighbours))
            for node, neighbours in users_by_merchant.items()
        }
        user_risk = {
            node: (base_risk[node] + fmean(map(merchant_risk.get, neighbours))) / 2
            for node, neighbours in merchants_by_user.items()
        }

    rows = fraud_risk_spread(spark, export).collect()
    assert len(rows) == len(user_risk) + len(merchant_risk)
    for node_type, node, degree, risk in rows:
        expected_risk, adjacency = (
            (user_risk, merchants_by_user)
            if node_type == "user"
            else (merchant_risk, users_by_merchant)
        )
        assert (degree, risk) == (
            len(adjacency[node]),
            pytest.approx(expected_risk[node], abs=1e-12),
        )


@pytest.mark.parametrize(("size", "least_area"), [("sample", 0.65), ("large", 0.80)])
def test_model_outperforms_amount_rule_on_holdout_payments(
    spark, request, folder, size, least_area
):
    export = request.getfixturevalue(f"{size}_export")
    scored_df = train_fraud_model(spark, export, folder=folder)
    verdicts = pairs(
        "SELECT transaction_id, verdict FROM transactions_history LEFT JOIN ${final_verdicts} "
        f"USING (transaction_id) WHERE timestamp >= {CUTOFF_MS} ORDER BY transaction_id",
        export,
    )
    assert collect_sorted(scored_df, "transaction_id", "verdict") == verdicts
    auc = compute_roc_auc(
        dict(collect_sorted(scored_df, "transaction_id", "score")), dict(verdicts)
    )
    metrics = FraudModel(spark, folder).quality.read().first()
    assert metrics.model_auc == pytest.approx(auc)
    assert auc >= max(least_area, metrics.rule_auc)


def test_scores_have_no_leakage_from_future_payments_or_reviews(
    spark, sample_export, tmp_path
):
    history, reviews = (
        pq.read_table(dataset.path(sample_export)).to_pylist()
        for dataset in (HISTORY, REVIEWS)
    )
    snapshot = {
        HISTORY: [
            row for row in history if row["timestamp"] < CUTOFF_MS + 2 * 86_400_000
        ],
        REVIEWS: [
            row for row in reviews if row["reviewed_at"] < DEFAULT_TRAINING_CUTOFF
        ],
    }
    snapshot_scores, full_scores = (
        set(collect_sorted(train_fraud_model(spark, export), "transaction_id", "score"))
        for export in (write_export(tmp_path, snapshot), sample_export)
    )
    assert set() < snapshot_scores < full_scores


@pytest.mark.parametrize("job", [train_fraud_model, stream_model_scores])
def test_scores_are_constant_without_training_labels(
    spark, awkward_export, empty_export, job
):
    assert set(collect_sorted(job(spark, awkward_export), "score")) == {0.5}
    assert job(spark, empty_export).count() == 0


@pytest.mark.parametrize("job", [train_fraud_model, stream_model_scores])
def test_edge_case_payments_get_valid_scores(spark, awkward_export, job):
    scores = collect_sorted(
        job(spark, awkward_export, cut=MIDNIGHT.replace(minute=10)), "score"
    )
    assert len(set(scores)) > 1 and all(0 <= score <= 1 for score in scores)


def test_streaming_scores_detect_fraud_after_training_cutoff(spark, large_export):
    scores = dict(
        collect_sorted(
            stream_model_scores(spark, large_export), "transaction_id", "score"
        )
    )
    verdicts = pairs(
        "SELECT transaction_id, verdict FROM transactions_index JOIN ${final_verdicts} "
        f"USING (transaction_id) WHERE timestamp >= {CUTOFF_MS}",
        large_export,
    )
    assert len(scores) == INDEX.read(spark, large_export).count()
    assert compute_roc_auc(scores, dict(verdicts)) >= 0.70


def test_streaming_scores_are_independent_of_batch_count(spark, sample_export):
    single_batch_scores, multi_batch_scores = (
        collect_sorted(
            stream_model_scores(spark, sample_export, num_batches),
            "transaction_id",
            "score",
        )
        for num_batches in (1, 3)
    )
    assert single_batch_scores == multi_batch_scores


def test_scoring_job_is_pinned_to_its_model(spark, empty_export, folder):
    inputs = (
        HISTORY.read(spark, empty_export),
        REVIEWS.read(spark, empty_export),
        DEFAULT_TRAINING_CUTOFF,
    )
    first_model, second_model = (
        FraudModel.train(*inputs, f"{folder}/{name}") for name in ("first", "second")
    )
    ModelScorer(spark, f"{folder}/job", first_model)
    with pytest.raises(ValueError, match="first"):
        ModelScorer(spark, f"{folder}/job", second_model)
    with pytest.raises(FileExistsError):
        FraudModel.train(*inputs, first_model.folder)


def test_top_one_percent_of_anomaly_scores_is_flagged_for_review(spark, export):
    rows = anomaly_scores(spark, export).collect()
    rows.sort(key=lambda row: (-row.anomaly_score, row.transaction_id))
    review_count = math.ceil(len(rows) / 100)
    assert len(rows) == HISTORY.read(spark, export).count()
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    assert [row.for_review for row in rows] == [True] * review_count + [False] * (
        len(rows) - review_count
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_anomaly_scores_predict_fraud(spark, request, size):
    export = request.getfixturevalue(f"{size}_export")
    scores = dict(
        collect_sorted(anomaly_scores(spark, export), "transaction_id", "anomaly_score")
    )
    assert (
        compute_roc_auc(scores, dict(pairs("FROM ${final_verdicts}", export))) >= 0.72
    )
