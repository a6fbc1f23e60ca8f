"""Test the auxiliary streaming jobs (watches) on a deployment's topic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paysieve.deployment import Deployment
from paysieve.operators.screening import encode_messages
from paysieve.schemas import REVIEW, empty_dataframe
from paysieve.settings import Settings
from paysieve.sources.stores import open_topic
from paysieve.streaming.alerting.cooldown import AlertCooldown
from paysieve.streaming.replay import replay
from paysieve.streaming.tracking.resends import ResendDeduplicator
from paysieve.streaming.watches import WATCHES, open_watch, run_watches
from tests.awkward import MIDNIGHT, MIDNIGHT_MS
from tests.builders import payment, records, collect_sorted


def test_every_watch_emits_expected_findings_for_one_incident(spark, folder):
    incident_df = records(
        spark,
        payment("probe", amount=5.0, timestamp=MIDNIGHT_MS - 90_000),
        payment("late", amount=7e4, timestamp=MIDNIGHT_MS - 61_000),
        payment("large", amount=7e4, timestamp=MIDNIGHT_MS - 5_000),
        payment("large", amount=7e4, timestamp=MIDNIGHT_MS - 5_000),
    )
    settings = Settings(home=folder, model_folder=f"{folder}/model")
    Deployment(spark, settings).train(empty_dataframe(spark, REVIEW))
    assert all(
        open_watch(spark, settings, name).findings().isEmpty() for name in WATCHES
    )
    open_topic(spark, settings).publish(encode_messages(incident_df))
    run_watches(spark, settings, list(WATCHES), catch_up=True)

    expected = {
        "bursts": ("payment_count", [3]),
        "card-testing": ("transaction_id", ["large", "late"]),
        "context": ("known_payments", [0, 0]),
        "cooldown": ("covered_by", [None, "late"]),
        "daily-spend": ("transaction_id", ["large"]),
        "heavy-merchants": ("estimated_count", [3]),
        "late": ("transaction_id", ["late"]),
        "minute-totals": ("record_count", [2, 2]),
        "resends": ("arrival_no", [0, 1, 2]),
        "scores": ("score", [0.5] * 4),
        "windows": ("suspicious_count", [1] * 12),
    }
    assert expected.keys() == WATCHES.keys()
    for name, (column, values) in expected.items():
        assert (
            collect_sorted(open_watch(spark, settings, name).findings(), column)
            == values
        ), name


@pytest.mark.parametrize(
    ("job", "second_id", "column", "expected"),
    [
        (AlertCooldown, "b", "sent", [True, False]),
        (ResendDeduplicator, "a", "version", [1, 2]),
    ],
)
def test_handles_lower_arrival_numbers_in_later_batch(
    spark, folder, job, second_id, column, expected
):
    """Simulate a lagging Kafka partition, whose records arrive out of order across batches."""
    first_payment = payment("a", amount=4e4, arrival_no=9)
    second_payment = payment(
        second_id, amount=5e4, arrival_no=3, received_at=MIDNIGHT + timedelta(0, 1)
    )
    stream = job(spark, folder)
    replay(
        stream,
        records(spark, first_payment, second_payment),
        F.unix_seconds("received_at"),
    )
    rows = stream.findings().orderBy("transaction_id", column).collect()
    assert [row[column] for row in rows] == expected
