"""Test cluster requirements: jobs need a shared directory but nothing installed on executors."""

import threading
from functools import partial

import pytest

from paysieve.plans.alerts.delivery import alert_webhook_delivery
from paysieve.plans.risk.networks import fraud_rings
from paysieve.plans.rules.behaviour import rule_location_change
from paysieve.session import run_concurrently, configured, new_scratch_path
from paysieve.streaming.alerting.cooldown import stream_alert_cooldown
from tests.shipping import shipping_only_closures


def test_scratch_paths_use_session_checkpoint_dir(spark, folder):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert checkpoint_dir is None or first_path.startswith(checkpoint_dir)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": folder}):
            assert new_scratch_path(spark, "trial").startswith(f"{folder}/trial-")


def test_concurrent_actions_overlap_and_all_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def fail():
        barrier.wait()
        raise OSError("disk full")

    def count_rows():
        barrier.wait()
        results.append(spark.range(10).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, count_rows)
    assert results == [10]


@pytest.mark.parametrize(
    "job",
    [
        partial(alert_webhook_delivery, receiver=lambda body, headers: 200),
        fraud_rings,
        rule_location_change,
        partial(stream_alert_cooldown, batches=1),
    ],
)
def test_task_closures_deserialize_without_this_package(spark, awkward_export, job):
    with shipping_only_closures():
        job(spark, awkward_export)
