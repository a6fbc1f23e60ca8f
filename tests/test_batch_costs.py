"""Tests that micro-batches limit their reads from the stores and still return correct results."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from paysieve.schemas import RECORD
from paysieve.sources.stores import history_table
from paysieve.sources.topics import FolderTopic
from paysieve.streaming import replay
from paysieve.streaming.alerting.cooldown import AlertCooldown
from paysieve.streaming.replay import catch_up, publish_in_batches
from paysieve.streaming.tracking.resends import ResendDeduplicator
from tests.awkward import MIDNIGHT, MIDNIGHT_MS
from tests.builders import messages, payment, explain_plan, records, collect_sorted


def corrupt_files(folder: str) -> None:
    """Overwrite the Parquet files under ``folder`` with invalid bytes so that any later read fails."""
    for path in Path(folder).rglob("*.parquet"):
        path.write_bytes(b"spoilt")


def test_resends_are_deduplicated_without_reading_previous_output(spark, folder):
    job = ResendDeduplicator(spark, f"{folder}/job")
    topic = FolderTopic(spark, f"{folder}/topic", RECORD)
    versions = []
    for batch_id, amount in enumerate([1.0, 1.0, 2.0, 1.0]):
        topic.publish(
            records(
                spark, payment("a", amount=amount), payment(None), first=2 * batch_id
            )
        )
        catch_up(job, topic.stream())
        added_df = job.passed.added_after(batch_id - 1).filter("transaction_id = 'a'")
        versions.append(collect_sorted(added_df, "version"))
        corrupt_files(f"{folder}/job/passed")
    assert versions == [[1], [], [2], [3]]
    assert len(list(Path(folder, "job", "progress", "feed").iterdir())) == 3


def test_cooldown_reads_log_only_within_last_cooldown_window(
    spark, folder, monkeypatch
):
    job, plans = AlertCooldown(spark, folder), []
    original_append = job.log.append

    def capture_plan_and_append(rows, label):
        plans.append(explain_plan(rows))
        original_append(rows, label)

    monkeypatch.setattr(job.log, "append", capture_plan_and_append)
    payments = [
        payment(str(s), amount=4e4, received_at=MIDNIGHT + timedelta(0, s))
        for s in (0, 600)
    ]
    replay.replay(job, records(spark, *payments), "arrival_no")
    assert collect_sorted(job.findings(), "sent") == [True, True]
    assert f"GreaterThan(micros,{MIDNIGHT_MS * 1000})" in plans[1]


@pytest.mark.parametrize(("rows_per_core", "parts"), [(1, 2), (3, 3)])
def test_large_table_is_split_into_more_batches(
    spark, folder, monkeypatch, rows_per_core, parts
):
    monkeypatch.setattr(replay, "_MOST_BATCH_ROWS_PER_CORE", 1)
    df = spark.range(rows_per_core * spark.sparkContext.defaultParallelism)
    topic = FolderTopic(spark, folder, df.schema)
    assert len(list(publish_in_batches(topic, df, F.col("id"), 2))) == parts
    assert collect_sorted(topic.read(), "id") == collect_sorted(df, "id")
