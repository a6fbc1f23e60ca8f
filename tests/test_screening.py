"""End-to-end tests for the main screening pipeline."""

import math
from datetime import timedelta
from pathlib import Path

import pytest

from paysieve.deployment import Deployment
from paysieve.operators.rules import foreign_currency
from paysieve.session import configured
from paysieve.settings import Settings
from paysieve.sources.datasets import MESSAGES
from paysieve.streaming.replay import replay
from paysieve.streaming.screening.main import ScreeningPipeline
from paysieve.streaming.tracking.totals import MinuteTotals, SuspiciousWindowCounts
from tests.awkward import MIDNIGHT, MIDNIGHT_MS
from tests.builders import messages, payment, records, collect_sorted


def run(spark, settings, messages_df=None, rules=()):
    pipeline = ScreeningPipeline(spark, settings, rules)
    if messages_df is not None:
        pipeline.topic.publish(messages_df)
    pipeline.run(catch_up=True)
    return pipeline


def test_threshold_and_extra_rules_apply_to_every_sink(spark, folder, capfd):
    long_name = "a town with a name much longer than twenty characters"
    messages_df = messages(
        spark,
        payment("small", amount=100.0, location=long_name),
        payment("large", amount=100.01),
        payment("dollars", amount=1.0, currency="USD"),
    )
    settings = Settings(home=folder, threshold=100.0, debug=True, console_rows=5)
    pipeline = run(spark, settings, messages_df, [foreign_currency()])
    debug_df = pipeline.outputs["debug"].findings()
    for df in (pipeline.history.read(), pipeline.index.read(), debug_df):
        flagged_df = df.filter("is_suspicious_rule")
        assert collect_sorted(flagged_df, "transaction_id") == ["dollars", "large"]
    assert long_name in capfd.readouterr().out


def test_each_sink_quarantines_its_rejected_messages(spark, folder):
    # The malformed message is synthetic.
    messages_df = messages(
        spark, payment("good"), payment("nan", amount=math.nan), b"\xff{garbled"
    )
    pipeline = run(spark, Settings(home=folder), messages_df)
    history_sink = pipeline.outputs["history"]
    index_sink = pipeline.outputs["index"]
    assert collect_sorted(history_sink.quarantine.read(), "reason") == [
        "bad_amount",
        "unreadable",
    ]
    assert collect_sorted(index_sink.quarantine.read(), "msg_offset", "value") == [
        (2, b"\xff{garbled")
    ]
    assert collect_sorted(
        history_sink.counts.read(), "received", "refused", "written"
    ) == [(3, 2, 1)]
    assert collect_sorted(pipeline.index.read(), "transaction_id") == ["good", "nan"]
    batch_metrics = collect_sorted(
        pipeline.progress.batches.read(), "output", "input_rows", "refused_rows"
    )
    assert batch_metrics == [("history", 3, 2), ("index", 3, 2)]


def test_small_batch_writes_few_files_regardless_of_shuffle_partitions(spark, folder):
    messages_df = messages(spark, *[payment(f"id{i}") for i in range(200)])
    settings = Settings(home=folder)
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        run(spark, settings, messages_df)
    for table_name in (settings.history_table, settings.index_name):
        # One file from table creation and one from the batch.
        assert len(list(Path(folder, table_name).rglob("*.parquet"))) == 2


def test_empty_batch_writes_nothing(spark, folder):
    settings = Settings(home=folder)
    run(spark, settings)
    table_path = Path(folder, settings.history_table)
    files_before = sorted(table_path.rglob("*"))
    pipeline = run(spark, settings, messages(spark))
    assert sorted(table_path.rglob("*")) == files_before
    assert not pipeline.outputs["history"].counts.exists()


@pytest.mark.parametrize(
    ("first_start", "expected"),
    [("latest", ["later"]), ("earliest", ["backlog", "later"])],
)
def test_starting_offsets_apply_only_to_first_run(spark, folder, first_start, expected):
    run(
        spark,
        Settings(home=folder, start_at=first_start),
        messages(spark, payment("backlog")),
    )
    downtime_messages_df = messages(spark, payment("later"), first=1)
    pipeline = run(
        spark, Settings(home=folder, start_at="latest"), downtime_messages_df
    )
    assert collect_sorted(pipeline.history.read(), "transaction_id") == expected


def test_status_reports_backlog_of_stopped_job(spark, folder):
    settings = Settings(home=folder, start_at="latest")
    pipeline = ScreeningPipeline(spark, settings)
    for messages_df in (
        messages(spark, "skipped"),
        messages(spark, None, first=5),
        messages(spark),
    ):
        pipeline.topic.publish(messages_df)
        pipeline.run(catch_up=True, only=["index"])
    pipeline.topic.publish(messages(spark, *[payment("waits")] * 50, first=10))

    files_before = sorted(Path(folder).rglob("*"))
    index_status, history_status = Deployment(spark, settings).status().collect()
    assert (index_status[:3], history_status[:3]) == (
        ("index", 5, 50),
        ("history", None, 51),
    )
    assert index_status.waiting_since.timestamp() == MIDNIGHT.timestamp() + 10
    assert (
        index_status.batch_age_seconds > 0 and history_status.batch_age_seconds is None
    )
    assert sorted(Path(folder).rglob("*")) == files_before


def test_minute_totals_count_out_of_order_records(spark, folder):
    def make_payment(received_minute, event_minute):
        received_at = MIDNIGHT + timedelta(minutes=received_minute)
        return payment(
            "a", received_at=received_at, timestamp=MIDNIGHT_MS + event_minute * 60_000
        )

    job = MinuteTotals(spark, folder)
    payments = [
        make_payment(0, 0),
        make_payment(18, 18),
        make_payment(30, 31),
        make_payment(30, 30),
        make_payment(28, 18),
    ]
    payments += [make_payment(9000, 9000), make_payment(10, 0), make_payment(11, 0)]
    replay(job, records(spark, *payments), "arrival_no", batches=4)
    counts = [
        count
        for _, count in collect_sorted(
            job.totals.read(), "minute_start", "record_count"
        )
    ]
    assert counts == [2, 2, 1, 1, 1]


def test_small_replay_opens_few_state_stores_regardless_of_shuffle_partitions(
    spark, folder
):
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        job = SuspiciousWindowCounts(spark, folder)
        replay(job, records(spark, payment("a")), "arrival_no", batches=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    state_store_dirs = list(Path(folder, "progress", "state", "0").glob("[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
