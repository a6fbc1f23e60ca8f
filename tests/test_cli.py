"""Tests for the command-line interface and its settings."""

import json
import time
from types import SimpleNamespace

import pytest

from paysieve.cli import main
from paysieve.deployment import Deployment
from paysieve.plans.stores.lookups import lookup_suspicious_by_time
from paysieve.session import get_shared_dir
from paysieve.settings import DEFAULT_POLICY, Settings
from paysieve.sources.datasets import HISTORY, MESSAGES, REVIEWS
from paysieve.sources.tables import Table
from paysieve.sources.webhooks import REQUEST
from tests.awkward import MIDNIGHT
from tests.builders import payment, records, collect_sorted

YEAR_9000_MS = 221_845_392_000_000


@pytest.fixture
def command(spark, folder, monkeypatch, capsys):
    monkeypatch.setenv("PAYSIEVE_HOME", f"{folder}/home")
    monkeypatch.setattr("paysieve.cli.build_session", lambda: spark)

    def run(*args):
        main(args)
        return capsys.readouterr().out

    return run


def test_deployment_end_to_end(spark, folder, command):
    payments = [
        payment("large", amount=4e4, timestamp=YEAR_9000_MS),
        payment("dollars", currency="USD"),
        payment("small"),
    ]
    records(spark, *payments).write.parquet(f"{folder}/records")
    command("setup")
    command("publish", f"{folder}/records")
    command("screen", "--catch-up", "--rule", "currency <> 'VND'")

    response = json.loads(command("recent-alerts", "--at", "2025-11-02T00:01:00"))
    assert [alert["transaction_id"] for alert in response["alerts"]] == [
        "large",
        "dollars",
    ]
    # Wait for the next interval boundary: checks run at multiples of the interval and only see
    # documents indexed before then.
    time.sleep(-time.time() % DEFAULT_POLICY.interval_seconds)
    for job in ("monitor", "alert-feed"):
        command(job, "--catch-up")
        unsent_table = Table(
            spark, f"{folder}/home/{job.replace('-', '_')}/unsent", REQUEST
        )
        assert collect_sorted(unsent_table.read(), "transaction_id") == ["large"]

    command("resend")
    command("watch", "resends", "--catch-up")
    assert "dollars" in command("findings", "resends")

    command("setup", "--reset-index")
    assert "|index|0|\n" in command("status").replace(" ", "")
    assert command("reflag", "--threshold", "100") == "1 flags changed\n"
    command("rebuild-index")
    command("expire-index")
    command("compact")
    command("export", f"{folder}/export")
    command(
        "run",
        "reconcile_history_with_index",
        f"{folder}/export",
        "--output",
        f"{folder}/out",
    )
    assert collect_sorted(spark.read.parquet(f"{folder}/out"), "status") == ["same"] * 3
    for job in ("parse_messages", "enrich_and_flag_records", "alert_coverage_audit"):
        assert "dollars" in command("run", job, f"{folder}/export")
    command("expire-index", "--kept-days", "0")
    assert "|index|0|\n" in command("status").replace(" ", "")


def test_extra_rules_apply_to_alert_feed_and_backfill(spark, tmp_path, command):
    rule_args = "--rule", "currency <> 'VND'"
    deployment = Deployment(spark, Settings.from_environment())
    deployment.publish(
        records(spark, payment("dollars", currency="USD"), payment("small"))
    )
    command("alert-feed", "--catch-up", *rule_args)
    unsent_table = Table(spark, f"{tmp_path}/home/alert_feed/unsent", REQUEST)
    assert collect_sorted(unsent_table.read(), "transaction_id") == ["dollars"]

    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "day.json").write_text(
        json.dumps(payment("euros", currency="EUR"))
    )
    command("backfill", str(tmp_path / "archive"), *rule_args)
    assert collect_sorted(deployment.history.read(), "is_suspicious_rule") == [True]


def test_trains_model_and_scores_topic(spark, folder, command, awkward_export):
    model_args = "--model-folder", f"{folder}/model"
    deployment = Deployment(spark, Settings.from_environment())
    deployment.history.adopt(HISTORY.path(awkward_export))
    deployment.topic.publish(MESSAGES.read(spark, awkward_export))
    command("train", REVIEWS.path(awkward_export), *model_args)
    command("watch", "scores", "--catch-up", *model_args)
    command("findings", "scores", "--output", f"{folder}/out", *model_args)
    scores = collect_sorted(spark.read.parquet(f"{folder}/out"), "score")
    assert len(scores) == deployment.topic.read().count()
    assert 0 <= scores[0] < scores[-1] <= 1


def test_status_and_export_work_on_empty_deployment(folder, command):
    assert "|history|0|\n" in command("status").replace(" ", "")
    command("export", f"{folder}/export")
    assert "msg_offset" in command("run", "parse_messages", f"{folder}/export")


def test_backfill_from_the_command_line(tmp_path, command):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "day.json").write_text(json.dumps(payment("archived")))
    command("backfill", str(tmp_path / "archive"))
    assert "archived" in command("status")


def test_job_parameters_are_parsed_as_declared_types(
    spark, folder, command, awkward_export
):
    range_args = ["--set", "start=2025-11-02", "--set", "end=2025-11-02T00:10"]
    command(
        "run",
        "lookup_suspicious_by_time",
        awkward_export,
        *range_args,
        "--output",
        f"{folder}/out",
    )
    end = MIDNIGHT.replace(minute=10)
    expected_df = lookup_suspicious_by_time(spark, awkward_export, MIDNIGHT, end)
    assert spark.read.parquet(f"{folder}/out").count() == expected_df.count() > 0
    with pytest.raises(SystemExit, match="span_ms"):
        command("run", "rule_velocity", awkward_export, "--set", "speed=3")


def test_list_jobs_includes_descriptions(command):
    assert "rule_velocity: Payments of a user" in command("list-jobs")


def test_explicit_settings_override_environment():
    environment = {
        "PAYSIEVE_HOME": "here",
        "PAYSIEVE_THRESHOLD": "5",
        "PAYSIEVE_ALERT_LIMIT": "3",
        "PAYSIEVE_DEBUG": "false",
        # Dummy credential for this test.
        "PAYSIEVE_DATABASE_PASSWORD": "not-a-real-password",
    }
    settings = Settings.from_environment(environment, threshold=7.0)
    assert (settings.alert_policy.threshold, settings.alert_policy.limit) == (7.0, 3)
    assert settings.debug is False
    assert settings.database_password not in repr(settings)


@pytest.mark.parametrize("values", [{}, {"home": "here", "start_at": "middle"}])
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
