"""Test loading history from the quarantine and the index. The malformed messages are synthetic."""

import json
import math
from decimal import Decimal

import pytest

from paysieve.deployment import Deployment
from paysieve.operators.screening import decode_messages
from paysieve.plans.stores.repairs import UNRESTORED, restore_history
from paysieve.settings import Settings
from paysieve.sources.stores import history_table
from paysieve.sources.tables import Table
from paysieve.streaming.screening.main import ScreeningPipeline
from tests.builders import messages, payment, records, collect_sorted


def test_only_exact_integers_are_repaired(spark):
    repairable = {'"12"': 12, "12.0": 12, '"1.2e1"': 12, "1200e-2": 12, "-0.05E+2": -5}
    repairable["0.0e99999999999"] = 0
    unrepairable = [
        '"u12"',
        '" 12"',
        '"012"',
        '"12\\n"',
        "12.5",
        "12." + "0" * 40 + "1",
    ]
    unrepairable += ["3e9", "1e99", "NaN"]
    cases = repairable | dict.fromkeys(unrepairable)
    messages_df = messages(spark, *[f'{{"user_id":{value}}}' for value in cases])
    repaired = collect_sorted(
        decode_messages(messages_df, repair_numbers=True), "msg_offset", "user_id"
    )
    assert repaired == list(enumerate(cases.values()))


def test_quarantine_replay_is_idempotent_and_retains_invalid_messages(spark, folder):
    unrepairable = payment("hopeless", user_id="u12")
    pipeline = ScreeningPipeline(spark, Settings(home=folder))
    payments = [payment("known", amount="1"), payment("known"), unrepairable]
    payments += [payment("text", amount="40000.005"), payment("text", user_id=1.0)]
    pipeline.topic.publish(messages(spark, *payments))
    pipeline.run(catch_up=True, only=["history"])

    for _ in range(2):
        outcomes_df = Deployment(spark, Settings(home=folder)).replay_quarantine()
    assert collect_sorted(
        outcomes_df, "msg_offset", "outcome", "is_suspicious_rule"
    ) == [
        (0, "duplicate", None),
        (2, "refused", None),
        (3, "stored", True),
        (4, "duplicate", None),
    ]
    assert collect_sorted(pipeline.history.read(), "amount") == [
        500,
        Decimal("40000.01"),
    ]
    quarantined_df = pipeline.outputs["history"].quarantine.read()
    assert collect_sorted(quarantined_df, "value", "reason") == [
        (json.dumps(unrepairable).encode(), "missing_field")
    ]
