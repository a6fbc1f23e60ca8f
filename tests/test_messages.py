"""Tests for parsing and publishing messages. The malformed messages are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from paysieve.functions import json_text
from paysieve.operators.screening import decode_messages, screen_messages
from paysieve.plans.intake.messages import (
    profile_message_fields,
    publish_transactions,
    quarantine_messages,
)
from paysieve.schemas import PAYMENT, REJECTED_MESSAGE
from paysieve.sources.datasets import MESSAGES, RECORDS
from paysieve.sources.tables import Table
from paysieve.sources.topics import FolderTopic
from tests.builders import messages, payment, explain_plan, collect_sorted
from tests.comparing import assert_same_rows

MALFORMED_MESSAGES = [
    None,
    "",
    " \n",
    "not json",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"transaction_id":"a"}]',
    '{"transaction_id":"cut","amount":50000',
    '{"user_id":"mistyped","amount":50000',
    '{"transaction_id":"a",}',
    '{"transaction_id":"bad escape \\q, "user_id":1}',
    '{"transaction_id":"raw\nbreak"}',
    b"\x8f\xff",
    '{"amount":+INF}',
    '{"amount":+Infinity}',
    '{"user_id":012,"amount":""}',
    '{"user_id":"x",1:2}',
]
PARSEABLE_MESSAGE_CASES = [
    ("{}", {}),
    (' \r\n{"amount":30000.01}', {"amount": 30000.01}),
    (
        '{"transaction_id":7,"user_id":"abc","amount":4}',
        {"transaction_id": "7", "amount": 4.0},
    ),
    ('{"user_id":3000000000,"timestamp":3000000000}', {"timestamp": 3000000000}),
    ('{"user_id":12.0,"merchant_id":"12","timestamp":1.7e12,"amount":"40000"}', {}),
    ('{"amount":"Infinity","user_id":true}', {"amount": math.inf}),
    ('{"amount":-Infinity,"user_id":[1]}', {"amount": -math.inf}),
    ('{"Transaction_Id":"case","extra":{"amount":1},"user_id":2}', {"user_id": 2}),
    ('{"currency":"XTS","currency":"VND"}', {"currency": "VND"}),
    ('{"user_id":12,"user_id":"12","amount":1,"amount":"1"}', {}),
    (
        '{"user_id":"12","user_id":12,"amount":{},"amount":1}',
        {"user_id": 12, "amount": 1.0},
    ),
    ('{"user_id":12,"user_id":null}', {}),
    ('{"location":1.50,"currency":1e3}', {"location": "1.50", "currency": "1e3"}),
    ('{"location":NaN}', {"location": "NaN"}),
    ('{"location":-0}', {"location": "-0"}),
    (
        '{"transaction_id":12345678901234567891.5}',
        {"transaction_id": "12345678901234567891.5"},
    ),
    ('{"location":{"n":[1.50,"n1","\\"s"]}}', {"location": '{"n":[1.50,"n1","\\"s"]}'}),
    ('{"location":"1.50","currency":"{"} -', {"location": "1.50", "currency": "{"}),
    ('{"amount":"+INF"}', {}),
    ('{"amount":"-INF"}', {}),
    ('{"amount":1e999}', {"amount": math.inf}),
    ('{"user_id":1,"merchant_id":' + "9" * 1100 + "}", {"user_id": 1}),
    (
        '{"location":{"zone":2},"currency":true}',
        {"location": '{"zone":2}', "currency": "true"},
    ),
    ('{"transaction_id":"one"} {"transaction_id":"two"}', {"transaction_id": "one"}),
    (
        "{'location':'it\\'s \"here\"','user_id':'x'} don't",
        {"location": 'it\'s "here"'},
    ),
    (
        '{"\\u0075ser_id":5,"location":" \\n ","amount":""}',
        {"user_id": 5, "location": " \n "},
    ),
    ('{"_rejected":"a member like any other","user_id":5}', {"user_id": 5}),
    (b'{"location":"a\xff\xed\xa0\x80z"}', {"location": "a" + "�" * 4 + "z"}),
    ('{"location":"' + '\\"' * 60_000 + '","user_id":""}', {"location": '"' * 60_000}),
]


def decoded(spark, payloads):
    rows = decode_messages(messages(spark, *payloads)).orderBy("msg_offset").collect()
    return [
        (
            row.readable,
            {name: row[name] for name in PAYMENT.names if row[name] is not None},
        )
        for row in rows
    ]


def test_malformed_messages_decode_to_null_fields(spark):
    assert decoded(spark, MALFORMED_MESSAGES) == [(False, {})] * len(MALFORMED_MESSAGES)


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads, expected_fields = zip(*PARSEABLE_MESSAGE_CASES, strict=True)
    assert decoded(spark, payloads) == [
        (True, expected) for expected in expected_fields
    ]


def test_rejection_reason_is_most_severe_error(spark):
    cases = [
        (None, "empty"),
        (" ", "unreadable"),
        (payment("x" * 256, amount=math.nan, user_id=None), "missing_field"),
        (payment("x" * 256, amount=math.nan), "bad_amount"),
        (payment("x" * 256), "too_long"),
        (payment("😀" * 255, currency="", merchant_id="mistyped"), None),
    ]
    screened_df = screen_messages(messages(spark, *[payload for payload, _ in cases]))
    assert [
        reason for _, reason in collect_sorted(screened_df, "msg_offset", "reason")
    ] == [reason for _, reason in cases]


def test_filter_does_not_reparse_json(spark, sample_export):
    screened_df = screen_messages(MESSAGES.read(spark, sample_export))
    filtered_df = screened_df.filter(
        F.col("reason").isNull() & F.col("is_suspicious_rule")
    )
    assert explain_plan(filtered_df).count("from_json") == explain_plan(
        screened_df
    ).count("from_json")


def test_field_profile_distinguishes_quoted_from_unquoted_values(spark):
    payload = """{"a":"12","b":12,"c":NaN,'d':'NaN',"e":"{}","f":{"x":1,"x":2},"g":1,"g":[],"":null}"""
    profile_df = profile_message_fields(
        messages(spark, payload, '{"a":true', '{"a":false}')
    )
    assert collect_sorted(profile_df, "field_name", "json_type") == [
        ("", "null"),
        ("a", "boolean"),
        ("a", "string"),
        ("b", "number"),
        ("c", "number"),
        ("d", "string"),
        ("e", "string"),
        ("f", "object"),
        ("g", "array"),
    ]


def test_outline_preserves_field_names_types_and_parseability(spark):
    """Check every sample message above, plus single-character mutations of a valid message."""
    valid_payload = (
        r'{"a": "x\",\"b\":1", "n":null, "t":true, "c":-10.5e3, "d":"é", "e":{"f":1}}'
    )
    mutated_payloads = [
        valid_payload[:position] + replacement + valid_payload[position + 1 :]
        for position in range(len(valid_payload))
        for replacement in ["", '"', "'", "\\", "0", ",", "}", "\n"]
    ]
    text = json_text.decode_utf8(F.col("value"))

    def infer_field_types(json_col):
        field_types = json_text.member_types(json_text.member_tokens(json_col))
        return F.when(json_text.starts_with_object(json_col), field_types)

    messages_df = messages(
        spark,
        valid_payload,
        *mutated_payloads,
        *MALFORMED_MESSAGES,
        *[payload for payload, _ in PARSEABLE_MESSAGE_CASES],
    )
    mismatched_df = messages_df.filter(
        ~infer_field_types(json_text.outline(text)).eqNullSafe(infer_field_types(text))
    )
    assert collect_sorted(mismatched_df, "value") == []


def test_payments_with_same_schema_have_same_outline(spark):
    messages_df = messages(
        spark, payment("a"), payment("b", amount=-1e21, location='Huế "1"')
    )
    assert (
        messages_df.select(json_text.outline(F.col("value").cast("string")))
        .distinct()
        .count()
        == 1
    )


def test_staged_segment_is_not_visible_until_released(spark, folder):
    topic = FolderTopic(spark, folder)
    staged_segment = topic.stage(messages(spark, payment("b"), first=1))
    assert topic.read().isEmpty()
    topic.publish(messages(spark, payment("a")))
    assert collect_sorted(topic.read(), "msg_offset") == [0]
    topic.release(staged_segment)
    assert collect_sorted(topic.read(), "msg_offset") == [0, 1]


def test_published_records_round_trip(spark, export):
    published_df = publish_transactions(spark, export)
    assert_same_rows(
        published_df.drop("message"), RECORDS.read(spark, export).drop("received_at")
    )
    for row in published_df.collect():
        fields = json.loads(row.message)
        assert len(row.message.splitlines()) == 1
        assert list(fields) == PAYMENT.names
        assert (fields["location"], fields["timestamp"]) == (
            row.location,
            row.timestamp,
        )


@pytest.mark.parametrize("runs", [1, 2])
def test_quarantine_stores_raw_messages_idempotently(
    spark, awkward_export, folder, runs
):
    for _ in range(runs):
        rejected_df = quarantine_messages(spark, awkward_export, folder)
    stored_df = Table(spark, f"{folder}/quarantine", REJECTED_MESSAGE).read()
    expected_df = MESSAGES.read(spark, awkward_export).join(
        rejected_df, "msg_offset", "left_semi"
    )
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)
