"""Parse raw messages into payments, add event times and flags, and validate them.

All transformations are row-level, so they support batch and streaming input and never shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from paysieve.functions import json_text
from paysieve.functions.faults import message_rejection_reason, payment_rejection_reason
from paysieve.functions.times import event_time
from paysieve.operators.rules import Rule, is_suspicious
from paysieve.schemas import DOUBLE, PAYMENT, STRING, TIMESTAMP
from paysieve.settings import DEFAULT_THRESHOLD

_STRING_FIELDS = [field.name for field in PAYMENT if field.dataType == STRING]


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize typed records as topic messages that ``decode_messages`` parses losslessly."""
    return records.select(
        F.col("arrival_no").alias("msg_offset"),
        F.col("received_at").alias("broker_time"),
        F.col("transaction_id").alias("key"),
        json_text.to_json_object(*PAYMENT.names).cast("binary").alias("value"),
    )


def decode_messages(messages: DataFrame, repair_numbers: bool = False) -> DataFrame:
    """Add ``readable`` and the seven payment fields, parsed from the bytes in ``value``.

    A message is readable if it starts with a complete JSON object; otherwise all fields are null.
    A missing or mistyped field becomes null without affecting the others, and duplicate keys
    resolve to their last value. With ``repair_numbers``, quoted numbers are accepted as numbers
    and any whole number as an integer.

    Clean messages are parsed once. Messages that the parser reports as corrupt, or whose values it
    may have altered, are reparsed into tokens to distinguish malformed JSON from a mistyped field.
    """
    text = json_text.decode_utf8(F.col("value"))
    fast_parsed = F.col("_quick")
    reparsed = F.col("_close")
    reparse_checks = [
        fast_parsed[json_text.CORRUPT_RECORD_COLUMN].isNotNull(),
        F.abs(fast_parsed["amount"]) == float("inf"),
    ]
    reparse_checks += [
        json_text.may_be_reserialized(fast_parsed[name]) for name in _STRING_FIELDS
    ]
    needs_reparse = F.greatest(F.lit(repair_numbers), *reparse_checks)
    parsed_df = _with_pushdown_barrier(
        messages, "_quick", json_text.parse_json_object(text, PAYMENT)
    )
    tokens = F.when(needs_reparse, json_text.parse_last_tokens(text, PAYMENT.names))
    is_readable = (
        fast_parsed.isNotNull() & reparsed[json_text.CORRUPT_RECORD_COLUMN].isNull()
    )

    def resolve_field(name: str) -> Column:
        token_value = _parse_token(
            reparsed[name], PAYMENT[name].dataType, repair_numbers
        )
        return (
            F.when(reparsed.isNull(), fast_parsed[name])
            .when(is_readable, token_value)
            .alias(name)
        )

    return _with_pushdown_barrier(parsed_df, "_close", tokens).select(
        *messages.columns,
        is_readable.alias("readable"),
        *map(resolve_field, PAYMENT.names),
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Deserialize topic messages into typed records; the inverse of ``encode_messages``."""
    return decode_messages(messages).select(
        F.col("msg_offset").alias("arrival_no"),
        F.col("broker_time").alias("received_at"),
        *PAYMENT.names,
    )


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that filter pushdown does not recompute it."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def _parse_token(token: Column, data_type: DataType, lenient: bool) -> Column:
    if data_type == STRING:
        return json_text.token_text(token)
    parse_fn = (
        json_text.token_number if data_type == DOUBLE else json_text.token_integer
    )
    return parse_fn(token, lenient).try_cast(data_type)


def enrich_payments(
    payments: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add the event time, under each store's column name for it, and the suspicious flag."""
    event_ts = event_time(F.col("timestamp"))
    return payments.withColumns(
        {
            "at_timestamp": event_ts,
            "datetime": event_ts,
            "is_suspicious_rule": is_suspicious(threshold, extra_rules),
        }
    )


def screen_messages(
    messages: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    extra_rules: Sequence[Rule] = (),
    repair_numbers: bool = False,
) -> DataFrame:
    """Decode and enrich messages, adding a rejection ``reason`` to those invalid for history.

    The raw ``value`` is kept only for rejected messages, since only the quarantine needs it. The
    broker time is exposed to rules as ``received_at``, as on records; it is null for archived lines.
    """
    received_at = (
        F.col("broker_time") if "broker_time" in messages.columns else F.lit(None)
    )
    decoded = decode_messages(messages, repair_numbers)
    return (
        enrich_payments(
            decoded.withColumn("received_at", received_at.cast(TIMESTAMP)),
            threshold,
            extra_rules,
        )
        .withColumn("reason", message_rejection_reason())
        .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    )


def screen_records(
    records: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Enrich typed records, adding a rejection ``reason`` to those invalid for history."""
    return enrich_payments(records, threshold, extra_rules).withColumn(
        "reason", payment_rejection_reason()
    )


def filter_accepted(screened: DataFrame) -> DataFrame:
    """Return the screened rows that are valid for the history table."""
    return screened.filter(F.col("reason").isNull())


def refused(screened: DataFrame) -> DataFrame:
    """Return the screened rows that are rejected from the history table."""
    return screened.filter(F.col("reason").isNotNull())
