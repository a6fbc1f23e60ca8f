"""Raw message jobs: publishing, decoding, quarantining and schema profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import json_text
from paysieve.operators.screening import (
    decode_messages,
    encode_messages,
    refused,
    screen_messages,
)
from paysieve.schemas import PAYMENT, REJECTED_MESSAGE
from paysieve.session import new_scratch_path
from paysieve.sources.datasets import MESSAGES, RECORDS
from paysieve.sources.tables import save
from paysieve.sources.topics import FolderTopic


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record to a topic as JSON and return each message with its decoded fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish(encode_messages(RECORDS.read(spark, data_dir)))
    return decode_messages(topic.read()).select(
        F.col("msg_offset").alias("arrival_no"),
        F.col("value").cast("string").alias("message"),
        *PAYMENT.names,
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into the seven typed payment fields and a ``readable`` flag."""
    decoded = decode_messages(MESSAGES.read(spark, data_dir))
    return decoded.select("msg_offset", "readable", *PAYMENT.names)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the raw bytes of messages the history table rejects, and list them with the reason.

    A rerun with the same ``output_dir`` overwrites the quarantine table.
    """
    rejected = refused(screen_messages(MESSAGES.read(spark, data_dir)))
    return save(
        rejected.select(*REJECTED_MESSAGE.names), "quarantine", output_dir
    ).select(
        "msg_offset",
        "broker_time",
        "reason",
        "transaction_id",
        F.length("value").alias("value_bytes"),
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and offset range for each top-level field name and JSON type.

    The fixed schema silently drops unknown fields and nulls mistyped values; this exposes both.
    Producers use few distinct structures, so messages are grouped by JSON outline and only the
    outlines are parsed.
    """
    outline = F.col("outline")
    outline_counts = messages.groupBy(
        json_text.outline(json_text.decode_utf8(F.col("value"))).alias("outline")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    members = F.when(
        json_text.starts_with_object(outline), json_text.member_tokens(outline)
    )
    return (
        outline_counts.withColumn("members", members)
        .select(
            "messages",
            "first",
            "last",
            F.inline(json_text.member_types(F.col("members"))),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
        .withColumn("in_schema", F.col("field_name").isin(PAYMENT.names))
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in incoming messages."""
    return profile_message_fields(MESSAGES.read(spark, data_dir))
