"""Typed record jobs: flagging, validation against history constraints and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import exceeds_threshold, to_cents
from paysieve.functions.faults import invalid_column_names
from paysieve.operators.rules import (
    Rule,
    apply_rules,
    foreign_currency,
    future_stamp,
    over_threshold,
)
from paysieve.operators.screening import enrich_payments
from paysieve.schemas import PAYMENT_CONTENT
from paysieve.session import run_concurrently
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import RECORDS
from paysieve.sources.tables import save


def enrich_and_flag_records(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every record with its event time and the over-threshold flag."""
    return enrich_payments(RECORDS.read(spark, data_dir), threshold).select(
        "arrival_no",
        "transaction_id",
        "amount",
        "timestamp",
        "at_timestamp",
        "datetime",
        "is_suspicious_rule",
    )


def apply_rule_list(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Evaluate ``rules`` against each record, defaulting to the three built-in rules."""
    if rules is None:
        rules = [over_threshold(), foreign_currency(), future_stamp()]
    rule_results = apply_rules(RECORDS.read(spark, data_dir), rules)
    return rule_results.drop("received_at", *PAYMENT_CONTENT)


def validate_records(records: DataFrame) -> DataFrame:
    """Add the amount at history's precision, invalid column names (``faults``) and ``is_valid``."""
    validated = records.withColumns(
        {"stored_amount": to_cents(F.col("amount")), "faults": invalid_column_names()}
    )
    return validated.withColumn("is_valid", F.col("faults") == "")


def validate_history_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected records to separate tables and return all validation results."""
    validated = validate_records(RECORDS.read(spark, data_dir))
    valid, invalid = run_concurrently(
        spark,
        lambda: save(validated.filter("is_valid"), "valid_records", output_dir),
        lambda: save(
            validated.filter(~F.col("is_valid")), "refused_records", output_dir
        ),
    )
    return valid.unionByName(invalid).select(
        "arrival_no", "transaction_id", "stored_amount", "faults", "is_valid"
    )


def find_duplicate_ids(
    records: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find duplicate transaction IDs and compare the first and last record of each.

    The history table keeps the first record and the index keeps the last, so exact duplicates are
    harmless, while conflicting versions can leave the stores inconsistent.
    """
    first_flag, last_flag = (
        exceeds_threshold(F.col(amount_col), threshold)
        for amount_col in ("first_amount", "last_amount")
    )
    return (
        records.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*PAYMENT_CONTENT)).alias("versions"),
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
            F.min_by("amount", "arrival_no").alias("first_amount"),
            F.max_by("amount", "arrival_no").alias("last_amount"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("flag_differs", first_flag != last_flag)
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing exact duplicates from changed records."""
    return find_duplicate_ids(RECORDS.read(spark, data_dir))
