"""Builders for small inline test inputs. All payments are synthetic."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from paysieve.schemas import MESSAGE, RECORD, REVIEW
from tests.awkward import MIDNIGHT, MIDNIGHT_MS


def payment(transaction_id: str | None, **overrides) -> dict:
    """Build a valid, non-suspicious payment and apply ``overrides``."""
    defaults = {
        "transaction_id": transaction_id,
        "user_id": 1,
        "amount": 500.0,
        "currency": "VND",
        "timestamp": MIDNIGHT_MS,
        "location": "Vinh",
        "merchant_id": 2,
    }
    return defaults | overrides


def records(spark: SparkSession, *payments: dict, first: int = 0) -> DataFrame:
    rows = [
        {"arrival_no": arrival_no, "received_at": MIDNIGHT} | fields
        for arrival_no, fields in enumerate(payments, first)
    ]
    return spark.createDataFrame(rows, RECORD)


def reviews(spark: SparkSession, verdicts: dict[str, bool | None]) -> DataFrame:
    rows = [
        (review_id, txn_id, MIDNIGHT, verdicts[txn_id])
        for review_id, txn_id in enumerate(verdicts)
    ]
    return spark.createDataFrame(rows, REVIEW)


def messages(
    spark: SparkSession, *values: dict | str | bytes | None, first: int = 0
) -> DataFrame:
    """Build messages one second apart, serializing payments as JSON and strings as UTF-8."""
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    encoded = [text.encode() if isinstance(text, str) else text for text in texts]
    rows = [
        (offset, MIDNIGHT + timedelta(seconds=offset), value)
        for offset, value in enumerate(encoded, first)
    ]
    return spark.createDataFrame(rows, MESSAGE)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def explain_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
