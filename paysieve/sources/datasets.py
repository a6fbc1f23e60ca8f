"""Exported tables, each stored in the export directory as a ``<name>.parquet`` file or dataset."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve import schemas


class Dataset(NamedTuple):
    """An exported table with an explicit schema, which is never inferred."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


MESSAGES = Dataset("transaction_messages", schemas.MESSAGE)
RECORDS = Dataset("transaction_records", schemas.RECORD)
HISTORY = Dataset("transactions_history", schemas.HISTORY)
INDEX = Dataset("transactions_index", schemas.INDEX)
DELIVERIES = Dataset("alert_deliveries", schemas.DELIVERY)
REVIEWS = Dataset("fraud_reviews", schemas.REVIEW)
THRESHOLD_SETTINGS = Dataset("threshold_settings", schemas.THRESHOLD_SETTING)

ALL = (MESSAGES, RECORDS, HISTORY, INDEX, DELIVERIES, REVIEWS, THRESHOLD_SETTINGS)
