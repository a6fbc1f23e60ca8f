"""A copy of history partitioned and sorted for data skipping on lookups by time, flag and user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.functions.times import utc_date
from paysieve.session import new_scratch_path
from paysieve.sources.datasets import HISTORY
from paysieve.sources.tables import Table

_SORT_COLUMNS = ("event_date", "is_suspicious_rule", "user_id", "transaction_id")


def lookup_table(spark: SparkSession, path: str) -> Table:
    """Return a history table partitioned by UTC day, with a user id Bloom filter per row group."""
    return Table(
        spark,
        path,
        schemas.schema(schemas.HISTORY, event_date=schemas.DATE),
        partition_by=["event_date"],
        options={
            "parquet.bloom.filter.enabled#user_id": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        },
    )


def write_lookup_table(history: DataFrame, table: Table) -> None:
    """Overwrite a ``lookup_table`` with ``history``, sorting each day by flag and then by user.

    Range partitioning on the full sort key spreads a skewed day or user over many files, while
    file statistics still let lookups skip irrelevant files.
    """
    with_event_date = history.withColumn("event_date", utc_date(F.col("datetime")))
    table.replace(
        with_event_date.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
    )


def history_lookup_layout(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write history to a lookup table, at ``path`` if given, and return per-day statistics."""
    table = lookup_table(spark, path or new_scratch_path(spark, "history_by_day"))
    write_lookup_table(HISTORY.read(spark, data_dir), table)
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_suspicious_rule").alias("suspicious_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )
