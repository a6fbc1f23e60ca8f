"""Identifying incoming ids that are definitely new, using a Bloom filter of the ids in history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.bloom import build_filter, probe_filter
from paysieve.sources.datasets import HISTORY, RECORDS
from paysieve.sources.tables import save


def check_ids(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the filter with each distinct id; only ``maybe_stored`` ids need an exact check."""
    id_counts = (
        records.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("record_count"))
    )
    return probe_filter(id_counts, "transaction_id", bloom_filter, "maybe_stored")


def approx_stored_id_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the ids in history and check incoming ids against the filter only."""
    bloom_filter = build_filter(HISTORY.read(spark, data_dir), "transaction_id")
    return check_ids(
        RECORDS.read(spark, data_dir), save(bloom_filter, "stored_ids", folder)
    )
