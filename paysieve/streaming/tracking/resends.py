"""Deduplicate unchanged resends in the stream while keeping corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.keys import last_per_key
from paysieve.operators.ordered import (
    with_window_measures,
    previous_row,
    slice_groups,
    window_sum,
)
from paysieve.schemas import LONG, PAYMENT_CONTENT, RECORD, schema
from paysieve.session import cached, new_scratch_path
from paysieve.sources.datasets import RECORDS
from paysieve.streaming.job import ForeachBatchJob, checkpoint_path
from paysieve.streaming.recall import StateLookup
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

VERSIONED_RECORD = schema(RECORD, version=LONG)

_ID, _ORDER = ["transaction_id"], ["arrival_no"]


class ResendDeduplicator(ForeachBatchJob):
    """Drops a record if its content equals the previous record with the same id, of any age.

    ``version`` numbers the emitted records per id. Records with a null id are always emitted, as
    version 1. The latest version of each id is looked up in Spark's state store, so a batch does
    not read earlier output.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.passed = self.table("passed", VERSIONED_RECORD)
        self._versions = StateLookup(
            self.passed, checkpoint_path(folder), ["version", *PAYMENT_CONTENT]
        )

    def findings(self) -> DataFrame:
        """Return the deduplicated records with their versions."""
        return self.passed.read().drop("received_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._versions.attach(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        with (
            self._versions.batch(batch, label) as (records, versions),
            cached(last_per_key(versions, _ID, "version")) as latest_versions,
        ):
            changes = _assign_versions(records.dropna(subset=_ID), latest_versions)
            null_id_records = records.filter("transaction_id IS NULL").withColumn(
                "version", F.lit(1)
            )
            self.passed.append(changes.unionByName(null_id_records), label)


def _assign_versions(records: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return the ``records`` that differ from the previous record with the same id.

    Version numbers continue from ``latest_versions``.
    """
    # A stored version has a null arrival number, so it sorts first within its id.
    combined = records.unionByName(latest_versions, allowMissingColumns=True)
    sliced = slice_groups(combined, _ID, _ORDER)
    content = F.struct(*PAYMENT_CONTENT)
    previous = previous_row(_ORDER, content.alias("content"))
    with_previous = with_window_measures(sliced, _ID, _ORDER, before=previous)
    changes = with_previous.filter(~content.eqNullSafe(F.col("before.content")))
    return (
        with_window_measures(
            changes, _ID, _ORDER, number=window_sum(F.coalesce("version", F.lit(1)))
        )
        .filter(F.col("version").isNull())
        .select(*RECORD.names, F.col("number").alias("version"))
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Drop unchanged resends and return the remaining records with their versions."""
    job = ResendDeduplicator(spark, new_scratch_path(spark, "resends"))
    replay(job, RECORDS.read(spark, data_dir), "arrival_no", batches=batches)
    return job.findings()
