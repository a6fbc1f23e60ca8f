"""Screening lag, derived from checkpoints so that it is available even when the job is down."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import MICROS
from paysieve.schemas import DOUBLE, LONG
from paysieve.settings import Settings
from paysieve.sources.checkpoints import CheckpointReader
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.stores import open_topic
from paysieve.streaming.job import checkpoint_path
from paysieve.streaming.screening.main import screening_folder


def get_output_status(
    spark: SparkSession, settings: Settings, outputs: Sequence[str]
) -> DataFrame:
    """Return each output's status, based on its checkpoint and the current state of the topic.

    Reports the ``last_offset`` committed, the ``backlog`` of unprocessed messages, the broker time
    of the oldest of those, and the seconds since the last non-empty batch completed.
    """
    topic = open_topic(spark, settings)
    folder = screening_folder(settings)

    def get_status(output: str) -> DataFrame:
        checkpoint = CheckpointReader(
            HadoopFolder(spark, checkpoint_path(f"{folder}/{output}"))
        )
        batch_ids = checkpoint.finished_batches()
        last_offset = finished_at = None
        for batch_id in batch_ids:
            start = topic.position(checkpoint, batch_id - 1)
            end = topic.position(checkpoint, batch_id)
            if end is not None and end != start:
                consumed_df = topic.between(start, end, folder)
                if (
                    last_offset := consumed_df.agg(F.max("msg_offset")).first()[0]
                ) is not None:
                    finished_at = checkpoint.finished_at(batch_id)
                    break

        age_seconds = F.unix_micros(F.current_timestamp()) / MICROS - F.lit(
            finished_at
        ).cast(DOUBLE)
        committed_position = (
            topic.position(checkpoint, batch_ids[0]) if batch_ids else None
        )
        return topic.between(committed_position, None, folder).agg(
            F.lit(output).alias("output"),
            F.lit(last_offset).cast(LONG).alias("last_offset"),
            F.count("*").alias("backlog"),
            F.min("broker_time").alias("waiting_since"),
            # Clamp to zero, as the storage system's clock may be ahead of the local clock.
            F.when(age_seconds < 0, 0.0)
            .otherwise(age_seconds)
            .alias("batch_age_seconds"),
        )

    return reduce(DataFrame.union, map(get_status, outputs))
