"""Throughput, batch duration and backlog of running queries, for the performance dashboard."""

import time
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from paysieve.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from paysieve.sources.checkpoints import CheckpointReader
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.tables import Table
from paysieve.sources.topics import Topic
from paysieve.streaming.job import checkpoint_path

PROGRESS = schema(
    output=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    suspicious_rows=LONG,
    refused_rows=LONG,
    duration_ms=LONG,
    rows_per_second=DOUBLE,
    backlog_rows=LONG,
)

_OBSERVATION_NAME = "screening"


def observe_metrics(screened_df: DataFrame) -> DataFrame:
    """Attach the observed metrics that ``ProgressLog`` needs, leaving the rows unchanged."""
    return screened_df.observe(
        _OBSERVATION_NAME,
        F.count("*").alias("messages"),
        F.count_if("is_suspicious_rule").alias("suspicious"),
        F.count("reason").alias("refused"),
    )


class ProgressLog:
    """A table with one row per completed batch of each query that uses ``observe_metrics``."""

    def __init__(self, spark: SparkSession, path: str, topic: Topic) -> None:
        self.batches = Table(spark, path, PROGRESS)
        self._topic = topic
        self._last_batch: dict[str, int] = {}
        self._unwritten: list[dict] = []
        self._written_at = time.monotonic()

    def record(
        self, queries: Sequence[StreamingQuery], flush_interval_seconds: float = 0
    ) -> None:
        """Buffer the metrics of completed batches, and flush them if the interval has elapsed.

        Spark retains progress for only a query's last 100 batches, so call this about every second.
        """
        for query in queries:
            last_batch_id = self._last_batch.get(query.id, -1)
            last_progress = query.lastProgress
            for progress in (
                query.recentProgress
                if last_progress and last_progress.batchId > last_batch_id
                else ()
            ):
                metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
                if (
                    progress.batchId > last_batch_id
                    and progress.numInputRows
                    and metrics
                    and metrics.messages
                ):
                    self._unwritten.append(self._row(progress))
                    self._last_batch[query.id] = progress.batchId
        if (
            self._unwritten
            and time.monotonic() - self._written_at >= flush_interval_seconds
        ):
            progress_df = self.batches.spark.createDataFrame(
                pa.Table.from_pylist(self._unwritten)
            )
            self.batches.append(progress_df.coalesce(1))
            self._unwritten, self._written_at = [], time.monotonic()

    def _row(self, progress: StreamingQueryProgress) -> dict:
        metrics = progress.observedMetrics[_OBSERVATION_NAME]
        checkpoint = CheckpointReader(
            HadoopFolder(self.batches.spark, checkpoint_path(progress.name))
        )
        return {
            "output": progress.name.rpartition("/")[2],
            "batch_id": progress.batchId,
            "started_at": datetime.fromisoformat(progress.timestamp),
            "input_rows": metrics.messages,
            "suspicious_rows": metrics.suspicious,
            "refused_rows": metrics.refused,
            "duration_ms": progress.batchDuration,
            "rows_per_second": 1000 * metrics.messages / max(progress.batchDuration, 1),
            "backlog_rows": self._topic.backlog(
                progress.sources[0], checkpoint, progress.batchId
            ),
        }
