"""Base classes and helpers for streaming jobs: checkpointing, retryable batches and supervision."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paysieve.schemas import empty_dataframe
from paysieve.session import cached, run_concurrently, configured
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.tables import Table

_log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 0.5
# Without this minimum, even a small batch would write a file for each of thousands of partitions.
MIN_ROWS_PER_TASK = 5_000
# Default query configuration; values set on the session take precedence.
_QUERY_DEFAULTS = {
    # Streaming state holds every transaction id, which is too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def checkpoint_path(job_folder: str) -> str:
    """Return the checkpoint location where Spark stores a job's offsets and state."""
    return f"{job_folder}/progress"


class StreamJob(ABC):
    """A streaming query whose checkpoint and outputs are stored under ``folder``."""

    output_mode = "append"
    interval_seconds = 0.0

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, upstream of the sink."""
        return stream

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows."""

    def findings(self) -> DataFrame:
        """Return the results so far, for jobs that store their own results."""
        raise NotImplementedError(f"{type(self).__name__} keeps no result of its own")

    def start(self, stream: DataFrame, catch_up: bool = False) -> StreamingQuery:
        """Start or resume the query. With ``catch_up``, stop once all available data is read."""
        interval = f"{int(self.interval_seconds * 1000)} milliseconds"
        writer = (
            self.sink(self.prepare(stream).writeStream)
            .queryName(self.folder)
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path(self.folder))
            .trigger(
                **{"availableNow": True} if catch_up else {"processingTime": interval}
            )
        )
        session_conf = stream.sparkSession.conf
        options = {
            key: session_conf.get(key, None) or value
            for key, value in _QUERY_DEFAULTS.items()
        }
        with configured(stream.sparkSession, options):
            return writer.start()


class AppendJob(StreamJob):
    """Appends the prepared rows, with schema ``shape``, using Spark's exactly-once file sink."""

    shape: StructType

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/rows")

    def findings(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not HadoopFolder(self.spark, self.folder).has("rows"):
            return empty_dataframe(self.spark, self.shape)
        return self.spark.read.schema(self.shape).parquet(f"{self.folder}/rows")


class ForeachBatchJob(StreamJob):
    """Passes each micro-batch to ``write``, for jobs that join it or write to multiple tables.

    An error in ``write`` stops the query, and the same batch is retried with the same label on
    restart. A job that labels its writes and reads its tables ``before`` that label is therefore
    idempotent: retries neither lose nor duplicate data.
    """

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write the results of one micro-batch, which is cached and non-empty."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._run_batch)

    def table(self, name: str, table_schema: StructType, **table_options: Any) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", table_schema, **table_options)

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame], label: str) -> None:
        """Append to multiple tables concurrently."""
        writes = [
            partial(table.append, df, label) for table, df in dfs_by_table.items()
        ]
        run_concurrently(self.spark, *writes)

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        # Batch ids reset if the checkpoint is lost; the query id then changes too.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark 4.1 fails to cache the unmodified output of a stateful query, so add a column.
        with cached(df.withColumn("_batch", F.lit(batch_id))) as cached_df:
            # Counting reads the source once and commits Spark's state, regardless of what follows.
            row_count = cached_df.count()
            _log.info("%s: batch %d has %d rows", self.folder, batch_id, row_count)
            if row_count:
                batch = cached_df.drop("_batch").coalesce(
                    math.ceil(row_count / MIN_ROWS_PER_TASK)
                )
                with configured(batch.sparkSession, self._batch_options()):
                    self.write(batch, f"{query_id}_{batch_id}")

    def _batch_options(self) -> dict[str, str]:
        """Return options that restore AQE: stateful queries disable it, but ``write`` is batch."""
        aqe_key = "spark.sql.adaptive.enabled"
        return {
            aqe_key: self.spark.conf.get(aqe_key),
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        }


@contextmanager
def running(
    jobs: Sequence[StreamJob], stream: DataFrame, catch_up: bool = False
) -> Iterator[list[StreamingQuery]]:
    """Run each job as an independent query on ``stream``, and stop them all on exit."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(stream, catch_up))
            stack.callback(queries[-1].stop)
        yield queries


def await_all(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] | None = None
) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    while queries := [
        query for query in queries if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
    ]:
        if on_poll:
            on_poll()


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait until running queries have processed everything that was published before this call."""
    for query in queries:
        # The first call may return after a source poll that began before the data was published.
        query.processAllAvailable()
        query.processAllAvailable()
