"""Message topics backed by Kafka, or by a folder when no broker is available."""

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress
from pyspark.sql.types import StructType

from paysieve.schemas import MESSAGE, conform_to_schema, empty_dataframe
from paysieve.sources.checkpoints import CheckpointReader
from paysieve.sources.folders import HadoopFolder

_SEGMENT_PREFIX = "segment-"
_RELEASED_PREFIX = "_released-"
_SKIPPED_PREFIX = "skipped-through-"
_MESSAGES_PER_TASK = 500_000


class FolderTopic:
    """A file-based topic that stores one numbered segment of Parquet files per publish.

    A segment is committed with a single rename and micro-batches read whole segments, so consumers
    receive rows in publish order. Requires storage with atomic folder renames, such as HDFS.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MESSAGE
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = schema

    def publish(self, df: DataFrame) -> None:
        """Append ``df``, whose offsets must follow all previously published offsets."""
        self.release(self.stage(df))

    def stage(self, df: DataFrame, rows_per_file: int = _MESSAGES_PER_TASK) -> str:
        """Write a segment not yet visible to consumers and return its name for ``release``."""
        staged_name = f"_pending-{uuid.uuid4().hex}"
        writer = conform_to_schema(df, self._schema).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self._folder.path_of(staged_name))
        return staged_name

    def release(self, staged_name: str) -> None:
        """Commit a staged segment as the topic's latest segment."""
        number = self._last_segment() + 1
        self._folder.rename(staged_name, f"{_SEGMENT_PREFIX}{number:010}")
        # A rename does not update the modification time, so record it with a marker file.
        self._folder.create_file(f"{_RELEASED_PREFIX}{number}")

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not self._last_segment():
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def stream(
        self, start_at: str = "earliest", consumer_dir: str | None = None
    ) -> DataFrame:
        """Read the topic as a stream, from the beginning or (``"latest"``) from its current end.

        The starting position is persisted in ``consumer_dir`` and reused on restart, so a consumer
        that initially skipped the backlog still receives messages published while it is stopped.
        """
        segment_glob = self._folder.path_of(f"{_SEGMENT_PREFIX}*")
        stream_df = self._spark.readStream.schema(self._schema).parquet(segment_glob)
        if consumer_dir is None:
            if start_at == "latest":
                raise ValueError(
                    "starting at the latest message needs a folder to note it in"
                )
            return stream_df
        markers = HadoopFolder(self._spark, consumer_dir)
        if not markers.numbers(_SKIPPED_PREFIX):
            markers.create_file(
                f"{_SKIPPED_PREFIX}{self._last_segment() if start_at == 'latest' else 0}"
            )
        segment = F.regexp_extract(
            "_metadata.file_path", rf"{_SEGMENT_PREFIX}(\d+)/[^/]+$", 1
        )
        return stream_df.filter(
            segment.cast("long") > min(markers.numbers(_SKIPPED_PREFIX))
        )

    def position(self, checkpoint: CheckpointReader, batch_id: int) -> int | None:
        """Return the last segment consumed as of this batch, if any."""
        if (offset := checkpoint.offset(batch_id)) is None:
            return None
        paths = checkpoint.files_taken(json.loads(offset)["logOffset"])
        return max(map(int, re.findall(rf'{_SEGMENT_PREFIX}(\d+)/[^/"]+"', paths)))

    def between(
        self, start: int | None, end: int | None, consumer_dir: str
    ) -> DataFrame:
        """Read segments in (``start``, ``end``]; None means the consumer's start or the latest."""
        last_skipped = min(
            HadoopFolder(self._spark, consumer_dir).numbers(_SKIPPED_PREFIX), default=0
        )
        return self._segments(
            max(start or 0, last_skipped), end or self._last_segment()
        )

    def backlog(
        self, progress: SourceProgress, checkpoint: CheckpointReader, batch_id: int
    ) -> int:
        """Return the consumer lag, in messages, at the time the batch finished."""
        last_consumed = last_available = self.position(checkpoint, batch_id)
        while self._folder.has(marker := f"{_RELEASED_PREFIX}{last_available + 1}"):
            if self._folder.modified_at(marker) > checkpoint.finished_at(batch_id):
                break
            last_available += 1
        return (
            self._segments(last_consumed, last_available).count()
            if last_available > last_consumed
            else 0
        )

    def _segments(self, start: int, end: int) -> DataFrame:
        numbers = [
            number
            for number in self._folder.numbers(_SEGMENT_PREFIX)
            if start < number <= end
        ]
        if not numbers:
            return empty_dataframe(self._spark, self._schema)
        paths = [
            self._folder.path_of(f"{_SEGMENT_PREFIX}{number:010}") for number in numbers
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _last_segment(self) -> int:
        return max(self._folder.numbers(_SEGMENT_PREFIX), default=0)


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Kafka guarantees ordering only within a partition. Messages are keyed by payment id, so each id
    maps to one partition and its first and last messages are well defined. ``partitions`` is an
    upper bound on the partition count and must stay the same for the life of a deployment.
    Large partitions are split across tasks, and ``batch_messages`` caps the micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        partitions: int = 1,
        batch_messages: int = 0,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._name = name
        self._partitions = partitions
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._reading = {
            "subscribe": name,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        self._pacing = (
            {"maxOffsetsPerTrigger": batch_messages} if batch_messages else {}
        )

    def publish(self, df: DataFrame) -> None:
        """Publish messages with at-least-once delivery, preserving order per ``key``."""
        # Messages with a null key need no ordering, so spread them by offset to avoid skew.
        partition_key = F.coalesce("key", F.col("msg_offset").cast("string"))
        sorted_df = df.repartition(partition_key).sortWithinPartitions("msg_offset")
        writer = sorted_df.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self._options, topic=self._name).save()

    def read(self) -> DataFrame:
        """Read all messages the topic still retains."""
        reader = self._spark.read.format("kafka").options(
            **self._options, **self._reading
        )
        return self._as_messages(reader.load())

    def stream(
        self, start_at: str = "earliest", consumer_dir: str | None = None
    ) -> DataFrame:
        """Read the topic as a stream. Spark stores the starting offsets in the query checkpoint."""
        reader = self._spark.readStream.format("kafka").options(
            **self._options, **self._reading, **self._pacing, startingOffsets=start_at
        )
        return self._as_messages(reader.load())

    def position(self, checkpoint: CheckpointReader, batch_id: int) -> str | None:
        """Return the end offsets of this batch as JSON."""
        return checkpoint.offset(batch_id)

    def between(
        self, start: str | None, end: str | None, consumer_dir: str
    ) -> DataFrame:
        """Read the messages between two offsets; None means earliest or latest, respectively."""
        offset_range = {
            "startingOffsets": start or "earliest",
            "endingOffsets": end or "latest",
        }
        reader = self._spark.read.format("kafka").options(
            **self._options, **self._reading, **offset_range
        )
        return self._as_messages(reader.load())

    def backlog(
        self, progress: SourceProgress, checkpoint: CheckpointReader, batch_id: int
    ) -> int:
        """Return the consumer lag, in messages past the batch's end, when it was planned."""
        latest_offsets = json.loads(progress.latestOffset)[self._name]
        end_offsets = json.loads(progress.endOffset)[self._name]
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def _as_messages(self, kafka_df: DataFrame) -> DataFrame:
        partition = F.col("partition")
        msg_offset = F.when(
            partition < self._partitions, F.col("offset") * self._partitions + partition
        ).otherwise(
            F.raise_error(f"{self._name} has more than {self._partitions} partitions")
        )
        return kafka_df.select(
            msg_offset.alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            "value",
        )


Topic = FolderTopic | KafkaTopic
