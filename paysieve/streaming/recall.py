"""Lookup of a batch's ids in a growing table, at a cost proportional to the batch size.

Spark's state store acts as the table's index. Each write to the table is fed back into the stream
once and aggregated by id, unless the stream itself already registered those ids. Each incoming row
issues a lookup request against that aggregation, and the results arrive with the batch. A batch
only reads the table for writes that have not been fed back yet.

Requests are combined before the shuffle, so hot keys cause no skew. State never expires, so an id
is found no matter how late it recurs.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import semi_join
from paysieve.schemas import LONG, conform_to_schema, schema
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.tables import Table

_ID_COLUMN = "transaction_id"
_LOOKUP_RESULT_COLUMN = "_recalled"
_FEED_PREFIX = "through-"
_NO_VERSION = -1


class StateLookup:
    """Indexes an append-only ``table`` by id, keeping the maximum struct of ``columns`` per id.

    The feed is stored in the job's ``checkpoint_dir``. If that is lost, the feed is rebuilt from
    the table.

    A job without ``columns`` may pass ``stored_if`` to guarantee that, after each batch, the table
    contains the id of every row matching that predicate. Only those rows are then looked up. An id
    counts as stored once an earlier batch has requested it, so the job's own writes are never read
    back.

    A job without a checkpoint may set ``idle`` for the duration of a run. This disables lookup
    requests and the feed, and each batch scans the table instead.
    """

    def __init__(
        self,
        table: Table,
        checkpoint_dir: str,
        columns: Sequence[str] = (),
        stored_if: Column | None = None,
    ) -> None:
        self.idle = False
        self._table = table
        self._columns = list(columns)
        self._stored_if = stored_if
        self._feed = HadoopFolder(table.spark, f"{checkpoint_dir}/feed")
        self._shape = schema(
            [table.schema[name] for name in [_ID_COLUMN, *columns]], through=LONG
        )
        self._own_parts: list[int] = []

    def seed(self) -> None:
        """Bootstrap an empty feed before the query starts, so no batch has to scan the table."""
        if (
            not self._feed.numbers(_FEED_PREFIX)
            and self._table.added_after(_NO_VERSION) is not None
        ):
            self._feed_back()

    def attach(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with the lookup results for ``batch``. Requires update output mode."""
        reader = stream.sparkSession.readStream.schema(self._shape)
        feed_df = reader.parquet(self._feed.path_of(f"{_FEED_PREFIX}*"))
        if self.idle:
            # Spark needs the same number of sources on restart, so the empty feed is a placeholder.
            requests_df = feed_df.withColumn("asked_at", F.current_timestamp())
        else:
            requests_df = self._questions(stream)
        agg_exprs = [F.max(name).alias(name) for name in ("asked_at", "through")]
        if self._columns:
            agg_exprs.append(F.max(F.struct(*self._columns)).alias("highest"))
        is_stored = F.col("through").isNotNull() & (
            F.col("through") != _pending_version()
        )
        # Every row is also aggregated under the null id, which tracks the feed's high-water mark.
        results_df = (
            requests_df.unionByName(feed_df, allowMissingColumns=True)
            .withColumn(_ID_COLUMN, F.explode(F.array(_ID_COLUMN, F.lit(None))))
            .groupBy(_ID_COLUMN)
            .agg(*agg_exprs)
            .filter(is_stored & (F.col("asked_at") >= F.current_timestamp()))
        )
        return stream.unionByName(
            results_df.select(F.struct("*").alias(_LOOKUP_RESULT_COLUMN)), True
        )

    @contextmanager
    def batch(
        self, combined_df: DataFrame, label: str
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield a batch's input rows and the records stored for their ids before ``label``.

        An id may have multiple stored records. Rows appended to the table inside the ``with``
        block are visible to later batches.
        """
        input_df = combined_df.filter(F.col(_LOOKUP_RESULT_COLUMN).isNull()).drop(
            _LOOKUP_RESULT_COLUMN
        )
        results_df = combined_df.select(f"{_LOOKUP_RESULT_COLUMN}.*")
        indexed_version = results_df.agg(
            F.greatest(F.max("through"), F.lit(_NO_VERSION))
        ).first()[0]
        existing_df = results_df.dropna(subset=_ID_COLUMN).select(
            _ID_COLUMN, *[f"highest.{n}" for n in self._columns]
        )
        if (
            unindexed_df := self._table.added_after(indexed_version, before=label)
        ) is not None:
            existing_df = existing_df.union(
                semi_join(
                    unindexed_df.select(*existing_df.columns),
                    input_df.select(_ID_COLUMN),
                )
            )
        yield input_df, existing_df
        if not self.idle:
            self._feed_back(without=None if self._stored_if is None else label)
            self._remove_own_parts(indexed_version)

    def _questions(self, stream: DataFrame) -> DataFrame:
        requested_at = F.current_timestamp().alias("asked_at")
        if self._stored_if is None:
            return stream.select(_ID_COLUMN, requested_at)
        stored_id = F.when(self._stored_if, F.col(_ID_COLUMN)).alias(_ID_COLUMN)
        return stream.select(stored_id, requested_at).withColumn(
            "through", _pending_version()
        )

    def _feed_back(self, without: str | None = None) -> None:
        feed_version = max(self._feed.numbers(_FEED_PREFIX), default=_NO_VERSION)
        if (latest_version := self._table.last_write()) > feed_version:
            # A sentinel row with a null id advances the feed even if there are no new rows.
            part_df = self._table.spark.range(0, 1, numPartitions=1).select(
                *[F.lit(None).alias(name) for name in self._shape.names]
            )
            if (
                added_df := self._table.added_after(feed_version, without=without)
            ) is not None:
                part_df = part_df.unionByName(added_df, allowMissingColumns=True)
            staging_dir = f"_pending-{uuid.uuid4().hex}"
            part_df = conform_to_schema(
                part_df.withColumn("through", F.lit(latest_version)), self._shape
            )
            part_df.write.parquet(self._feed.path_of(staging_dir))
            self._feed.rename(staging_dir, f"{_FEED_PREFIX}{latest_version}")
            self._own_parts.append(latest_version)

    def _remove_own_parts(self, indexed_version: int) -> None:
        """Delete feed parts consumed by committed batches; this batch's part may be reread."""
        while len(self._own_parts) > 2 and self._own_parts[1] < indexed_version:
            self._feed.remove(f"{_FEED_PREFIX}{self._own_parts.pop(0)}")


def _pending_version() -> Column:
    """Return a placeholder version for a write that the requesting batch has not made yet.

    It is negative, so any version from the feed takes precedence. The maximum placeholder belongs
    to the earliest batch, and matches the maximum ``asked_at`` only until another batch requests
    the same id.
    """
    return -F.unix_micros("asked_at")
