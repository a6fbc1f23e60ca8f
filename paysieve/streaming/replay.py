"""Replay of stored rows through streaming jobs, to test a job or new settings on past traffic."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.session import (
    SHUFFLE_PARTITIONS_KEY,
    run_concurrently,
    configured,
    new_scratch_path,
    get_shuffle_partitions,
)
from paysieve.sources.topics import FolderTopic
from paysieve.streaming.job import MIN_ROWS_PER_TASK, StreamJob, await_all, running

DEFAULT_BATCHES = 2

_MIN_ROWS_PER_STATE_STORE = 100_000
# Each batch is cached while it is written, so a large table may need more batches than requested.
_MOST_BATCH_ROWS_PER_CORE = 2_000_000


def publish_in_batches(
    topic: FolderTopic, rows: DataFrame, position: Column | str, num_batches: int
) -> Iterator[int]:
    """Publish ``rows`` in at least ``num_batches`` similar-sized ranges of integer ``position``.

    Each iteration publishes one batch and yields its 1-based number. A batch has enough files to
    use every core, even if the source table is a single file.
    """
    spark = rows.sparkSession
    order_col = F.col(position) if isinstance(position, str) else position
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, upper_bounds = rows.agg(
        F.count("*"), F.percentile_approx(order_col, quantiles, 100 * num_batches)
    ).first()
    cores = spark.sparkContext.defaultParallelism
    if (
        min_batches := math.ceil(row_count / (cores * _MOST_BATCH_ROWS_PER_CORE))
    ) > num_batches:
        yield from publish_in_batches(topic, rows, position, min_batches)
        return
    batch_dfs = [rows]
    if row_count and (splits := upper_bounds[:-1]):
        inner_ranges = [
            (order_col > low) & (order_col <= high) for low, high in pairwise(splits)
        ]
        batch_dfs = [
            rows.filter(predicate)
            for predicate in [
                order_col <= splits[0],
                *inner_ranges,
                order_col > splits[-1],
            ]
        ]
    rows_per_core = math.ceil(row_count / num_batches / cores)
    stage = partial(topic.stage, rows_per_file=max(rows_per_core, MIN_ROWS_PER_TASK))
    segments = run_concurrently(spark, *[partial(stage, df) for df in batch_dfs])
    for batch_number, segment in enumerate(segments, start=1):
        topic.release(segment)
        yield batch_number


def replay(
    jobs: StreamJob | Sequence[StreamJob],
    rows: DataFrame,
    position: Column | str,
    through: Callable[[DataFrame], DataFrame] | None = None,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Stream ``rows`` to ``jobs`` in ``position`` order, with an optional ``through`` transform.

    A table's files are unordered, so its rows are published to a topic one batch at a time. The
    jobs start and stop for each batch, so a replay also exercises restarting from a checkpoint.
    """
    spark = rows.sparkSession
    topic = FolderTopic(spark, new_scratch_path(spark, "replay"), rows.schema)
    stream = topic.stream().transform(through) if through else topic.stream()
    with sized_state_partitions(rows):
        for _ in publish_in_batches(topic, rows, position, batches):
            catch_up(jobs, stream)


def sized_state_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions to ``rows``, as Spark never coalesces state partitions."""
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    if num_partitions > cores:
        num_partitions = min(
            num_partitions, max(cores, rows.count() // _MIN_ROWS_PER_STATE_STORE)
        )
    return configured(spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)})


def catch_up(jobs: StreamJob | Sequence[StreamJob], stream: DataFrame) -> None:
    """Run one or more jobs until they have processed all available data in ``stream``."""
    with running(
        [jobs] if isinstance(jobs, StreamJob) else jobs, stream, catch_up=True
    ) as queries:
        await_all(queries)
