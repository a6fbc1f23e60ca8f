"""Per-group throttling: a row passes only once a cooldown has elapsed since the last passed row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import join_lookup
from paysieve.operators.ordered import (
    WindowFrame,
    with_window_measures,
    highest,
    slice_groups,
)
from paysieve.schemas import BOOLEAN, schema
from paysieve.session import materialize

MAX_SEQUENTIAL_GROUP_ROWS = 1_000_000


def throttle(
    df: DataFrame,
    group_col: str,
    order_col: str,
    time_col: str,
    cooldown: int,
    id_col: str,
    max_sequential_rows: int = MAX_SEQUENTIAL_GROUP_ROWS,
) -> DataFrame:
    """Add ``passed`` and, for suppressed rows, ``held_by``: the ``id_col`` of the last passed row.

    Each non-null group is processed in ``order_col`` order. The first row passes, followed by each
    row whose integer ``time_col`` is at least ``cooldown`` after that of the last passed row.

    Groups of up to ``max_sequential_rows`` rows are scanned sequentially after a single shuffle.
    Larger groups get the same result from pointer doubling, which spreads a group over all tasks.
    """
    if cooldown < 1:
        raise ValueError("the pause must be positive")
    args = group_col, order_col, time_col, cooldown, id_col
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("_size"))
    large_groups = group_sizes.filter(F.col("_size") > max_sequential_rows)
    if not large_groups.count():
        return _throttle_sequential(df, *args)
    sized_df = materialize(
        join_lookup(df, materialize(large_groups), [group_col], "left")
    )
    sequential_df = _throttle_sequential(
        sized_df.filter("_size IS NULL").drop("_size"), *args
    )
    return sequential_df.unionByName(
        _throttle_distributed(sized_df.dropna(subset="_size").drop("_size"), *args)
    )


def _throttle_sequential(
    df: DataFrame,
    group_col: str,
    order_col: str,
    time_col: str,
    cooldown: int,
    id_col: str,
) -> DataFrame:
    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_group = last_time = last_id = None
        for batch in batches:
            passed, held_by = [], []
            for row in zip(
                *[batch[c].to_pylist() for c in (group_col, time_col, id_col)],
                strict=True,
            ):
                passed.append(row[0] != last_group or row[1] >= last_time + cooldown)
                held_by.append(None if passed[-1] else last_id)
                if passed[-1]:
                    last_group, last_time, last_id = row
            output_batch = batch.append_column("passed", pa.array(passed))
            yield output_batch.append_column(
                "held_by", pa.array(held_by, batch[id_col].type)
            )

    output_schema = schema(
        df.schema, passed=BOOLEAN, held_by=df.schema[id_col].dataType
    )
    return (
        df.repartition(group_col)
        .sortWithinPartitions(group_col, order_col)
        .mapInArrow(throttle_partition, output_schema)
    )


def _throttle_distributed(
    df: DataFrame,
    group_col: str,
    order_col: str,
    time_col: str,
    cooldown: int,
    id_col: str,
) -> DataFrame:
    """Throttle large groups using pointer doubling.

    Only rows that set a new running maximum of ``time_col`` can pass, and those candidates are
    also ordered by time.
    """
    sliced = slice_groups(df, [group_col], [order_col])
    candidates = materialize(
        with_window_measures(
            sliced,
            [group_col],
            [order_col],
            _peak=highest(time_col, WindowFrame.BEFORE),
        )
        .filter(F.col("_peak").isNull() | (F.col(time_col) > F.col("_peak")))
        .select(group_col, time_col, order_col)
        .toDF("key", "time", "position")
    )
    reachable = candidates.join(
        _double_pointers(candidates, cooldown), ["key", "time"], "left_semi"
    )
    passed_flags = reachable.select("key", "position", F.lit(True)).toDF(
        group_col, order_col, "passed"
    )
    flagged = materialize(
        sliced.join(passed_flags, [group_col, order_col], "left").fillna(
            False, "passed"
        )
    )
    last_passed = highest(
        F.when(F.col("passed"), F.struct(order_col, F.col(id_col).alias("_name")))
    )
    return with_window_measures(
        flagged, [group_col], [order_col], _last=last_passed
    ).select(
        *df.columns,
        "passed",
        F.when(~F.col("passed"), F.col("_last._name")).alias("held_by"),
    )


def _double_pointers(candidates: DataFrame, cooldown: int) -> DataFrame:
    """Return the times reachable from each group's first candidate through successor pointers.

    Each iteration doubles the known length of the path. Many candidates may point to the same
    successor, which skews the self-join. Both sides are materialized, so adaptive query execution
    can split it.
    """
    reachable = candidates.groupBy("key").agg(F.min("time").alias("time"))
    pointers = materialize(_successors(candidates, cooldown))
    while not pointers.isEmpty():
        endpoints = F.explode(F.array_compact(F.array("time", "to")))
        reachable = reachable.join(pointers, ["key", "time"], "left").select(
            "key", endpoints.alias("time")
        )
        two_hops = pointers.join(pointers.toDF("key", "to", "beyond"), ["key", "to"])
        pointers = materialize(
            two_hops.select("key", "time", F.col("beyond").alias("to"))
        )
    return reachable


def _successors(candidates: DataFrame, cooldown: int) -> DataFrame:
    """Map each candidate to the time (``to``) of the first one at least ``cooldown`` later.

    Candidates without a successor are omitted.
    """
    time, is_probe = F.col("time"), F.col("asks")
    events = candidates.select(
        "key", "time", F.explode(F.lit([False, True])).alias("asks")
    )
    reversed_events = events.withColumn(
        "countdown", -F.when(is_probe, time + cooldown).otherwise(time)
    )
    matched = with_window_measures(
        reversed_events,
        ["key"],
        ["countdown", "asks"],
        nearest=highest(F.when(~is_probe, -time)),
    )
    return matched.filter(is_probe & F.col("nearest").isNotNull()).select(
        "key", "time", (-F.col("nearest")).alias("to")
    )
