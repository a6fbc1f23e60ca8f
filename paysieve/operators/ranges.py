"""Top-N rows per tick, where each row is active for a range of ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import ceil_div, floor_div
from paysieve.operators.keys import top_per_key

_BLOCK_SIZES = [2**power for power in range(13)]


def top_per_tick(
    df: DataFrame, first_col: str, last_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` per integer ``tick``, with their ``rank``.

    A row is active from tick ``first_col`` to tick ``last_col``, inclusive. Exploding every range
    would produce an unbounded number of rows, so each range is decomposed into aligned blocks of
    2**k ticks. Only a block's top rows can rank at any of its ticks, so only those are exploded
    into individual ticks.
    """
    start = F.col(first_col)
    end = F.col(last_col) + 1
    size = F.col("_size")
    low, high = F.col("_low"), F.col("_high")
    # Blocks low to high - 1 lie inside the range; aligned pairs are covered by the next size up.
    unpaired = F.array_compact(
        F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
    )
    block_ids = F.when(size == _BLOCK_SIZES[-1], F.sequence(low, high - 1)).otherwise(
        unpaired
    )
    eligible_sizes = F.filter(
        F.lit(_BLOCK_SIZES), lambda block_size: block_size <= end - start
    )
    blocks_df = (
        df.withColumn("_size", F.explode(eligible_sizes))
        .withColumns({"_low": ceil_div(start, size), "_high": floor_div(end, size)})
        .filter(low < high)
        .withColumn("_block", F.explode(block_ids))
    )
    block_start = F.col("_block") * size
    candidates = top_per_key(
        blocks_df, ["_size", "_block"], order_by, limit, "rank"
    ).select(
        *df.columns,
        F.explode(F.sequence(block_start, block_start + size - 1)).alias("tick")
    )
    return top_per_key(candidates, ["tick"], order_by, limit, "rank")
