"""A split-block Bloom filter stored as a table, so it does not have to fit on a single machine.

A key sets one bit in each of the eight 64-bit words of one block. Building the filter is an
aggregation by block and probing it is a join on block. With 32 keys per block, it uses a little
over two bytes per key and has a false positive rate of about 0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.schemas import LONG, schema

_WORDS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32

FILTER_SCHEMA = schema(block_count=LONG, block=LONG, **dict.fromkeys(_WORDS, LONG))
BLOCK_BYTES = 8 * len(FILTER_SCHEMA)


def block_count(key_count: int) -> int:
    """Return the maximum number of blocks in a filter for ``key_count`` keys."""
    return key_count // _KEYS_PER_BLOCK + 1


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized for the row count of ``df``."""
    num_blocks = block_count(df.count())
    return _build_blocks(df, key, num_blocks).select(
        F.lit(num_blocks).cast(LONG).alias("block_count"), "*"
    )


def probe_filter(
    df: DataFrame, key: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if ``key`` is definitely not in the filter, true otherwise."""
    size_row = blocks.select("block_count").first()
    return (
        df.withColumn("block", _block(key, size_row.block_count if size_row else 1))
        .join(blocks, "block", "left")
        .select(
            *df.columns, F.coalesce(_might_contain(key), F.lit(False)).alias(output_col)
        )
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, num_blocks: int) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on all columns of ``keys``, allowing a few false positives.

    Broadcasts a Bloom filter of ``num_blocks`` blocks to avoid shuffling ``df``.
    """
    key = F.concat_ws(",", *keys.columns)
    join_condition = (_block(key, num_blocks) == F.col("block")) & _might_contain(key)
    return df.join(
        F.broadcast(_build_blocks(keys, key, num_blocks)), join_condition, "left_semi"
    )


def _build_blocks(df: DataFrame, key: Column | str, num_blocks: int) -> DataFrame:
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(*words)


def _might_contain(key: Column | str) -> Column:
    """Return whether all of the key's bits are set in the block joined to its row."""
    return reduce(
        and_,
        [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()],
    )


def _block(key: Column | str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(num_blocks))


def _bit_masks(key: Column | str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, each derived from six bits of one hash."""
    digest = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast(LONG)
    bit_positions = [
        F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))
    ]
    return {
        word: F.call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORDS, bit_positions, strict=True)
    }
