"""Generalised suffix array construction by distributed prefix doubling (Manber and Myers, 1993).

Suffixes are initially ranked by their first few symbols. Each iteration doubles the prefix length
by pairing a suffix's rank with the rank one prefix length ahead. A sequence is excluded from
further iterations once the prefix length covers it.

Only distinct rank pairs are sorted, so identical suffixes do not skew partitions. Each iteration is
materialised so that adaptive execution can split skewed joins and little is recomputed after an
executor is lost.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.arrays import window_starts
from paysieve.llm.corpus import stored
from paysieve.session import materialize

HEAD_SYMBOLS = 8

# monotonically_increasing_id() stores the row number in the lower bits and the partition id above.
_ROW_BITS = 33


def suffix_array(sequences: DataFrame, head: int = HEAD_SYMBOLS) -> DataFrame:
    """Build a suffix array from rows with a ``sequence`` id (long) and ``symbols`` (array<long>).

    Each suffix has its sequence's columns except ``symbols``, plus its ``start`` offset, first
    ``symbol``, zero-based ``position`` in sorted order, and ``lcp``, the length of its longest
    common prefix with the previous suffix. Identical suffixes are ordered arbitrarily.
    """

    def get_head(start: Column) -> Column:
        return F.array_compact(
            F.array(*[F.get("symbols", start + i) for i in range(head)])
        )

    passthrough_cols = sequences.drop("symbols").columns
    heads = F.posexplode(F.transform(window_starts(F.col("symbols"), 1), get_head))
    heads_df = sequences.select(
        *passthrough_cols, F.size("symbols").alias("size"), heads.alias("start", "head")
    )
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    ranked = _with_ranks(heads_df, head, max_length)

    suffixes = _with_position(ranked.orderBy("head", "ranks", F.xxhash64("sequence")))
    prev_suffixes = suffixes.select(
        (F.col("position") + 1).alias("position"),
        F.struct("size", "sequence", "start", "head", "ranks").alias("before"),
    )
    pairs = materialize(suffixes.join(prev_suffixes, "position", "left"))

    same_head = F.col("head").eqNullSafe(F.col("before.head"))
    differs_after_head = same_head & (F.col("ranks") != F.col("before.ranks"))
    symbol_matches = F.zip_with(
        "head", "before.head", lambda left, right: left.eqNullSafe(right)
    )
    head_lcp = F.coalesce(F.array_position(symbol_matches, False) - 1, F.lit(0)).cast(
        "int"
    )
    known_lcp = F.when(same_head, F.col("size") - F.col("start")).otherwise(head_lcp)
    return (
        pairs.filter(~differs_after_head)
        .withColumn("lcp", known_lcp)
        .unionByName(_with_long_lcp(pairs.filter(differs_after_head), sequences))
        .select(
            *passthrough_cols,
            "start",
            F.col("head")[0].alias("symbol"),
            "position",
            "lcp",
        )
    )


def longest_earlier_matches(suffixes: DataFrame) -> DataFrame:
    """Return the ``length`` of each ``origin``'s longest match with a lower-origin suffix, if any.

    ``suffixes`` is a suffix array with an additional unique struct column, ``origin``. The length
    is the depth of the deepest LCP interval containing both the suffix and an earlier one.

    An interval may be too large for one task, so blocks of the array are processed independently.
    Cross-block matches can only involve suffixes with no lower origin between them and a block
    boundary. Their number is roughly logarithmic in the block size, and only they are compared in
    a second pass.
    """
    df = suffixes.select(
        "position", "symbol", "origin", "lcp", F.lit(0).alias("length")
    )
    schema = df.withColumn("at_edge", F.lit(True)).schema.toNullable()

    def match_within_blocks(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            ranks = _origin_order(block)
            lcp = block["lcp"].to_numpy().copy()
            lengths = _earlier_matches(ranks, lcp)
            min_from_right = np.minimum.accumulate(ranks[::-1])[::-1]
            at_edge = (ranks == np.minimum.accumulate(ranks)) | (
                ranks == min_from_right
            )
            # The second pass skips interior suffixes, so take the minimum LCP over each gap.
            lcp[at_edge] = np.minimum.reduceat(
                lcp, np.append(0, np.flatnonzero(at_edge)[:-1] + 1)
            )
            yield pa.record_batch(
                [*block.columns[:3], lcp, lengths, at_edge], schema.names
            )

    def match_across_blocks(
        edge_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_first_symbol(edge_batches):
            cross_block_lengths = _earlier_matches(
                _origin_order(block), block["lcp"].to_numpy()
            )
            lengths = np.maximum(block["length"].to_numpy(), cross_block_lengths)
            yield block.set_column(4, "length", pa.array(lengths))

    block_matches = materialize(
        df.orderBy("position").mapInArrow(match_within_blocks, schema)
    )
    edge_df = (
        block_matches.filter("at_edge")
        .repartition("symbol")
        .sortWithinPartitions("position")
    )
    matches = block_matches.filter("NOT at_edge").union(
        edge_df.mapInArrow(match_across_blocks, schema)
    )
    return matches.filter("length > 0").select("origin", "length")


def _with_ranks(suffixes: DataFrame, prefix_length: int, max_length: int) -> DataFrame:
    """Add ``ranks`` for prefixes of 2, 4, 8... times ``prefix_length``, up to the whole suffix."""
    sequence_window = Window.partitionBy("sequence").orderBy("start")
    df = suffixes.withColumns(
        {"ranks": F.array().cast("array<long>"), "rank": F.col("head")}
    )
    completed_dfs = []
    while prefix_length < max_length:
        completed_dfs.append(df.filter(F.col("size") <= prefix_length).drop("rank"))
        pair = F.struct(
            "rank", F.lead("rank", prefix_length).over(sequence_window).alias("ahead")
        )
        remaining_df = df.filter(F.col("size") > prefix_length)
        pairs = materialize(remaining_df.withColumn("pair", pair).drop("rank"))
        distinct_pairs = (
            pairs.select("pair").distinct().orderBy("pair.rank", "pair.ahead")
        )
        pair_ranks = materialize(
            distinct_pairs.withColumn("rank", F.monotonically_increasing_id())
        )
        exceeds_prefix = F.col("size") - F.col("start") > prefix_length
        ranks = F.when(
            exceeds_prefix, F.array_append("ranks", F.col("rank"))
        ).otherwise(F.col("ranks"))
        df = stored(
            pairs.join(pair_ranks, "pair").drop("pair").withColumn("ranks", ranks)
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, completed_dfs, df.drop("rank"))


def _with_position(sorted_df: DataFrame) -> DataFrame:
    """Add each sorted row's global ``position``, computed from per-partition row counts."""
    df = materialize(sorted_df.withColumn("position", F.monotonically_increasing_id()))
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
    ]
    local_index = F.col("position") % (1 << _ROW_BITS)
    return df.withColumn(
        "position", F.lit(offsets).cast("array<long>")[partition_id] + local_index
    )


def _with_long_lcp(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add ``lcp`` for adjacent suffixes that differ only after their heads.

    All suffix pairs within a long match share the same two sequences and the same shift. The
    sequences are therefore compared once per shift, and only the shorter one is shuffled for that.
    """
    key_cols = ["size", "sequence", "start"]
    sides = F.struct(*key_cols), F.struct(
        *[F.col(f"before.{name}") for name in key_cols]
    )
    by_shift = (
        pairs.withColumns({"short": F.least(*sides), "long": F.greatest(*sides)})
        .groupBy(
            F.col("short.sequence").alias("one"),
            F.col("long.sequence").alias("other"),
            (F.col("long.start") - F.col("short.start")).alias("shift"),
        )
        .agg(F.collect_list(F.struct(*pairs.columns, "short")).alias("pairs"))
    )
    for side in ("one", "other"):
        symbols = sequences.select("sequence", "symbols").toDF(side, f"{side}_symbols")
        by_shift = by_shift.join(symbols, side)

    def symbols_match(i: Column) -> Column:
        is_equal = F.get("one_symbols", i) == F.get("other_symbols", i + F.col("shift"))
        return F.coalesce(is_equal, F.lit(False))

    indices = F.sequence(F.lit(1), F.size("one_symbols"))
    match_ends = F.filter(indices, lambda i: symbols_match(i - 1) & ~symbols_match(i))
    start = F.col("short.start")
    return (
        by_shift.select("pairs", match_ends.alias("ends"))
        .select("ends", F.inline("pairs"))
        .select(
            *pairs.columns,
            (F.filter("ends", lambda end: end > start)[0] - start).alias("lcp"),
        )
    )


def _rebatch_by_first_symbol(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that those with the same first symbol share a batch."""
    pending = None
    for batch in batches:
        block = batch if pending is None else pa.concat_batches([pending, batch])
        symbols = block["symbol"].to_numpy()
        if last_group_start := int(np.searchsorted(symbols, symbols[-1])):
            yield block[:last_group_start]
        pending = block[last_group_start:]
    if pending is not None:
        yield pending


def _origin_order(block: pa.RecordBatch) -> np.ndarray:
    origins = pa.RecordBatch.from_struct_array(block["origin"])
    sort_keys = [(name, "ascending") for name in origins.column_names]
    return np.argsort(pc.sort_indices(origins, sort_keys).to_numpy())


def _earlier_matches(origin_ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest match with a lower-origin suffix.

    The longest match is always with the nearest such suffix to the left or right in sorted order.
    """
    left = _left_match_lengths(origin_ranks.tolist(), lcp.tolist())
    right = _left_match_lengths(origin_ranks[::-1].tolist(), [0, *lcp[:0:-1].tolist()])
    return np.maximum(left, right[::-1]).astype(np.int32)


def _left_match_lengths(origin_ranks: list[int], lcp: list[int]) -> list[int]:
    match_lengths = []
    # Monotonic stack of (origin rank, LCP with the entry below), in increasing rank order.
    stack: list[tuple[int, int]] = []
    for rank, match_length in zip(origin_ranks, lcp, strict=True):
        while stack and stack[-1][0] > rank:
            match_length = min(match_length, stack.pop()[1])
        match_lengths.append(match_length if stack else 0)
        stack.append((rank, match_lengths[-1]))
    return match_lengths
