"""Size-aware joins between a large table and a side that is usually, but not always, small.

Spark cannot tell at planning time that a filtered or aggregated side is small. It finds out only
after shuffling both sides, which dominates the cost of a join with the history table. These helpers
estimate that side's size first. It is therefore read more than once and should be cached or
materialized.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators import bloom
from paysieve.operators.salting import salted_join

# Large enough for over a million payment IDs, or a Bloom filter of thirty million.
BROADCAST_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 64


class _SizeEstimate(NamedTuple):
    """A table's row count and approximate size in bytes as a lookup table, including strings."""

    rows: int
    bytes: int


def _estimate_size(df: DataFrame) -> _SizeEstimate:
    string_cols = [F.col(name).cast("string") for name in df.columns]
    row_bytes = F.octet_length(F.concat_ws(",", *string_cols)) + _ROW_OVERHEAD_BYTES
    return _SizeEstimate(*df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def fits_broadcast(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    return _estimate_size(df).bytes <= broadcast_bytes


class LookupTable:
    """A lookup table by ``key`` whose size is estimated once and reused for every batch joined."""

    def __init__(
        self,
        lookup_df: DataFrame,
        key: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self._figures = lookup_df
        self._key = list(key)
        self._room = broadcast_bytes
        self._size = _estimate_size(lookup_df)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, whose rows must be distinct, by broadcast if possible, else with salting."""
        lookup_df = self._figures
        keys_df = df.select(*self._key)
        if self._size.bytes <= self._room:
            return df.join(F.broadcast(lookup_df), self._key, how)
        if (keys_size := _estimate_size(keys_df)).rows < self._size.rows:
            lookup_df = _broadcast_prefilter(lookup_df, keys_df, keys_size, self._room)
        return salted_join(df, lookup_df, self._key, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` through a single-use ``LookupTable``."""
    return LookupTable(lookup_df, key, broadcast_bytes).join(df, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Prefilter ``df`` ahead of a join with ``keys_df``, without shuffling it.

    Every row that matches on all columns of ``keys_df`` is kept. False positives may remain.
    """
    return _broadcast_prefilter(df, keys_df, _estimate_size(keys_df), broadcast_bytes)


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    skewed: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return exactly the rows of ``df`` that match a row of ``keys_df`` on all its columns.

    If ``keys_df`` is small enough to broadcast, ``df`` is only scanned. Otherwise the candidate
    matches are shuffled. Set ``skewed`` to salt that join when one key may have many rows in ``df``.
    """
    keys_size = _estimate_size(keys_df)
    candidates = _broadcast_prefilter(df, keys_df, keys_size, broadcast_bytes)
    if keys_size.bytes <= broadcast_bytes:
        return candidates
    if skewed:
        return salted_join(candidates, keys_df.distinct(), keys_df.columns, "left_semi")
    return candidates.join(keys_df.distinct(), keys_df.columns, "left_semi")


def _broadcast_prefilter(
    df: DataFrame, keys_df: DataFrame, keys_size: _SizeEstimate, max_bytes: int
) -> DataFrame:
    """Filter by broadcast keys, else by a Bloom filter; skip if neither fits in ``max_bytes``."""
    if keys_size.bytes <= max_bytes:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    num_blocks = bloom.block_count(keys_size.rows)
    if num_blocks * (bloom.BLOCK_BYTES + _ROW_OVERHEAD_BYTES) <= max_bytes:
        return bloom.bloom_prefilter(df, keys_df, num_blocks)
    return df
