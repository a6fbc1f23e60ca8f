"""Salted joins for skewed keys.

Adaptive query execution cannot split a skewed join whose other side comes directly from an
aggregation, as is typical when looking up per-user or per-merchant aggregates. Salting spreads the
rows of hot keys across all partitions and replicates only those keys' lookup rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.session import get_shuffle_partitions

_SALT_COLUMN = "_salt"
_MAX_HOT_KEYS = 1000


class Salting:
    """Salting for the hot keys of ``rows``, which are detected in one pass with bounded memory."""

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self._tasks = get_shuffle_partitions(rows.sparkSession)
        # Hash keys as strings so that the two sides of a join may differ in integer width.
        key_hash = F.xxhash64(*[F.col(name).cast("string") for name in key])
        min_support = 1 / min(4 * self._tasks, _MAX_HOT_KEYS)
        hot_keys = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], min_support)
            .first()[0]
        )
        self._copies = F.when(key_hash.isin(hot_keys), self._tasks).otherwise(1)
        self.key = [*key, _SALT_COLUMN]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt the large side. The salt is a row hash, so it is deterministic across retries."""
        return rows.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(*rows.columns), self._copies)
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``deal`` output with ``lookup_df``; ``how`` must not keep unmatched lookup rows."""
        replicated_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._copies - 1))
        )
        return salted_df.join(replicated_df, self.key, how).drop(_SALT_COLUMN)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct ``rows`` with ``lookup_df`` (one row per key), salting hot keys."""
    salting = Salting(rows, key)
    return salting.join(salting.deal(rows), lookup_df, how)
