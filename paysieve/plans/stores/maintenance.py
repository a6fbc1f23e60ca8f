"""Initialize and rewrite the stores. A store is replaced only after its rewrite is complete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import to_exact_decimal, exceeds_threshold
from paysieve.functions.times import DAY, MIN_EPOCH_SECOND, event_time, utc_date
from paysieve.operators.alerts import lookback_start
from paysieve.operators.rules import Rule, any_rule_fires
from paysieve.session import materialize, new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY, INDEX
from paysieve.sources.stores import HistoryStore, IndexStore, history_table, index_table
from paysieve.sources.tables import Table

RETENTION_DAYS = 7


def set_up_stores(
    history: HistoryStore, index: IndexStore, reset_index: bool = False
) -> None:
    """Create any missing stores. ``reset_index`` clears the index; history is never cleared."""
    history.create()
    if reset_index:
        index.clear()
    else:
        index.create()


def recompute_flags(
    history_df: DataFrame,
    threshold: float,
    extra_rules: Sequence[Rule] = (),
    old_threshold: float | None = None,
) -> DataFrame:
    """Add a ``new_flag`` column computed from the threshold and the extra rules.

    History does not store ``received_at``; it is only known to precede ``created_at``. If the rule
    result depends on it, the stored flag is preserved unless the amount exceeds ``old_threshold``.
    """
    rule_fires = any_rule_fires(extra_rules)
    amount = F.col("amount")
    evaluated_df = (
        history_df.withColumn(
            "received_at", F.timestamp_seconds(F.lit(MIN_EPOCH_SECOND))
        )
        .withColumn("if_early", rule_fires)
        .withColumn("received_at", F.coalesce("created_at", F.current_timestamp()))
    )
    exceeds_old_threshold = (
        F.lit(False)
        if old_threshold is None
        else exceeds_threshold(amount, to_exact_decimal(old_threshold))
    )
    fallback_flag = (
        F.col("is_suspicious_rule").eqNullSafe(True) & ~exceeds_old_threshold
    )
    rule_flag = F.when(rule_fires == F.col("if_early"), rule_fires).otherwise(
        fallback_flag
    )
    flag = exceeds_threshold(amount, to_exact_decimal(threshold)) | rule_flag
    return evaluated_df.select(*history_df.columns, flag.alias("new_flag"))


def reflag(
    history: HistoryStore,
    threshold: float,
    extra_rules: Sequence[Rule] = (),
    old_threshold: float | None = None,
) -> DataFrame:
    """Update all history flags using ``recompute_flags`` and return the changed rows."""
    recomputed_df = recompute_flags(
        history.read(), threshold, extra_rules, old_threshold
    )
    old_flag = F.col("is_suspicious_rule")
    new_flag = F.col("new_flag")
    changed_df = recomputed_df.filter(~new_flag.eqNullSafe(old_flag))
    if isinstance(history, Table):
        history.replace(recomputed_df.withColumn("is_suspicious_rule", new_flag))
    else:
        changed_df = materialize(changed_df)
        history.set_flags(changed_df.withColumn("is_suspicious_rule", new_flag))
    return changed_df.select(
        "transaction_id", "user_id", "amount", old_flag.alias("old_flag"), new_flag
    )


def reflag_history(
    spark: SparkSession, data_dir: str, threshold: float = 50000.0
) -> DataFrame:
    """Reflag history with a new threshold and return the rows whose flag changed."""
    history = history_table(spark, new_scratch_path(spark, "history")).adopt(
        HISTORY.path(data_dir)
    )
    return reflag(history, threshold)


def history_to_documents(
    history_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert history rows to index documents, using ``threshold`` to fill in null flags."""
    event_ts = event_time(F.col("timestamp"))
    flag = F.coalesce(
        "is_suspicious_rule",
        exceeds_threshold(F.col("amount"), to_exact_decimal(threshold)),
    )
    return history_df.withColumns(
        {
            "at_timestamp": event_ts,
            "datetime": event_ts,
            "is_suspicious_rule": flag,
            "indexed_at": F.current_timestamp(),
        }
    )


def rebuild_index(
    history_df: DataFrame, index: IndexStore, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Overwrite the index with the output of ``history_to_documents``."""
    index.replace(history_to_documents(history_df, threshold))


def rebuild_index_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index from history and return its documents."""
    index = index_table(spark, new_scratch_path(spark, "index"))
    rebuild_index(HISTORY.read(spark, data_dir), index)
    return index.read().drop("indexed_at")


def expire_documents(
    index: Table,
    history_df: DataFrame,
    now: Column | None,
    kept_days: int = RETENTION_DAYS,
) -> None:
    """Delete documents indexed more than ``kept_days`` before ``now`` (the last write if None).

    A document missing from history is retained at any age, since it is the payment's only copy.
    """
    documents_df = index.read()
    is_expired = F.col("indexed_at") < lookback_start(
        documents_df, now, kept_days * DAY
    )
    index_only_df = documents_df.filter(is_expired).join(
        history_df, "transaction_id", "left_anti"
    )
    index.replace(documents_df.filter(~is_expired).unionByName(index_only_df))


def expire_index_documents(
    spark: SparkSession, data_dir: str, kept_days: int = RETENTION_DAYS
) -> DataFrame:
    """Apply index retention and count the retained and expired documents per indexing date."""
    index = index_table(spark, new_scratch_path(spark, "index")).adopt(
        INDEX.path(data_dir)
    )
    before_df = index.read()
    expire_documents(index, HISTORY.read(spark, data_dir), None, kept_days)
    is_retained = F.col("stayed")
    return (
        before_df.withColumn("stayed", F.lit(False))
        .unionByName(index.read().withColumn("stayed", F.lit(True)))
        .groupBy(utc_date(F.col("indexed_at")).alias("indexed_date"))
        .agg(
            F.count_if(is_retained).alias("kept_count"),
            (F.count_if(~is_retained) - F.count_if(is_retained)).alias("expired_count"),
        )
    )
