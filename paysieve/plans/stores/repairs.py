"""Backfill missing payments into history from the quarantine and the search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.faults import payment_rejection_reason
from paysieve.functions.times import event_time
from paysieve.operators.rules import Rule, over_threshold
from paysieve.operators.screening import refused, screen_messages
from paysieve.operators.storing import KEY, history_rows, new_history_rows
from paysieve.schemas import BOOLEAN, INDEX, INT, LONG, MESSAGE, MONEY, STRING, schema
from paysieve.session import materialize, new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources import datasets
from paysieve.sources.stores import HistoryStore, history_table
from paysieve.sources.tables import Table

_ADDED_COLUMNS = schema(
    user_id=INT,
    amount=MONEY,
    timestamp=LONG,
    merchant_id=INT,
    is_suspicious_rule=BOOLEAN,
)
REPLAY_OUTCOME = schema(
    schema(msg_offset=LONG, transaction_id=STRING, outcome=STRING), _ADDED_COLUMNS
)
UNRESTORED = schema(INDEX, reason=STRING)

# At or above this value, adjacent 32-bit floats are more than a cent apart.
_FLOAT_CENT_PRECISION_LIMIT = 2**17


def replay_quarantine(
    quarantine: Table,
    history: HistoryStore,
    outcomes: Table,
    threshold: float = DEFAULT_THRESHOLD,
    extra_rules: Sequence[Rule] = (),
) -> None:
    """Load quarantined messages that were rejected only for numeric type mismatches.

    Each message gets a row in ``outcomes``: "stored" (with the inserted values), "duplicate" or
    "refused". Only "refused" messages remain in the quarantine. The replay is idempotent.
    """
    pending_df = (
        quarantine.read()
        .select(*MESSAGE.names)
        .join(outcomes.read(), "msg_offset", "anti")
    )
    screened_df = materialize(
        screen_messages(pending_df, threshold, extra_rules, repair_numbers=True)
    )
    new_rows_df = materialize(
        new_history_rows(screened_df, "msg_offset", history.read())
    )
    _append_to_history(history, new_rows_df)

    inserted_df = new_rows_df.select(
        "msg_offset", *_ADDED_COLUMNS.names, F.lit("stored").alias("stored")
    )
    skipped_outcome = F.when(F.col("reason").isNull(), "duplicate").otherwise("refused")
    outcomes.append(
        screened_df.select("msg_offset", "transaction_id", "reason")
        .join(inserted_df, "msg_offset", "left")
        .withColumn("outcome", F.coalesce("stored", skipped_outcome))
    )
    repaired_df = outcomes.read().filter(F.col("outcome") != "refused")
    quarantine.replace(quarantine.read().join(repaired_df, "msg_offset", "anti"))


def restore_history(
    index_df: DataFrame,
    history: HistoryStore,
    unrestored: Table,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Backfill history with payments found only in the index and return each ID's ``outcome``.

    ``unrestored`` is overwritten with the documents that fail history validation ("invalid") or
    whose amounts are too large for cent precision ("cents_lost"); producers must resend those.
    History is written last and atomically, so a failed run leaves it unchanged.
    """
    missing_df = index_df.join(history.read(), KEY, "anti").withColumn(
        "amount", F.expr("double(amount)")
    )
    int_range_checks = [
        F.col(name).try_cast(INT).eqNullSafe(F.col(name))
        for name in ("user_id", "merchant_id")
    ]
    reason = F.when(
        payment_rejection_reason().isNotNull() | ~F.least(*int_range_checks), "invalid"
    ).when(F.abs("amount") >= _FLOAT_CENT_PRECISION_LIMIT, "cents_lost")
    validated_df = materialize(missing_df.withColumn("reason", reason))
    unrestored.replace(refused(validated_df))

    flag = F.coalesce("is_suspicious_rule", over_threshold(threshold).fires)
    derived_columns = {
        "datetime": event_time(F.col("timestamp")),
        "is_suspicious_rule": flag,
    }
    _append_to_history(
        history, history_rows(validated_df.withColumns(derived_columns), "indexed_at")
    )
    return validated_df.select(
        *KEY, F.coalesce("reason", F.lit("restored")).alias("outcome")
    )


def restore_history_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore indexed payments that are missing from history and return the outcome of each."""
    scratch_dir = new_scratch_path(spark, "restore")
    history = history_table(spark, f"{scratch_dir}/history").adopt(
        datasets.HISTORY.path(data_dir)
    )
    unrestored = Table(spark, f"{scratch_dir}/unrestored", UNRESTORED)
    outcomes_df = restore_history(
        datasets.INDEX.read(spark, data_dir), history, unrestored
    )
    return outcomes_df.join(history.read().drop("created_at"), KEY, "left")


def _append_to_history(history: HistoryStore, new_rows_df: DataFrame) -> None:
    (history.append if isinstance(history, Table) else history.add)(new_rows_df)
