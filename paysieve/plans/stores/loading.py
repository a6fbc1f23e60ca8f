"""Batch loads into the two stores. Each is one atomic write, so a failure leaves the store as is."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.rules import Rule
from paysieve.operators.screening import (
    enrich_payments,
    refused,
    screen_messages,
    screen_records,
)
from paysieve.operators.storing import history_rows, index_documents, new_history_rows
from paysieve.schemas import BINARY, REJECTED_RECORD, STRING, schema
from paysieve.session import cached, new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.archives import read_archive
from paysieve.sources.database import HistoryDatabase
from paysieve.sources.datasets import HISTORY, INDEX, RECORDS
from paysieve.sources.stores import HistoryStore, IndexStore, history_table, index_table
from paysieve.sources.tables import Table

REJECTED_LINE = schema(file=STRING, value=BINARY, transaction_id=STRING, reason=STRING)


def add_to_history(
    screened: DataFrame,
    order_column: str,
    history: HistoryStore,
    label: str | None = None,
) -> None:
    """Insert the first valid row by ``order_column`` for each id not already in ``history``."""
    if isinstance(history, HistoryDatabase):
        history.add(history_rows(screened, order_column))
    else:
        history.append(new_history_rows(screened, order_column, history.read()), label)


def merge_records(
    records: DataFrame,
    history: HistoryStore,
    quarantine: Table,
    threshold: float = DEFAULT_THRESHOLD,
    label: str | None = None,
) -> None:
    """Merge typed records into history and quarantine invalid ones. Both writes are idempotent."""
    screened = screen_records(records, threshold)
    quarantine.append(
        refused(screened).join(quarantine.read(), "arrival_no", "left_anti")
    )
    add_to_history(screened, "arrival_no", history, label)


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records into history and return the result; ``is_new`` marks inserted rows."""
    scratch_dir = new_scratch_path(spark, "merge")
    label = "records"
    history = history_table(spark, f"{scratch_dir}/history").adopt(
        HISTORY.path(data_dir)
    )
    quarantine = Table(spark, f"{scratch_dir}/quarantine", REJECTED_RECORD)
    merge_records(RECORDS.read(spark, data_dir), history, quarantine, label=label)
    existing_rows = history.read(before=label).withColumn("is_new", F.lit(False))
    inserted_rows = history.written(label).withColumn("is_new", F.lit(True))
    return existing_rows.unionByName(inserted_rows).drop("created_at")


def backfill_history(
    archive_path: str,
    history: HistoryStore,
    quarantine: Table,
    threshold: float = DEFAULT_THRESHOLD,
    extra_rules: Sequence[Rule] = (),
    label: str | None = None,
) -> None:
    """Backfill history from a directory of JSON lines as the stream would, e.g. after an outage.

    Lines are ordered by file name, then by position in the file. The history and quarantine
    writes are both idempotent.
    """
    messages = read_archive(quarantine.spark, archive_path)
    with cached(screen_messages(messages, threshold, extra_rules)) as screened:
        quarantine.append(
            refused(screened).join(quarantine.read(), ["file", "value"], "left_anti")
        )
        add_to_history(screened, "position", history, label)


def upsert_records(
    records: DataFrame,
    index: IndexStore,
    threshold: float = DEFAULT_THRESHOLD,
    label: str | None = None,
) -> None:
    """Upsert the latest record for each id into the index, replacing any existing document."""
    index.append(
        index_documents(enrich_payments(records, threshold), "arrival_no"), label
    )


def upsert_into_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records and return the index, marking documents as kept, replaced or inserted."""
    label = "records"
    index = index_table(spark, new_scratch_path(spark, "index")).adopt(
        INDEX.path(data_dir)
    )
    upsert_records(RECORDS.read(spark, data_dir), index, label=label)

    def nest_content(df: DataFrame, alias: str) -> DataFrame:
        content_columns = df.drop("transaction_id", "indexed_at").columns
        return df.select("transaction_id", F.struct(*content_columns).alias(alias))

    old_docs = nest_content(index.read(before=label), "old")
    new_docs = nest_content(index.written(label), "new")
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        old_docs.join(new_docs, "transaction_id", "full")
        .withColumns({"document": F.coalesce("new", "old"), "outcome": outcome})
        .select("transaction_id", "document.*", "outcome")
    )
