"""Test batch operations on the stores: setup, merges, backfill and the lookup layout."""

import json
from codecs import BOM_UTF8
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysieve.operators.screening import enrich_payments
from paysieve.plans.rules.thresholds import apply_schedule
from paysieve.plans.stores.layout import history_lookup_layout, lookup_table
from paysieve.plans.stores.loading import (
    REJECTED_LINE,
    backfill_history,
    merge_records,
    upsert_records,
)
from paysieve.plans.stores.lookups import get_suspicious_between
from paysieve.plans.stores.maintenance import (
    expire_documents,
    rebuild_index,
    reflag,
    set_up_stores,
)
from paysieve.schemas import REJECTED_RECORD
from paysieve.session import configured
from paysieve.sources.datasets import HISTORY, RECORDS, THRESHOLD_SETTINGS
from paysieve.sources.stores import history_table, index_table
from paysieve.sources.tables import Table
from tests.awkward import MIDNIGHT
from tests.builders import payment, explain_plan, records, collect_sorted
from tests.comparing import assert_same_rows


@pytest.fixture
def history(spark, folder):
    return history_table(spark, f"{folder}/history")


@pytest.fixture
def index(spark, folder):
    return index_table(spark, f"{folder}/index")


@pytest.fixture
def quarantine(spark, folder):
    return Table(spark, f"{folder}/quarantine", REJECTED_RECORD)


def test_history_keeps_first_valid_record_and_index_keeps_latest(
    spark, history, index, quarantine
):
    batch_df = records(
        spark,
        payment("a", amount=1.0, user_id=None),
        payment("a", amount=2.0),
        payment("a", amount=3.0),
        payment("a", amount=None),
        payment(None),
    )
    for _ in range(2):
        merge_records(batch_df, history, quarantine)
        upsert_records(batch_df, index)
    assert collect_sorted(history.read().dropna(subset="created_at"), "amount") == [2]
    assert collect_sorted(index.read().dropna(subset="indexed_at"), "amount") == [None]
    assert collect_sorted(quarantine.read(), "arrival_no") == [0, 3, 4]


def test_setup_truncates_only_index_and_only_on_reset(
    spark, history, index, quarantine
):
    set_up_stores(history, index)
    assert (
        history.stored_schema() == history.schema
        and index.stored_schema() == index.schema
    )
    merge_records(records(spark, payment("a")), history, quarantine)
    rebuild_index(history.read(), index)
    set_up_stores(history, index)
    assert (history.read().count(), index.read().count()) == (1, 1)
    set_up_stores(history, index, reset_index=True)
    assert (history.read().count(), index.read().count()) == (1, 0)


def test_reflag_updates_only_flags_and_is_idempotent(spark, awkward_export, history):
    history.adopt(HISTORY.path(awkward_export))
    assert reflag(history, 15000.0).count() > 0
    assert reflag(history, 15000.0).count() == 0
    original_df = HISTORY.read(spark, awkward_export)
    is_suspicious = F.col("amount") > 15000
    assert_same_rows(
        history.read(), original_df.withColumn("is_suspicious_rule", is_suspicious)
    )


def test_backfill_follows_file_and_line_order_across_splits(spark, folder, history):
    archive_dir = Path(folder, "archive")
    archive_dir.mkdir()
    lines = [
        json.dumps(payment(f"id{n % 7}", amount=float(n))).encode() for n in range(300)
    ]
    # The line with invalid bytes is synthetic.
    (archive_dir / "1.json").write_bytes(b"\n".join([b"\xff broken", *lines[:100]]))
    (archive_dir / "2.json").write_bytes(b"\n".join([*lines[100:], b"", b""]))
    quarantine = Table(spark, f"{folder}/quarantine", REJECTED_LINE)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        for _ in range(2):
            backfill_history(str(archive_dir), history, quarantine)
    assert collect_sorted(history.read(), "amount") == list(range(7))
    rejected = [
        (Path(row.file).name, row.value, row.reason)
        for row in quarantine.read().collect()
    ]
    assert sorted(rejected) == [
        ("1.json", b"\xff broken", "unreadable"),
        ("2.json", b"", "empty"),
    ]


def test_backfill_rejects_byte_order_mark_like_message_decoding(spark, folder, history):
    archive_dir = Path(folder, "an archive")
    archive_dir.mkdir()
    bom_line, plain_line, other_line = (
        json.dumps(payment(txn_id)).encode() for txn_id in "abc"
    )
    (archive_dir / "1.json").write_bytes(BOM_UTF8 + bom_line + b"\n" + plain_line)
    (archive_dir / "2.json").write_bytes(other_line)
    quarantine = Table(spark, f"{folder}/quarantine", REJECTED_LINE)
    backfill_history(str(archive_dir), history, quarantine)
    assert collect_sorted(history.read(), "transaction_id") == ["b", "c"]
    assert collect_sorted(quarantine.read(), "value", "reason") == [
        (BOM_UTF8 + bom_line, "unreadable")
    ]


def test_lookup_layout_preserves_rows_and_prunes_date_partitions(
    spark, awkward_export, folder
):
    for _ in range(2):
        history_lookup_layout(spark, awkward_export, folder)
    partitioned_df = lookup_table(spark, folder).read()
    original_df = HISTORY.read(spark, awkward_export)
    assert_same_rows(partitioned_df.drop("event_date"), original_df)

    time_range = datetime(2025, 10, 22, 12, tzinfo=UTC), datetime(
        2025, 11, 2, 0, 10, tzinfo=UTC
    )
    result_df = get_suspicious_between(partitioned_df, *time_range)
    assert_same_rows(result_df, get_suspicious_between(original_df, *time_range))
    assert "PartitionFilters: [isnotnull(event_date" in explain_plan(result_df)
    assert "EqualTo(is_suspicious_rule,true)" in explain_plan(result_df)


def test_schedule_over_broadcast_limit_produces_same_flags(spark, awkward_export):
    inputs = RECORDS.read(spark, awkward_export), THRESHOLD_SETTINGS.read(
        spark, awkward_export
    )
    assert_same_rows(
        apply_schedule(*inputs, broadcast_bytes=0), apply_schedule(*inputs)
    )


def test_expiry_retains_recent_documents_and_those_missing_from_history(spark, index):
    age_days_by_id = {"old": 8, "only_copy": 8, "on_the_edge": 7, "recent": 0}
    payments = [
        payment(txn_id, received_at=MIDNIGHT - timedelta(days))
        for txn_id, days in age_days_by_id.items()
    ]
    documents_df = enrich_payments(records(spark, *payments)).withColumn(
        "indexed_at", F.col("received_at")
    )
    index.append(documents_df)
    expire_documents(
        index,
        documents_df.filter("transaction_id <> 'only_copy'"),
        F.lit(MIDNIGHT),
        kept_days=7,
    )
    assert collect_sorted(index.read(), "transaction_id") == [
        "on_the_edge",
        "only_copy",
        "recent",
    ]
