"""Test tables: atomic writes, idempotent writes, upserts and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysieve.schemas import LONG, STRING, schema
from paysieve.session import configured
from paysieve.sources.tables import Table, CompactionPolicy
from tests.builders import explain_plan, collect_sorted

NAME_NUMBER_SCHEMA = schema(name=STRING, number=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NAME_NUMBER_SCHEMA).coalesce(
        1
    )


def collect_name_number_pairs(df):
    return collect_sorted(df, "name", "number")


def test_table_is_empty_until_written_and_create_is_idempotent(spark, folder, pairs):
    table = Table(spark, f"{folder}/table", NAME_NUMBER_SCHEMA)
    assert not table.exists() and collect_name_number_pairs(table.read()) == []
    table.create()
    assert table.exists() and table.stored_schema() == NAME_NUMBER_SCHEMA
    table.append(pairs(("a", 1)))
    table.create()
    assert collect_name_number_pairs(
        Table(spark, f"{folder}/table", NAME_NUMBER_SCHEMA).read()
    ) == [("a", 1)]


def test_labelled_append_is_idempotent_and_supports_time_travel(spark, folder, pairs):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA)
    table.append(pairs(("a", 1)), "batch-0")
    table.append(pairs(("b", 2)), "batch-1")
    table.append(pairs(("b", 2)), "batch-1")
    table.compact()
    assert collect_name_number_pairs(table.read()) == [("a", 1), ("b", 2)]
    assert collect_name_number_pairs(table.read(before="batch-1")) == [("a", 1)]
    assert collect_name_number_pairs(table.written("batch-1")) == [("b", 2)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, folder, pairs, write):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA)
    table.append(pairs(("a", 1)))
    name = F.when(F.col("id") < 99, "fine").otherwise(F.raise_error("disk full"))
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(100).select(name.alias("name"), F.col("id").alias("number")),
        )
    assert collect_name_number_pairs(table.read()) == [("a", 1)]


def test_keyed_table_returns_latest_row_per_key(spark, folder, pairs):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA, key=["name"])
    table.append(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.append(pairs(("a", 2), ("b", 2), (None, 2)))
    table.append(pairs(("a", None), ("d", 3)), "last")
    assert collect_name_number_pairs(table.read()) == [
        (None, 2),
        ("a", None),
        ("b", 2),
        ("c", 1),
        ("d", 3),
    ]
    keys_df = pairs(("a", 0), ("a", 0), ("c", 0), ("z", 0)).select("name")
    assert collect_name_number_pairs(table.lookup(keys_df)) == [("a", None), ("c", 1)]
    assert collect_name_number_pairs(table.lookup(keys_df, before="last")) == [
        ("a", 2),
        ("c", 1),
    ]


def test_search_matches_only_latest_rows(spark, folder, pairs):
    pairs(("a", 1), ("b", 1), ("c", 0)).write.parquet(f"{folder}/theirs")
    table = Table(spark, f"{folder}/ours", NAME_NUMBER_SCHEMA, key=["name"]).adopt(
        f"{folder}/theirs"
    )
    table.append(pairs(("a", 0), ("d", 2), ("e", 2)))
    table.append(pairs(("c", 2), ("d", 3), ("e", 0)))
    number = F.col("number")
    assert collect_name_number_pairs(table.search(number > 0)) == [
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert collect_name_number_pairs(table.search(number == 2)) == [("c", 2)]
    assert collect_name_number_pairs(table.search(number > 9)) == []


def test_multiple_writes_are_read_in_one_scan_with_predicate_pushdown(
    spark, folder, pairs
):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA, key=["name"])
    for number in range(5):
        table.append(pairs((str(number % 2), number)))
    plan = explain_plan(table.read().filter(F.col("number") > 3))
    # One scan for the rows, and one for the keys that supersede some of them.
    assert plan.count("ReadSchema") == 2
    assert (
        "GreaterThan(number,3)" in plan
        and "ReadSchema: struct<name:string,_write" in plan
    )


def test_unfiltered_read_returns_same_rows_in_one_pass(spark, folder, pairs):
    pairs(("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), ("", 1)).write.parquet(
        f"{folder}/old"
    )
    table = Table(spark, f"{folder}/ours", NAME_NUMBER_SCHEMA, key=["name"])
    assert collect_name_number_pairs(table.read(unfiltered=True)) == []
    table.adopt(f"{folder}/old")
    table.append(pairs(("a", 2), (None, 2)))
    table.append(pairs())
    table.append(pairs(("a", None)), "last")
    df = table.read(unfiltered=True)
    assert collect_name_number_pairs(df) == [
        (None, 2),
        ("", 1),
        ("a", None),
        ("b", 1),
        ("b", 2),
    ]
    assert df.schema == NAME_NUMBER_SCHEMA
    # One scan for the adopted files, and one for the appended ones.
    assert explain_plan(df).count("ReadSchema") == 2 and "Join" not in explain_plan(df)
    for before in (None, "last"):
        assert collect_name_number_pairs(
            table.read(before, unfiltered=True)
        ) == collect_name_number_pairs(table.read(before))


def test_lookup_pushes_down_filter_on_clustering_column(spark, folder, pairs):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA, cluster_by="number")
    table.append(pairs(("a", 1), ("a", 2), ("b", 2), ("a", 3)))
    result_df = table.lookup(pairs(("a", 2), ("a", 9)))
    assert collect_name_number_pairs(result_df) == [("a", 2)]
    assert "In(number" in explain_plan(result_df)


def test_compaction_range_partitions_files_and_splits_skewed_value(spark, folder):
    table = Table(spark, folder, NAME_NUMBER_SCHEMA, cluster_by="number")
    number = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * 37 % 1000)
    for start in (0, 3000):
        table.append(
            spark.range(start, start + 3000)
            .select("id", number)
            .toDF(*NAME_NUMBER_SCHEMA.names)
        )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.compact()
    file_stats_df = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            F.count("*").alias("rows"),
        )
    )
    lows, highs, row_counts = zip(
        *collect_sorted(file_stats_df, "low", "high", "rows"), strict=True
    )
    assert all(high <= low for high, low in zip(highs[:-1], lows[1:], strict=True))
    assert sum(row_counts) == 6000 and max(row_counts) < 1500


def test_adopted_files_are_never_modified_or_listed_for_deletion(spark, folder, pairs):
    pairs(("a", 1)).write.parquet(f"{folder}/theirs")
    table = Table(
        spark,
        f"{folder}/ours",
        NAME_NUMBER_SCHEMA,
        upkeep=CompactionPolicy(grace_seconds=0),
    )
    table.adopt(f"{folder}/theirs")
    for _ in range(3):
        table.replace(table.read().withColumn("number", F.col("number") + 1))
    assert collect_name_number_pairs(table.read()) == [("a", 4)]
    assert collect_name_number_pairs(spark.read.parquet(f"{folder}/theirs")) == [
        ("a", 1)
    ]
    assert all(path.startswith(f"{folder}/ours/") for path in table.superseded())
    with pytest.raises(FileExistsError):
        table.adopt(f"{folder}/theirs")


def test_auto_compaction_merges_small_writes_and_deletes_only_current_run_files(
    spark, folder, pairs
):
    Table(spark, folder, NAME_NUMBER_SCHEMA, key=["name"]).append(
        pairs(("0", 0)), "earlier_run"
    )
    table = Table(
        spark,
        folder,
        NAME_NUMBER_SCHEMA,
        key=["name"],
        upkeep=CompactionPolicy(3, grace_seconds=0),
    )
    for number in range(1, 13):
        table.append(pairs((str(number % 4), number)))
    assert collect_name_number_pairs(table.read()) == [
        ("0", 12),
        ("1", 9),
        ("2", 10),
        ("3", 11),
    ]
    names = [path.name for path in Path(folder).iterdir()]
    assert len(names) < 10
    assert any(name.endswith("earlier_run") for name in names)
