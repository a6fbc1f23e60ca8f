"""Test skew-resistant operators against brute-force reference implementations in plain Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paysieve.operators.components import connected_components
from paysieve.operators.joins import (
    BROADCAST_BYTES,
    join_lookup,
    prefilter_by_keys,
    semi_join,
)
from paysieve.operators.keys import top_per_key
from paysieve.operators.ordered import (
    SLICE_COLUMN,
    WindowFrame,
    with_window_measures,
    highest,
    previous_row,
    row_count,
    slice_groups,
    window_sum,
)
from paysieve.operators.ranges import top_per_tick
from paysieve.operators.salting import salted_join
from paysieve.operators.throttle import throttle
from paysieve.operators.trailing import with_trailing_aggregates
from paysieve.session import configured
from tests.builders import explain_plan, collect_sorted
from tests.comparing import assert_same_rows


@pytest.fixture
def dice():
    return random.Random(5)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return {key: sorted(members) for key, members in groups.items()}


@pytest.mark.parametrize("group", [["user"], []])
def test_window_measures_match_brute_force(spark, dice, group):
    users = ["heavy"] * 6 + [None] * 4 + [f"light{i}" for i in range(10)]
    rows = [
        (
            dice.choice(users),
            dice.randrange(4),
            number,
            dice.choice([None, -3, 1, 8, number]),
        )
        for number in range(1500)
    ]
    expected = []
    for members in group_rows(
        rows if group else [(0, *row[1:]) for row in rows]
    ).values():
        values = [value for *_, value in members]
        for i, (_, number, _) in enumerate(members):
            preceding = [value for value in values[:i] if value is not None]
            previous = members[i - 1][1] if i else None
            preceding_max = max(preceding, default=None)
            total = sum(filter(None, values))
            expected.append(
                (number, i + 1, sum(preceding), preceding_max, total, previous)
            )

    order_by = ["time", "number"]
    result_df = with_window_measures(
        spark.createDataFrame(rows, "user string, time int, number int, value int"),
        group,
        order_by,
        place=row_count(),
        earlier=window_sum("value", WindowFrame.BEFORE),
        peak=highest("value", WindowFrame.BEFORE),
        whole=window_sum("value", WindowFrame.ALL),
        before=previous_row(order_by),
    ).withColumn("previous", F.col("before.number"))
    columns = ["number", "place", "earlier", "peak", "whole", "previous"]
    assert collect_sorted(result_df, *columns) == sorted(expected)


def test_skewed_group_is_sliced_even_with_equal_timestamps(spark):
    user = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000).withColumns({"user": user, "time": F.lit(0)})
    slices_df = (
        slice_groups(df, ["user"], ["time", "id"]).groupBy("user", SLICE_COLUMN).count()
    )
    assert slices_df.agg(F.max("count")).first()[0] < 90_000 / 12
    assert collect_sorted(
        slices_df.dropna(subset=SLICE_COLUMN).select("user").distinct(), "user"
    ) == [-1]


@pytest.mark.parametrize("span", [0, 1, 9])
def test_trailing_aggregates_match_brute_force(spark, dice, span):
    rows = [
        (user, time, dice.randrange(3)) for user in (1, 2) for time in range(-40, 40)
    ]
    rows = dice.sample(rows, 70) + [(1, 2**63 - 1, 1), (1, -(2**63), 1)]
    expected = []
    for user, time, _ in rows:
        in_window = [
            (ts, value)
            for key, ts, value in rows
            if key == user and 0 <= time - ts <= span
        ]
        last_match_ts = max((ts for ts, value in in_window if value == 2), default=None)
        expected.append(
            (user, time, sum(value for _, value in in_window), last_match_ts)
        )

    df = spark.createDataFrame(rows, "user int, time long, value int")
    result_df = with_trailing_aggregates(
        df, ["user"], "time", span, {"sum": "value"}, {"last": F.col("value") == 2}
    )
    assert collect_sorted(result_df, "user", "time", "sum", "last") == sorted(expected)


@pytest.mark.parametrize("walked_group_rows", [0, 100, 10_000])
def test_throttle_matches_sequential_scan(spark, dice, walked_group_rows):
    rows = [
        (dice.choice([1, 1, 1, 2, 3]), n, n + dice.randrange(-30, 30))
        for n in range(300)
    ]
    expected = []
    for user, members in group_rows(rows).items():
        last_passed_time = last_passed_position = None
        for position, time in members:
            if passed := last_passed_time is None or time >= last_passed_time + 20:
                last_passed_time = time
                last_passed_position = position
            expected.append(
                (user, position, passed, None if passed else last_passed_position)
            )

    df = spark.createDataFrame(rows, "user int, position long, time long")
    result_df = throttle(
        df, "user", "position", "time", 20, "position", walked_group_rows
    )
    assert collect_sorted(result_df, "user", "position", "passed", "held_by") == sorted(
        expected
    )


def test_throttle_handles_large_group_in_linear_time(spark):
    df = spark.range(300_000).withColumns({"user": F.lit(1), "time": 10 * F.col("id")})
    assert (
        throttle(df, "user", "id", "time", 20, "id").filter("passed").count() == 150_000
    )


def test_top_per_tick_matches_brute_force(spark, dice):
    starts = [dice.randrange(-9000, 9000) for _ in range(60)]
    lengths = [-5, 0, 1, 2, 3, 7, 64, 1000, 4096, 13_000]
    rows = [
        (name, start, start + dice.choice(lengths) - 1)
        for name, start in enumerate(starts)
    ]
    names_by_tick = group_rows(
        (tick, name) for name, first, last in rows for tick in range(first, last + 1)
    )
    expected = [
        (tick, rank, name)
        for tick, names in names_by_tick.items()
        for rank, (name,) in enumerate(names[:2], start=1)
    ]
    df = spark.createDataFrame(rows, "name int, first long, last long")
    result_df = top_per_tick(df, "first", "last", [F.asc("name")], 2)
    assert collect_sorted(result_df, "tick", "rank", "name") == sorted(expected)


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    assert "Partial" in explain_plan(top_per_key(df, ["key"], [F.asc("id")], 5, "rank"))


@pytest.mark.parametrize("skewed", [False, True])
@pytest.mark.parametrize("room", [100, BROADCAST_BYTES])
def test_semi_join_is_exact_and_broadcasts_only_small_key_sets(spark, skewed, room):
    df = spark.range(1000).withColumn("key", F.nullif(F.col("id") % 500, F.lit(9)))
    keys_df = spark.createDataFrame([(7,), (7,), (None,), (499,), (500,)], "key int")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = semi_join(df, keys_df, skewed, room)
        assert ("BroadcastExchange" in explain_plan(result_df)) == (
            room == BROADCAST_BYTES
        )
        assert collect_sorted(result_df, "id") == [7, 499, 507, 999]


@pytest.mark.parametrize("skewed", [False, True])
def test_bloom_filter_prefilters_rows_when_keys_exceed_broadcast_limit(spark, skewed):
    name = F.when(F.col("id") % 1000 != 0, F.sha1(F.col("id").cast("string")))
    df = spark.range(50_000).withColumns({"name": name, "part": F.col("id") % 3})
    keys_df = df.filter("id < 2000").select("name", F.col("part").cast("int"))
    broadcast_bytes = 20_000
    expected_ids = [i for i in range(2000) if i % 1000]
    candidate_ids = collect_sorted(
        prefilter_by_keys(df, keys_df, broadcast_bytes), "id"
    )
    assert set(expected_ids) <= set(candidate_ids) and len(candidate_ids) < 2500
    assert (
        collect_sorted(semi_join(df, keys_df, skewed, broadcast_bytes), "id")
        == expected_ids
    )
    assert prefilter_by_keys(df, keys_df, broadcast_bytes=100) is df


def test_join_lookup_prefilters_large_lookup_for_small_batch(spark):
    df = spark.range(10).withColumn("key", F.nullif(F.col("id") % 4 * 400, F.lit(0)))
    lookup_df = spark.range(1000).toDF("key").withColumn("figure", -F.col("key"))
    joined_df = join_lookup(df, lookup_df, ["key"], "left", broadcast_bytes=1000)
    assert "LeftSemi" in explain_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_join_lookup_broadcasts_by_byte_size_not_row_count(
    spark, text_length, is_broadcast
):
    df = spark.range(100).withColumn("key", F.col("id") % 4)
    lookup_df = (
        spark.range(3).toDF("key").withColumn("text", F.repeat(F.lit("x"), text_length))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(df, lookup_df, ["key"], "left", broadcast_bytes=1000)
        assert ("BroadcastExchange" in explain_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(
    ("edges_per_batch", "edges_per_block"), [(1, 1), (7, 21), (100, 10_000)]
)
def test_connected_components_of_chain_star_and_self_loop(
    spark, edges_per_batch, edges_per_block
):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1300)] * 2
    edges_df = spark.createDataFrame(
        [*chain, *star, (-5, -5), (-7, -8)], "a long, b long"
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": f"{edges_per_batch}"}
    ):
        labels_df = connected_components(edges_df, edges_per_block)
    components = group_rows(collect_sorted(labels_df, "component", "node"))
    assert sorted([node for (node,) in members] for members in components.values()) == [
        [-8, -7],
        [-5],
        list(range(401)),
        list(range(1000, 1300)),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, how):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 11 != 0, F.col("id") % 997)
    df = spark.range(20_000).withColumn("key", key.cast("int"))
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("figure")
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        joined_df = salted_join(df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = collect_sorted(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 3
