"""Unit tests for the time, amount and location column functions and for rule evaluation."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.functions.amounts import to_cents
from paysieve.functions.places import town
from paysieve.functions.times import ceil_div, event_time, floor_div
from paysieve.operators.rules import Rule, apply_rules, foreign_currency, over_threshold
from paysieve.schemas import RECORD
from paysieve.session import configured
from paysieve.sources.topics import FolderTopic
from tests.builders import payment, records, collect_sorted
from tests.comparing import assert_same_rows


def apply_column_function(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_truncates_toward_zero_in_any_time_zone(spark, zone):
    dst_overlap_ms = 1730613600000
    expected_seconds = {
        1700000000999: 1700000000,
        dst_overlap_ms: dst_overlap_ms // 1000,
        -1: 0,
        -1500: -1,
        -62135596800000: -62135596800,
        -62135596801000: None,
        253402300799999: 253402300799,
        253402300800000: None,
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        actual = apply_column_function(
            spark,
            lambda millis: F.unix_seconds(event_time(millis)),
            "long",
            expected_seconds,
        )
    assert actual == list(expected_seconds.values())


def test_integer_division_is_exact_at_int64_bounds(spark):
    numbers = [-(2**63), -61, -60, -1, 0, 1, 60, 61, 2**63 - 1]
    assert apply_column_function(
        spark, lambda n: floor_div(n, 60), "long", numbers
    ) == [n // 60 for n in numbers]
    rounded_up = [-(-n // 60) for n in numbers]
    assert (
        apply_column_function(spark, lambda n: ceil_div(n, 60), "long", numbers)
        == rounded_up
    )


def test_to_cents_rounds_shortest_decimal_representation(spark):
    rng = random.Random(1)
    amounts = [10.125, -10.125, 1.005, 30000.004, *[2.0**power for power in range(60)]]
    for _ in range(20_000):
        mantissa = f"{rng.uniform(-9.4, 9.4):.{rng.randrange(18)}f}"
        amounts.append(float(f"{mantissa}e{rng.randrange(-3, 18)}"))
    cent = Decimal("0.01")
    expected = [
        Decimal(repr(amount)).quantize(cent, ROUND_HALF_UP) for amount in amounts
    ]
    assert apply_column_function(spark, to_cents, "double", amounts) == expected


def test_to_cents_returns_null_for_unrepresentable_amounts(spark):
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e18,
        -1e18,
        9.223372036854775e18,
        1e300,
    ]
    assert apply_column_function(spark, to_cents, "double", amounts) == [None] * len(
        amounts
    )


def test_town_normalizes_case_spaces_and_unicode_but_keeps_accents(spark):
    names = [" HUẾ ", "Hue", "\tHue", "ΟΔΟΣ", None]
    assert apply_column_function(spark, town, "string", names) == [
        "huế",
        "hue",
        "\thue",
        "οδος",
        None,
    ]


def test_rules_give_same_results_in_batch_and_streaming(spark, folder):
    rules = [
        Rule("in_hue", F.col("location") == "Hue"),
        over_threshold(),
        foreign_currency(),
    ]
    records_df = records(
        spark,
        payment("both", location="Hue", amount=4e4),
        payment("nulls", location=None, amount=None, currency=None),
        payment("dollars", currency="USD"),
    )
    topic = FolderTopic(spark, f"{folder}/topic", RECORD)
    topic.publish(records_df)
    writer = apply_rules(topic.stream(), rules).writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/out", checkpointLocation=f"{folder}/progress"
    ).awaitTermination()

    batch_result_df = apply_rules(records_df, rules)
    assert collect_sorted(
        batch_result_df, "arrival_no", "first_rule", "is_suspicious"
    ) == [
        (0, "in_hue", True),
        (1, None, False),
        (2, "foreign_currency", True),
    ]
    assert_same_rows(spark.read.parquet(f"{folder}/out"), batch_result_df)


def test_rule_name_colliding_with_column_is_rejected(spark):
    with pytest.raises(ValueError, match="rule names"):
        apply_rules(records(spark, payment("a")), [Rule("Amount", F.lit(True))])
