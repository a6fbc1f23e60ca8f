"""Rules that compare a payment with the same user's other payments. No user is exempt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import to_exact_decimal
from paysieve.functions.places import town
from paysieve.functions.times import MILLIS, MINUTE
from paysieve.operators.ordered import (
    SLICE_COLUMN,
    WindowFrame,
    with_window_measures,
    previous_row,
    slice_groups,
    window_sum,
)
from paysieve.operators.trailing import with_trailing_aggregates
from paysieve.schemas import MONEY_TOTAL
from paysieve.session import materialize
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY

_TIME_ORDER = ["timestamp", "transaction_id"]
_MINUTE_MS = MINUTE * MILLIS
_TEN_MINUTES_MS = 10 * _MINUTE_MS
_VELOCITY_MIN_PAYMENTS = 5
_SPIKE_MIN_PRIOR_PAYMENTS = 5
_SPIKE_FACTOR = 5


def prepare_timeline(history: DataFrame) -> DataFrame:
    """Materialize history for reuse across rules, detecting and slicing skewed users only once."""
    payments = _select_rule_columns(
        history, "user_id", "merchant_id", "amount", "currency", "location"
    )
    return materialize(slice_groups(payments, ["user_id"], _TIME_ORDER))


def _select_rule_columns(payments: DataFrame, *columns: str) -> DataFrame:
    return payments.select(
        *columns, *_TIME_ORDER, *{SLICE_COLUMN}.intersection(payments.columns)
    )


def rapid_payments(
    history: DataFrame, span_ms: int = _MINUTE_MS, limit: int = _VELOCITY_MIN_PAYMENTS
) -> DataFrame:
    """Return payments whose user made at least ``limit`` payments in the trailing ``span_ms``."""
    join_keys = ["user_id", "timestamp"]
    timestamp_counts = history.groupBy(*join_keys).count()
    rolling_counts = with_trailing_aggregates(
        timestamp_counts,
        ["user_id"],
        "timestamp",
        span_ms,
        {"payments_in_minute": "count"},
    )
    return history.join(
        rolling_counts.filter(F.col("payments_in_minute") >= limit), join_keys
    ).select("transaction_id", *join_keys, "payments_in_minute")


def rule_velocity(
    spark: SparkSession,
    data_dir: str,
    span_ms: int = _MINUTE_MS,
    limit: int = _VELOCITY_MIN_PAYMENTS,
) -> DataFrame:
    """Flag payments where the user has paid five or more times within a minute."""
    return rapid_payments(HISTORY.read(spark, data_dir), span_ms, limit)


def split_payments(
    history: DataFrame,
    span_ms: int = _TEN_MINUTES_MS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return payments at or below the threshold whose trailing ``span_ms`` total exceeds it.

    Only payments at or below the threshold are summed, per user, merchant and currency.
    """
    group_keys = ["user_id", "merchant_id", "currency"]
    decimal_threshold = to_exact_decimal(threshold)
    candidates = history.filter(
        F.col("merchant_id").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("amount") <= decimal_threshold)
    )
    timestamp_totals = candidates.groupBy(*group_keys, "timestamp").agg(
        F.count("*").alias("pieces"), F.sum("amount").alias("paid")
    )
    sum_columns = {"piece_count": "pieces", "piece_total": "paid"}
    rolling_totals = with_trailing_aggregates(
        timestamp_totals, group_keys, "timestamp", span_ms, sum_columns
    )
    over_threshold = rolling_totals.filter(F.col("piece_total") > decimal_threshold)
    return candidates.join(over_threshold, [*group_keys, "timestamp"]).select(
        "transaction_id",
        *group_keys,
        "piece_count",
        F.col("piece_total").cast(MONEY_TOTAL),
    )


def rule_split_payments(
    spark: SparkSession,
    data_dir: str,
    span_ms: int = _TEN_MINUTES_MS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Flag split payments to one merchant that together exceed the threshold within ten minutes."""
    return split_payments(HISTORY.read(spark, data_dir), span_ms, threshold)


def _find_consecutive_payments(
    payments: DataFrame, group_keys: Sequence[str], span_ms: int, *lag_columns: str
) -> DataFrame:
    """Return payments at most ``span_ms`` after the previous payment in their group."""
    with_previous = with_window_measures(
        payments,
        group_keys,
        _TIME_ORDER,
        previous=previous_row(_TIME_ORDER, *lag_columns),
    )
    return with_previous.withColumns(
        {
            "previous_id": F.col("previous.transaction_id"),
            "gap_ms": F.try_subtract("timestamp", "previous.timestamp"),
        }
    ).filter(F.col("gap_ms") <= span_ms)


def location_changes(history: DataFrame, span_ms: int = _TEN_MINUTES_MS) -> DataFrame:
    """Return payments made in a different town within ``span_ms`` of the user's previous one."""
    with_location = _select_rule_columns(
        history.filter(F.trim("location") != ""), "user_id", "location"
    )
    location = F.col("location")
    previous_location = F.col("previous.location")
    # Only pairs that are close in time and have different location strings reach the Python UDF.
    return (
        _find_consecutive_payments(with_location, ["user_id"], span_ms, "location")
        .filter(
            (location != previous_location)
            & (town(location) != town(previous_location))
        )
        .select(
            "transaction_id",
            "user_id",
            "location",
            "previous_id",
            previous_location.alias("previous_location"),
            "gap_ms",
        )
    )


def rule_location_change(
    spark: SparkSession, data_dir: str, span_ms: int = _TEN_MINUTES_MS
) -> DataFrame:
    """Flag payments made in a different town within ten minutes of the user's previous one."""
    return location_changes(HISTORY.read(spark, data_dir), span_ms)


def double_charges(history: DataFrame, span_ms: int = _MINUTE_MS) -> DataFrame:
    """Return payments that repeat the same user, merchant, amount and currency within ``span_ms``."""
    duplicate_keys = ["user_id", "merchant_id", "amount", "currency"]
    charges = history.filter(F.col("merchant_id").isNotNull() & (F.col("amount") > 0))
    return _find_consecutive_payments(
        _select_rule_columns(charges, *duplicate_keys), duplicate_keys, span_ms
    ).select(
        "transaction_id", "user_id", "merchant_id", "amount", "previous_id", "gap_ms"
    )


def rule_double_charge(
    spark: SparkSession, data_dir: str, span_ms: int = _MINUTE_MS
) -> DataFrame:
    """Flag charges repeated under a new id within a minute, which deduplication by id misses."""
    return double_charges(HISTORY.read(spark, data_dir), span_ms)


def amount_spikes(
    history: DataFrame,
    least_earlier: int = _SPIKE_MIN_PRIOR_PAYMENTS,
    factor: float = _SPIKE_FACTOR,
) -> DataFrame:
    """Return payments above ``factor`` times the mean of the user's prior ones in that currency.

    Payments in the same millisecond do not precede each other, so running totals are computed per
    timestamp. Only the few timestamps whose largest payment is a spike are joined back to the
    payments.
    """
    group_keys = ["user_id", "currency"]
    payments = history.filter(F.col("amount") > 0)
    timestamp_totals = payments.groupBy(*group_keys, "timestamp").agg(
        F.count("*").alias("count"),
        F.sum("amount").alias("paid"),
        F.max("amount").alias("largest"),
    )
    running_totals = with_window_measures(
        materialize(timestamp_totals),
        group_keys,
        ["timestamp"],
        earlier_count=window_sum("count", WindowFrame.BEFORE),
        earlier_total=window_sum("paid", WindowFrame.BEFORE),
    )
    # Limit the decimal precision so that Spark can multiply without reducing the scale.
    prior_count = F.col("earlier_count")
    prior_total = F.col("earlier_total").cast("decimal(32, 2)")

    def is_spike(amount_column: str) -> Column:
        return F.col(amount_column) * prior_count.cast(
            "decimal(15, 0)"
        ) > prior_total * to_exact_decimal(factor)

    spike_timestamps = running_totals.filter(
        (prior_count >= least_earlier) & is_spike("largest")
    )
    spikes = payments.join(spike_timestamps, [*group_keys, "timestamp"]).filter(
        is_spike("amount")
    )
    return spikes.select(
        "transaction_id",
        *group_keys,
        "amount",
        "earlier_count",
        (prior_total.cast("double") / prior_count).alias("earlier_mean"),
    )


def rule_amount_spike(
    spark: SparkSession,
    data_dir: str,
    least_earlier: int = _SPIKE_MIN_PRIOR_PAYMENTS,
    factor: float = _SPIKE_FACTOR,
) -> DataFrame:
    """Flag payments far above the user's prior average, even if they are below the threshold."""
    return amount_spikes(HISTORY.read(spark, data_dir), least_earlier, factor)
