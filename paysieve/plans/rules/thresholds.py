"""Applying and tuning the amount threshold."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.amounts import exceeds_threshold, is_finite
from paysieve.functions.times import MINUTE, period_number
from paysieve.operators.joins import fits_broadcast
from paysieve.operators.keys import last_per_key
from paysieve.operators.ordered import (
    WindowFrame,
    with_window_measures,
    highest,
    window_sum,
)
from paysieve.operators.verdicts import final_verdicts
from paysieve.session import materialize
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY, RECORDS, REVIEWS, THRESHOLD_SETTINGS

CANDIDATE_THRESHOLDS = (
    10_000,
    20_000,
    30_000,
    50_000,
    100_000,
    500_000,
    1_000_000,
    5_000_000,
    20_000_000,
)
QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)
# About 10,000 schedule entries. The range join compares each record with every entry for its
# currency, so broadcasting a larger schedule would not pay off.
MAX_BROADCAST_BYTES = 2**20

_CENT = Decimal("0.01")
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def apply_schedule(
    records: DataFrame,
    schedule: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag each record using the threshold in effect for its currency when it was received.

    A schedule of up to ``broadcast_bytes`` is broadcast to avoid shuffling the records. A larger
    one is matched with an as-of join that unions it with the records in time order.
    """
    valid_schedule = schedule.dropna(subset=["currency", "threshold"])
    can_broadcast = fits_broadcast(valid_schedule, broadcast_bytes)
    matched = (_broadcast_range_join if can_broadcast else _union_asof_join)(
        records, valid_schedule
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return matched.select(
        "arrival_no",
        "transaction_id",
        "setting_id",
        threshold.alias("threshold"),
        exceeds_threshold(F.col("amount"), threshold).alias("is_suspicious_rule"),
    )


def _broadcast_range_join(records: DataFrame, schedule: DataFrame) -> DataFrame:
    window = Window.partitionBy("currency").orderBy("valid_from", "setting_id")
    periods = schedule.withColumn("valid_until", F.lead("valid_from").over(window))
    received_at = F.col("received_at")
    valid_until = F.col("valid_until")
    in_effect = (received_at >= F.col("valid_from")) & (
        valid_until.isNull() | (received_at < valid_until)
    )
    return records.join(
        F.broadcast(periods),
        (records["currency"] == periods["currency"]) & in_effect,
        "left",
    )


def _union_asof_join(records: DataFrame, schedule: DataFrame) -> DataFrame:
    entry = F.struct("valid_from", "setting_id", "threshold").alias("entry")
    changes = schedule.select(
        "currency", F.col("valid_from").alias("received_at"), entry
    )
    timeline = records.unionByName(changes, allowMissingColumns=True)
    # Schedule changes have a null arrival_no, so they sort before records with the same timestamp.
    order_by = ["received_at", "arrival_no"]
    return (
        with_window_measures(
            timeline, ["currency"], order_by, in_force=highest("entry")
        )
        .filter(F.col("entry").isNull())
        .select(*records.columns, "in_force.*")
    )


def flag_with_threshold_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each record using the operator-configured threshold in effect when it arrived."""
    return apply_schedule(
        RECORDS.read(spark, data_dir), THRESHOLD_SETTINGS.read(spark, data_dir)
    )


def sweep_thresholds(history: DataFrame, candidates: Sequence[int]) -> DataFrame:
    """Compute the alert volume that each candidate threshold would have produced.

    Candidates are aggregated as columns and unpivoted at the end, so history is neither exploded
    nor rescanned per candidate. A user is flagged by exactly the candidates below their maximum
    amount.
    """
    thresholds = sorted(set(candidates))
    column_names = [f"above_{i}" for i in range(len(thresholds))]
    flagged_counts = [
        F.count_if(F.col("amount") > threshold).alias(name)
        for threshold, name in zip(thresholds, column_names, strict=True)
    ]
    minute_counts = history.groupBy(
        period_number(F.col("datetime"), MINUTE).alias("minute")
    ).agg(F.count("*").alias("payments"), *flagged_counts)
    user_max_amounts = history.groupBy("user_id").agg(F.max("amount").alias("amount"))
    flagged_user_counts = user_max_amounts.agg(F.struct(*flagged_counts)).scalar()
    alert_metrics = [
        F.struct(
            F.lit(threshold).cast("long").alias("threshold"),
            F.zeroifnull(F.sum(name)).alias("flagged"),
            F.try_divide(F.sum(name), F.sum("payments")).alias("flagged_share"),
            F.zeroifnull(F.max(F.when(F.col("minute").isNotNull(), F.col(name)))).alias(
                "peak"
            ),
        ).alias(name)
        for threshold, name in zip(thresholds, column_names, strict=True)
    ]
    row_structs = [
        F.col(name).withField("flagged_users", F.col("users")[name])
        for name in column_names
    ]
    return (
        minute_counts.agg(*alert_metrics)
        .withColumn("users", flagged_user_counts)
        .select(F.inline(F.array(*row_structs)))
        .select(
            "threshold",
            "flagged",
            "flagged_users",
            "flagged_share",
            F.col("peak").alias("peak_per_minute"),
        )
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compare candidate thresholds by the alerts they would have raised over history."""
    return sweep_thresholds(HISTORY.read(spark, data_dir), candidates)


def backtest_thresholds(
    history: DataFrame,
    reviews: DataFrame,
    group_keys: Sequence[str] = (),
    flag_all: bool = False,
) -> DataFrame:
    """Compute detection counts, precision and recall with each reviewed amount as the threshold.

    With ``group_keys``, such as the currency, each group is tested separately. With ``flag_all``,
    a threshold one cent below the group's minimum amount is also tested, which flags every payment.
    """
    verdict_counts = materialize(
        history.join(final_verdicts(reviews), "transaction_id")
        .groupBy(*group_keys, F.col("amount").alias("threshold"))
        .agg(
            F.count_if("verdict").alias("fraud"),
            F.count_if(~F.col("verdict")).alias("honest"),
        )
    )
    if flag_all:
        below_min = (F.min("threshold") - _CENT).cast(
            verdict_counts.schema["threshold"].dataType
        )
        flag_all_thresholds = verdict_counts.groupBy(*group_keys).agg(
            below_min.alias("threshold")
        )
        verdict_counts = materialize(
            verdict_counts.unionByName(flag_all_thresholds, allowMissingColumns=True)
        )
    cumulative_counts = with_window_measures(
        verdict_counts,
        group_keys,
        ["threshold"],
        missed=window_sum("fraud"),
        cleared=window_sum("honest"),
        all_fraud=window_sum("fraud", WindowFrame.ALL),
        all_honest=window_sum("honest", WindowFrame.ALL),
    )
    true_positives = F.col("all_fraud") - F.col("missed")
    false_positives = F.col("all_honest") - F.col("cleared")
    return cumulative_counts.select(
        *group_keys,
        "threshold",
        true_positives.alias("caught"),
        false_positives.alias("false_alarms"),
        "missed",
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision_rate"
        ),
        F.try_divide(true_positives, "all_fraud").alias("recall_rate"),
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every possible threshold against analyst verdicts."""
    return backtest_thresholds(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def find_best_thresholds(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the threshold with the best F1 score for each currency with confirmed fraud.

    F1 weights false positives and false negatives equally. Ties go to the highest threshold,
    since it raises the fewest alerts.
    """
    true_positives = F.col("caught")
    errors = F.col("false_alarms") + F.col("missed")
    scored = (
        backtest_thresholds(history, reviews, ["currency"], flag_all=True)
        .filter(F.col("recall_rate").isNotNull())
        .withColumn("f1_score", 2 * true_positives / (2 * true_positives + errors))
    )
    return last_per_key(scored, ["currency"], F.struct("f1_score", "threshold"))


def best_threshold_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that best fits each currency's verdicts, for use in the schedule."""
    return find_best_thresholds(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def suggest_thresholds(
    records: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Return the approximate amount quantiles for each currency at the ``per_mille`` levels."""
    probabilities = [level / 1000 for level in per_mille]
    exploded_quantiles = F.inline(F.arrays_zip("per_mille", "suggested_threshold"))
    return (
        records.filter(is_finite(F.col("amount")))
        .groupBy("currency")
        .agg(
            F.lit(list(per_mille)).alias("per_mille"),
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "suggested_threshold"
            ),
        )
        .select("currency", "amount_count", exploded_quantiles)
        .select("currency", "per_mille", "amount_count", "suggested_threshold")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest thresholds from the distribution of incoming amounts."""
    return suggest_thresholds(RECORDS.read(spark, data_dir))
