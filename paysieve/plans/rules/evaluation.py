"""Backtesting of all rules, and a review queue of payments flagged by multiple rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import to_exact_decimal
from paysieve.operators.verdicts import final_verdicts
from paysieve.plans.rules import behaviour
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY, REVIEWS

_AMOUNT_RULE = "over_threshold"

# Maps each rule name to a function that takes history and returns the flagged payments.
RULES = {
    _AMOUNT_RULE: lambda history: history.filter(
        F.col("amount") > to_exact_decimal(DEFAULT_THRESHOLD)
    ),
    "velocity": behaviour.rapid_payments,
    "split_payments": behaviour.split_payments,
    "location_change": behaviour.location_changes,
    "amount_spike": behaviour.amount_spikes,
    "double_charge": behaviour.double_charges,
}


def evaluate_rules(history: DataFrame) -> DataFrame:
    """Return each payment flagged by any of the ``RULES``, with one boolean column per rule."""
    payments = behaviour.prepare_timeline(history)
    hits = [
        rule(payments).select("transaction_id", F.lit(name).alias("rule"))
        for name, rule in RULES.items()
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("transaction_id")
        .agg(*[F.bool_or(F.col("rule") == name).alias(name) for name in RULES])
    )


def compute_rule_metrics(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute hit counts, precision and recall for each rule and for ``any`` rule.

    ``caught_under_threshold`` counts the fraud that the rule detects and the amount rule misses.
    """
    is_fraud = F.col("verdict")

    def build_metrics(name: str, is_flagged: Column) -> Column:
        true_positives = F.count_if(is_flagged & is_fraud)
        false_positives = F.count_if(is_flagged & ~is_fraud)
        return F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_flagged).alias("flagged"),
            true_positives.alias("caught"),
            false_positives.alias("false_alarms"),
            F.count_if(is_flagged & is_fraud & ~F.col(_AMOUNT_RULE)).alias(
                "caught_under_threshold"
            ),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall_rate"),
        )

    conditions = {name: F.col(name) for name in RULES} | {"any": F.greatest(*RULES)}
    verdicts = final_verdicts(reviews).join(history, "transaction_id", "left_semi")
    return (
        evaluate_rules(history)
        .join(verdicts, "transaction_id", "full")
        .agg(
            F.array(*[build_metrics(*rule) for rule in conditions.items()]).alias(
                "rules"
            )
        )
        .select(F.inline("rules"))
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every rule against analyst verdicts to decide which should raise alerts."""
    return compute_rule_metrics(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def find_unreviewed_hits(
    history: DataFrame, reviews: DataFrame, min_rules: int
) -> DataFrame:
    """Return payments with no verdict flagged by at least ``min_rules`` rules, with the rule names."""
    triggered_rules = F.array_compact(
        F.array(*[F.when(F.col(name), name) for name in RULES])
    )
    unreviewed_hits = (
        evaluate_rules(history)
        .select(
            "transaction_id",
            F.size(triggered_rules).alias("rule_count"),
            F.array_join(triggered_rules, ",").alias("rules"),
        )
        .filter(F.col("rule_count") >= min_rules)
        .join(final_verdicts(reviews), "transaction_id", "left_anti")
    )
    payments = history.select("transaction_id", "user_id", "amount", "currency")
    return payments.join(unreviewed_hits, "transaction_id")


def review_queue(spark: SparkSession, data_dir: str, min_rules: int = 2) -> DataFrame:
    """Return the analyst review queue: payments with no verdict flagged by multiple rules."""
    return find_unreviewed_hits(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir), min_rules
    )
