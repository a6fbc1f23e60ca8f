"""Row-level payment screening rules for batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.settings import DEFAULT_THRESHOLD, HOME_CURRENCY


class Rule(NamedTuple):
    """A named condition on a payment's columns. The rule does not fire if the condition is null."""

    name: str
    condition: Column

    @property
    def fires(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))


def over_threshold(threshold: float = DEFAULT_THRESHOLD) -> Rule:
    """Flag amounts that are NaN or strictly above the threshold, regardless of currency."""
    return Rule("over_threshold", F.col("amount") > threshold)


def foreign_currency(home_currency: str = HOME_CURRENCY) -> Rule:
    """Flag payments whose currency does not exactly match the home currency."""
    return Rule("foreign_currency", F.col("currency") != home_currency)


def future_stamp(tolerance_ms: int = 60_000, arrival_col: str = "received_at") -> Rule:
    """Flag sender timestamps ahead of ``arrival_col`` by more than the clock skew tolerance."""
    return Rule(
        "future_stamp", F.col("timestamp") > F.unix_millis(arrival_col) + tolerance_ms
    )


def any_rule_fires(rules: Sequence[Rule]) -> Column:
    """Return whether at least one of ``rules`` fires; never null."""
    return reduce(or_, [rule.fires for rule in rules], F.lit(False))


def is_suspicious(
    threshold: float = DEFAULT_THRESHOLD, extra_rules: Sequence[Rule] = ()
) -> Column:
    """Return whether the amount is over the threshold or any of the extra rules fires."""
    return any_rule_fires([over_threshold(threshold), *extra_rules])


def first_fired_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that fires, or null if none does."""
    fired_names = [F.when(rule.fires, rule.name) for rule in rules]
    return F.coalesce(*fired_names, F.lit(None).cast("string"))


def apply_rules(payments: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a column per rule, ``first_rule`` (the first to fire) and ``is_suspicious``."""
    added_cols = [*(rule.name for rule in rules), "first_rule", "is_suspicious"]
    output_cols = [name.lower() for name in payments.columns + added_cols]
    if len(set(output_cols)) < len(output_cols):
        raise ValueError(
            f"rule names must differ from each other and from the columns: {added_cols}"
        )
    return payments.select(
        "*",
        *[rule.fires.alias(rule.name) for rule in rules],
        first_fired_rule(rules).alias("first_rule"),
        any_rule_fires(rules).alias("is_suspicious"),
    )
