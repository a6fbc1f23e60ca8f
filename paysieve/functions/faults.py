"""Validation of payments against history's constraints. Payment columns are resolved by name."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.amounts import is_storable
from paysieve.schemas import HISTORY_MAX_LENGTHS, HISTORY_REQUIRED, PAYMENT

# All reasons for rejecting a message, most severe first.
REJECTION_REASONS = ("empty", "unreadable", "missing_field", "bad_amount", "too_long")


def _validation_checks() -> dict[str, dict[str, Column]]:
    """Map each rejection reason, most severe first, to its failure condition per column."""
    return {
        "missing_field": {name: F.col(name).isNull() for name in HISTORY_REQUIRED},
        "bad_amount": {"amount": ~is_storable(F.col("amount"))},
        "too_long": {
            name: F.length(name) > limit for name, limit in HISTORY_MAX_LENGTHS.items()
        },
    }


def payment_rejection_reason() -> Column:
    """Return a payment's most severe rejection reason, or null if it is valid."""
    return F.coalesce(
        *[
            F.when(reduce(or_, checks.values()), reason)
            for reason, checks in _validation_checks().items()
        ]
    )


def message_rejection_reason() -> Column:
    """Extend ``payment_rejection_reason`` to decoded messages, which may be empty or unreadable."""
    return (
        F.when(F.col("readable"), payment_rejection_reason())
        .when(F.length("value") > 0, "unreadable")
        .otherwise("empty")
    )


def invalid_column_names() -> Column:
    """Return the comma-separated names of invalid columns; empty for a valid payment."""
    check_groups = _validation_checks().values()
    invalid_names = [
        F.when(
            reduce(or_, [checks[name] for checks in check_groups if name in checks]),
            name,
        )
        for name in PAYMENT.names
        if any(name in checks for checks in check_groups)
    ]
    return F.concat_ws(",", *invalid_names)
