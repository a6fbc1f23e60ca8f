"""Expressions for amounts, which are doubles in messages and exact decimals in history."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.schemas import MONEY, MONEY_TOTAL
from paysieve.settings import HOME_CURRENCY

_STORABLE_AMOUNT_LIMIT = 1e18
_EXACT_INTEGER_LIMIT = float(2**53)


def exceeds_threshold(amount: Column, threshold: Column | Decimal | float) -> Column:
    """Check whether the amount is strictly above the threshold. False for null, true for NaN."""
    return F.coalesce(amount > threshold, F.lit(False))


def to_exact_decimal(number: float) -> Decimal:
    """Convert a float setting to a decimal so comparisons with stored amounts keep precision."""
    return Decimal(str(number))


def is_finite(amount: Column) -> Column:
    """Check whether a double is neither NaN nor infinite."""
    return F.abs(amount) < float("inf")


def is_storable(amount: Column) -> Column:
    """Check whether a double fits in history's amount column."""
    return F.abs(amount) < _STORABLE_AMOUNT_LIMIT


def to_cents(amount: Column) -> Column:
    """Round a double's shortest decimal representation to cents, half away from zero.

    Returns null if the amount is not storable. Above 2**53, Java versions before 19 print more
    digits than the sender wrote, so the coarsest multiple of ten that round-trips to the same
    double is used instead.
    """
    as_long = amount.try_cast("long")
    candidates = [F.round(as_long, -digits) for digits in (3, 2, 1)]
    shortest = F.coalesce(
        *[F.when(c.cast("double") == amount, c) for c in candidates], as_long
    )
    return F.when(F.abs(amount) < _EXACT_INTEGER_LIMIT, amount.try_cast(MONEY)).when(
        is_storable(amount), shortest.try_cast(MONEY)
    )


def home_currency_amount() -> Column:
    """Return a payment's amount if its currency exactly matches the home currency, else null."""
    return F.when(F.col("currency") == HOME_CURRENCY, F.col("amount"))


def money_sum(amount: Column | str) -> Column:
    """Aggregate stored amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
